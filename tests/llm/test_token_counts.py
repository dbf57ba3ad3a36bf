import random
import string
import time
import timeit
import unicodedata
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from viewtide.llm import prefix_counter
from viewtide.llm.inputs import resolve_tokenizer_path
from viewtide.llm.prefix_counter import PrefixCounter, load_vocabulary
from viewtide.llm.token_counts import (
    count_tokens,
    prefix_token_count,
    truncate_to_budget,
    with_prefix_counts,
)

FRAGMENTS = [
    *"aeilnrstvmd'' .!<|>7\n",
    "'re",
    "'LL",
    "tion",
    "<|endoftext|>",
    "<|startoftext|>",
    "İ",
    "Σ",
    "字",
    "🙂",
]
FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "\x1c",
    "\x85",
    "\x00",
    "²",
    "ß",
]


@pytest.fixture(scope="module")
def file():
    return resolve_tokenizer_path(None)


@pytest.fixture(scope="module")
def encoded_length(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter(file):
    return PrefixCounter(load_vocabulary(file))


def assert_prefix_counts_exact(counter, encoded_length, texts):
    for original, (normalized, prefix_counts) in zip(
        texts, counter.tables(texts), strict=True
    ):
        assert prefix_counts.tolist() == [
            encoded_length(normalized[:end]) for end in range(len(normalized) + 1)
        ]
        assert prefix_counts[-1] == encoded_length(original)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        min_size=1,
    )
)
def test_prefix_counts_match_tokenizer(counter, encoded_length, texts):
    assert_prefix_counts_exact(counter, encoded_length, texts)


def test_large_batch_counts_are_exact_after_cache_eviction(
    counter, encoded_length, monkeypatch
):
    rng = random.Random(4)
    syllables = ["a", "aa", "the", "ing", "er", "tion", "ha", "é", "s", "on", "!", "."]
    monkeypatch.setattr(prefix_counter, "_MAX_REMEMBERED_CHARS", 100)
    for _ in range(2):
        words = [
            "".join(rng.choices(syllables, k=rng.randrange(1, 9))) for _ in range(1_500)
        ]
        assert_prefix_counts_exact(
            counter, encoded_length, [*words, "a" * 300, "ha" * 150]
        )


def test_lookup_time_does_not_scale_with_cache_size(file):
    rng = random.Random(5)
    counter = PrefixCounter(load_vocabulary(file))

    def measure_lookup_seconds():
        return min(
            timeit.repeat(
                lambda: counter.tables(["a few words"]),
                timer=time.thread_time,
                number=20,
                repeat=9,
            )
        )

    baseline_seconds = measure_lookup_seconds()
    counter.tables(
        [
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=7))
                for _ in range(400_000)
            )
        ]
    )
    assert measure_lookup_seconds() < 4 * baseline_seconds


def test_counts_are_exact_with_hash_collisions(file, encoded_length, monkeypatch):
    monkeypatch.setattr(prefix_counter, "_SLOT_BITS", 1)
    rng = random.Random(6)
    counter = PrefixCounter(load_vocabulary(file))
    words = [
        "t",
        "th",
        "the",
        "thex",
        "thexq",
        "hexq",
        "'",
        "'r",
        "'re",
        "!",
        "!!",
        "\x00",
        "\x00!",
        "字",
        "字字",
    ]
    for _ in range(200):
        assert_prefix_counts_exact(
            counter, encoded_length, [" ".join(rng.choices(words, k=3))]
        )


def test_counts_are_exact_for_concatenated_vocabulary_tokens(
    file, counter, encoded_length
):
    rng = random.Random(7)
    tokens = sorted(
        token.removesuffix("</w>")
        for token in Tokenizer.from_file(file).get_vocab()
        if token.isascii()
    )
    assert_prefix_counts_exact(
        counter,
        encoded_length,
        ["".join(rng.choices(tokens, k=2)) for _ in range(8_000)],
    )


def test_counts_and_budgets_handle_edge_cases_and_duplicate_rows(
    spark, file, encoded_length
):
    texts = [*EDGE_CASE_TEXTS, "They're internationalization <|endoftext|> experts"]
    docs_df = with_conflicting_columns(documents(spark, texts))
    expected = {}
    for doc_id, text in enumerate(text or "" for text in texts):
        fitting_chars = max(
            end
            for end in range(min(len(text), 200) + 1)
            if encoded_length(text[:end]) <= 3
        )
        expected[doc_id, encoded_length(text), fitting_chars, "mine"] = 2
    result_df = count_tokens(docs_df.union(docs_df), file, budget=3)
    assert (
        collect_row_counts(result_df, "doc_id", "n_tokens", "fitting_chars", "size")
        == expected
    )
    assert count_tokens(documents(spark, []), file).count() == 0


def test_stored_prefix_counts_are_queryable_without_tokenizer(
    spark, file, encoded_length, tmp_path
):
    text = "Cafe\N{COMBINING ACUTE ACCENT} owners weren't complaining."
    normalized = unicodedata.normalize("NFC", text)
    with_prefix_counts(documents(spark, [text, None]), file).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    actual = collect_by_id(
        stored_df.select(
            "doc_id",
            prefix_token_count(lit(9)),
            truncate_to_budget(lit(4)),
            truncate_to_budget(lit(99)),
        )
    )
    assert tuple(actual[0]) == (
        0,
        encoded_length(normalized[:9]),
        "Café owners weren't ",
        normalized,
    )
    assert tuple(actual[1]) == (1, 0, "", "")


def test_rejects_unsupported_tokenizer(file):
    with pytest.raises(ValueError, match="word ends"):
        load_vocabulary(Path(file).with_name("byte_bpe_50k.json"))
