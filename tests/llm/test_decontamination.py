import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    documents,
    create_dataframe,
    random_text,
    with_conflicting_columns,
)
from viewtide.llm.decontamination import find_contamination
from viewtide.llm.fm_index import FMIndex

ITEMS_SCHEMA = "item_id long, text string"


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    text = [*text, 3]
    index = FMIndex(np.array(text))
    [first_row], [count] = index.search(
        np.array(pattern), np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def brute_force_contamination(text, items):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return words, hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 3_000, "broadcast_bytes": 1_000}]
)
def test_hits_items_and_spans_match_brute_force(spark, options):
    rng = random.Random(2)
    items = [
        (item_id, random_text(rng, rng.choice([1, 3, 13, 14, 40]), 300))
        for item_id in range(25)
    ]
    items += [
        (100, items[4][1]),
        items[5],
        (None, "nameless item"),
        (7, None),
        (8, "..."),
        (9, "b a b"),
        (30, "字 🙂"),
    ]
    item_texts = [text.upper() for _, text in items if text]
    texts = [
        ", ".join(
            rng.choice(item_texts)[rng.choice([0, 0, 9]) :]
            + " "
            + random_text(rng, rng.choice([0, 300]))
            for _ in "ab"
        )
        for _ in range(60)
    ]
    long_item = next(text for _, text in items if len(text.split()) == 13).split()
    texts += [
        "a nameless item",
        " ".join(long_item[:6]),
        " ".join(long_item[6:]),
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            with_conflicting_columns(documents(spark, texts)),
            create_dataframe(spark, items, ITEMS_SCHEMA),
            **options,
        )
    )
    for doc_id, text in enumerate(texts):
        row, (words, hit_positions, item_ids) = rows_by_id[
            doc_id
        ], brute_force_contamination(text, items)
        assert (row.n_words, row.n_hit, row["items"], row.size) == (
            len(words),
            len(hit_positions),
            item_ids,
            "mine",
        )
        assert row.contaminated == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        )
        assert [span.first_word for span in row.spans] == sorted(
            i for i in hit_positions if i - 1 not in hit_positions
        )
        assert alphanumeric_words(row.clean_text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row.clean_text == text
    assert {row.contaminated for row in rows_by_id.values() if row.n_hit} == {
        False,
        True,
    }


def test_threshold_is_inclusive_and_duplicate_rows_are_preserved(spark):
    rows = [(1, "É secret! " + "x " * 18)] * 2 + [(None, "É secret! " + "x " * 19)]
    result_df = find_contamination(
        create_dataframe(spark, rows, "doc_id long, text string"),
        create_dataframe(spark, [(1, "Secret")], ITEMS_SCHEMA),
    )
    assert collect_row_counts(
        result_df.selectExpr("doc_id", "contaminated", "left(clean_text, 5)")
    ) == {
        (1, True, "É ! x"): 2,
        (None, False, "É ! x"): 1,
    }


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), create_dataframe(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, ["a"]), create_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert collect_row_counts(result_df, "n_words", "n_hit", "clean_text") == {
        (1, 0, "a"): 1
    }
