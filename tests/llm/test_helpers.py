"""Tests for word tokenization, rebatching, sampling and connected components."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    create_dataframe,
    reference_connected_components,
    spaced_words,
)
from viewtide.llm.batches import iter_text_chunks, rebatch_by_key
from viewtide.llm.components import LINKS_SCHEMA, connected_components
from viewtide.llm.frames import bounded_sample
from viewtide.llm.words import ALPHANUMERIC, NON_SPACE, Words


@pytest.mark.parametrize(
    "word_bytes, plain", [(ALPHANUMERIC, alphanumeric_words), (NON_SPACE, spaced_words)]
)
def test_words_match_reference_regex_and_hash_without_collisions(word_bytes, plain):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(f"a{chr(code)}" for code in range(300)),
        *("y" * size + "z" for size in range(70)),
    ]
    words = Words(pa.array(["skipped", *texts, "y" * 70])[1:], word_bytes)
    expected = [plain(text) for text in [*texts, "y" * 70]]
    decoded_words = [word.decode() for word in words.spelled().to_pylist()]
    assert words.counts.tolist() == list(map(len, expected))
    assert decoded_words == [word for text_words in expected for word in text_words]
    assert (
        len(set(decoded_words))
        == len(set(words.hashes()))
        == len(set(zip(decoded_words, words.hashes())))
    )


def test_lowercases_sliced_array_without_nulls():
    assert Words(pa.array(["Before it", "A B", "C"])[1:]).spelled().to_pylist() == [
        b"a",
        b"b",
        b"c",
    ]


def test_chunking_preserves_texts_and_order():
    chunks = list(
        iter_text_chunks(
            [pa.array(EDGE_CASE_TEXTS), pa.array([], pa.string())], limit=1_000
        )
    )
    assert (
        len(chunks) > 3
        and [text for chunk in chunks for text in chunk.to_pylist()] == EDGE_CASE_TEXTS
    )


def test_rebatching_keeps_each_key_in_one_batch():
    keys = sorted(random.Random(0).choices(range(40), [30] + [1] * 39, k=500))
    batches = pa.table({"key": keys}).to_batches(37)
    groups = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", limit=80)
    ]
    assert [key for group in groups for key in group] == keys
    assert len(groups) > 10 and all(
        previous[-1] < current[0] for previous, current in pairwise(groups)
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(5_000, numPartitions=count), 50, "id").collect()
        for count in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50


def test_components_converge_to_min_id_on_chain_star_and_random_graphs(
    spark, without_broadcasts
):
    rng = random.Random(1)
    edges = [*pairwise(range(-40, 0)), *pairwise(rng.sample(range(100, 200), 100))]
    edges += [(1_000, leaf) for leaf in range(900, 1_200) if leaf != 1_000] * 2
    edges += [tuple(rng.sample(range(2**40, 2**40 + 300), 2)) for _ in range(200)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_dataframe(
            spark, [(max(edge), min(edge)) for edge in edges], LINKS_SCHEMA
        )
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
