import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_dataframe,
    reference_connected_components,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.test_physical_plans import get_physical_plan
from viewtide.llm.count_tree import CountTree, count_vectors
from viewtide.llm.jaccard_join import JaccardJoin
from viewtide.llm.words import shingle_sets


def build_shingle_sets_and_links(texts, threshold_percent=80, shingle_size=5):
    sets = []
    for words in map(spaced_words, texts):
        sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    overlaps = {
        pair: len(sets[pair[0]] & sets[pair[1]])
        for pair in combinations(range(len(sets)), 2)
    }
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= threshold_percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    return sets, links


def brute_force_clusters(texts, threshold_percent=80, shingle_size=5):
    sets, links = build_shingle_sets_and_links(texts, threshold_percent, shingle_size)
    component_ids = reference_connected_components(range(len(sets)), links)
    return {
        (doc_id, len(shingles), component_ids[doc_id]): 1
        for doc_id, shingles in enumerate(sets)
    }


def generate_near_threshold_texts(seed):
    """Generate edited variants, an edit chain, many exact duplicates, and distinct texts that share a passage."""
    rng = random.Random(seed)
    base_texts = [random_text(rng, size) for size in (6, 12, 30, 60, 60, 100, 150)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(5))
        for base in base_texts
        for _ in range(25)
    ] + [base_texts[-1]] * 60
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        f"{base_texts[3]} {random_text(rng, rng.randrange(4, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    rng = random.Random(9)
    long_text = random_text(rng, 90_000)
    texts = [
        *generate_near_threshold_texts(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 1_900),
    ]
    assert collect_row_counts(
        JaccardJoin().groups(with_conflicting_columns(documents(spark, texts)))
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("percent, width", [(80, 5), (65, 3)])
def test_splitting_cells_into_blocks_preserves_links(
    spark, without_broadcasts, percent, width
):
    texts = generate_near_threshold_texts(percent)
    groups_df = JaccardJoin(percent / 100, width, block_shingles=2_500).groups(
        documents(spark, texts)
    )
    assert collect_row_counts(groups_df) == brute_force_clusters(texts, percent, width)


def build_cells(spark, prefixes):
    rows = [(doc_id, 5, b"", prefix, 1) for doc_id, prefix in enumerate(prefixes)]
    schema = "doc_id long, size long, point binary, prefix array<long>, indexed int"
    return JaccardJoin._cells(create_dataframe(spark, rows, schema))


def test_index_and_probe_shingles_are_each_shuffled_once(spark, without_broadcasts):
    cells_df = build_cells(spark, [[10, 11], [12, 10], [12, 11], [13, 11]])
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*shingle", get_physical_plan(cells_df)
            )
        )
        == 2
    )
    assert collect_row_counts(cells_df, "cell", "doc_id") == {
        (0, 0): 1,
        (0, 1): 1,
        (1, 1): 1,
        (1, 2): 1,
    }


def test_hot_shingle_uses_broadcast_join(spark, without_broadcasts):
    cells_df = build_cells(
        spark, [[10, 7], [11, 10], *([7, 100 + i] for i in range(300))]
    )
    assert re.search(r"BroadcastHashJoin \[shingle", get_physical_plan(cells_df))
    expected = [(0, 0), (0, 1), (2, 0), *((2, doc_id) for doc_id in range(2, 302))]
    assert collect_row_counts(cells_df, "cell", "doc_id") == dict.fromkeys(expected, 1)


def test_batch_shingling_has_bounded_memory_and_matches_per_text_results():
    rng = random.Random(2)
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            *(random_text(rng, 500) for _ in range(1_500)),
            *EDGE_CASE_TEXTS,
        ]
    )
    tracemalloc.start()
    try:
        sets = shingle_sets(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * sets.members.nbytes
    expected = [
        shingle_sets(texts[i : i + 1], 5).members.tolist() for i in range(len(texts))
    ]
    assert [shingles.tolist() for shingles in sets.each()] == expected


def test_pairs_and_link_counts_match_brute_force(spark, without_broadcasts):
    texts = [*generate_near_threshold_texts(3), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    sets, links = build_shingle_sets_and_links(texts)
    result = JaccardJoin(block_shingles=2_500).similar_texts(
        with_conflicting_columns(documents(spark, texts))
    )
    sizes = {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in links}
    assert collect_row_counts(result.pairs) == {
        (
            a,
            b,
            texts.count(texts[a]),
            texts.count(texts[b]),
            intersection,
            union,
            intersection / union,
        ): 1
        for (a, b), (intersection, union) in sizes.items()
        if (texts.index(texts[a]), texts.index(texts[b])) == (a, b)
    }
    degrees = Counter(doc_id for link in links for doc_id in link)
    assert collect_row_counts(result.link_counts()) == {
        (doc_id, degrees[doc_id]): 1 for doc_id, shingles in enumerate(sets) if shingles
    }


def test_pairs_handle_exact_threshold_duplicate_rows_and_nulls(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f g h"),
    ]
    rows += [
        (None, "a b c d e f g h"),
        (3, None),
        (4, " "),
        (5, "alone"),
        (5, "and apart"),
    ]
    result = JaccardJoin().similar_texts(
        create_dataframe(spark, rows, "doc_id long, text string")
    )
    assert collect_row_counts(result.pairs) == {(1, 2, 1, 2, 4, 5, 0.8): 1}
    assert collect_row_counts(result.members) == {
        (1, 1, 1): 1,
        (2, 2, 2): 1,
        (3, 2, 2): 1,
        (5, 5, 1): 1,
    }


def test_count_tree_skips_dissimilar_and_already_connected_pairs():
    rng = random.Random(1)
    base = random_text(rng, 200)
    sets = shingle_sets(
        pa.array(
            [random_text(rng, 200) for _ in range(500)]
            + [apply_random_edits(rng, base, 1) for _ in range(500)]
        ),
        5,
    )
    shingles, verified_pairs = sets.each(), []

    def count_overlap(left, right):
        verified_pairs.append((left, right))
        return len(np.intersect1d(shingles[left], shingles[right]))

    tree = CountTree(
        np.zeros(1_000, int), sets.sizes, count_vectors(sets), Fraction(4, 5)
    )
    assert (
        len(set(tree.connect(np.arange(1_000), count_overlap))) == 501
        and len(verified_pairs) == 499
    )


def test_deduplication_handles_exact_threshold_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A b c d e f g\nh"),
        (3, "a b c d e f g"),
        (None, "x y"),
        (None, "x y"),
    ]
    rows += [(4, "x y"), (4, "x y"), (4, "p q"), (5, "P  q"), (5, "p q"), (6, None)]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    )
    expected_groups = {
        (1, 1): 1,
        (2, 1): 1,
        (3, 3): 1,
        (None, None): 2,
        (4, 4): 3,
        (5, 4): 2,
        (6, 6): 1,
    }
    assert (
        collect_row_counts(JaccardJoin().groups(docs_df), "doc_id", "component_id")
        == expected_groups
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (1,): 1,
        (3,): 1,
        (None,): 2,
        (4,): 2,
        (6,): 1,
    }


def test_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0
    assert JaccardJoin().similar_texts(documents(spark, [])).link_counts().count() == 0
