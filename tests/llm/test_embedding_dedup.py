import math

import numpy as np
import pytest

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    create_dataframe,
    reference_connected_components,
    with_conflicting_columns,
)
from viewtide.llm import embedding_dedup
from viewtide.llm.crowds import NO_DENSE_CLUSTER, assign_dense_clusters
from viewtide.llm.embedding_dedup import group_similar_vectors
from viewtide.llm.pivots import candidates, find_nearest_pivots, plan_index

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )


def get_groups_and_expected_links(spark, vectors, **options):
    """Return the groups found by the index and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(float)
    groups_df = group_similar_vectors(
        create_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), **options
    )
    return groups_df.orderBy("vec_id").toPandas(), (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("length", [2, 8, 64])
def test_high_recall_and_no_false_positives_near_threshold(spark, length):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(600, length)))
    vectors = np.concatenate(
        [
            base,
            random_vectors_at_cosine(rng, base[20:], 0.9001),
            random_vectors_at_cosine(rng, base[:20], 0.8999),
        ]
    )
    groups, expected_links = get_groups_and_expected_links(spark, vectors)
    assert (groups.n_links <= expected_links.sum(axis=1)).all()
    assert groups.n_links.sum() >= 0.97 * expected_links.sum()


@pytest.mark.parametrize("length, threshold", [(64, 0.9), (12, 0.9), (300, 0.8)])
def test_index_plan_maintains_recall_for_one_billion_vectors(length, threshold):
    rng = np.random.default_rng(5)
    plan = plan_index(length, 10**9, threshold, recall=0.995, seed=0)
    base = normalize_rows(rng.normal(size=(300, length)))
    pairs = zip(
        *(
            find_nearest_pivots(vectors, plan.pivots, seed=0)[:, None]
            for vectors in (base, random_vectors_at_cosine(rng, base, threshold))
        )
    )
    candidate_counts = [
        sum(
            candidates(a, b, pivot, plan).item()
            for pivot in set(a[0, : plan.posted]) & set(b[0, : plan.posted])
        )
        for a, b in pairs
    ]
    assert max(candidate_counts) == 1 and sum(candidate_counts) >= 0.97 * len(base)


@pytest.mark.parametrize("sample_rows", [0, 4096], ids=["unrecognized", "recognized"])
def test_duplicate_clusters_and_chains_have_exact_link_counts_across_blocks(
    spark, without_broadcasts, sample_rows
):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(100, 32)))
    chain = [base[2]]
    for _ in range(20):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.94))
    near_duplicates = random_vectors_at_cosine(rng, np.tile(base[0], (150, 1)), 0.99)
    vectors = rng.permutation(
        np.concatenate(
            [
                base,
                near_duplicates,
                near_duplicates[:5],
                np.tile(base[1], (60, 1)),
                [4 * base[1]],
                chain,
            ]
        )
    )
    groups, expected_links = get_groups_and_expected_links(
        spark, vectors, block_rows=40, sample_rows=sample_rows
    )
    assert groups.n_links.tolist() == expected_links.sum(axis=1).tolist()
    assert groups.component_id.tolist() == list(
        reference_connected_components(
            range(len(vectors)), np.argwhere(expected_links).tolist()
        ).values()
    )
    assert (groups.kept == (groups.vec_id == groups.component_id)).all()


def test_dense_cluster_radius_is_half_the_threshold_angle():
    angles = math.acos(0.9) / 2 * np.array([-1.0001, -0.9999, 0, 0.9999, 1.0001])
    centres = [np.array([1.0, 0.0, 0.0]), np.array([1.0, 0.0])]
    cluster_ids = assign_dense_clusters(
        np.column_stack([np.cos(angles), np.sin(angles)]), centres, 0.9
    )
    assert cluster_ids.tolist() == [NO_DENSE_CLUSTER, 1, 1, 1, NO_DENSE_CLUSTER]


def test_links_are_counted_once_across_adjacent_clusters_and_outliers(spark):
    angles = np.random.default_rng(2).normal(np.repeat([0.0, 0.4, 0.8, 3.0], 100), 0.12)
    groups, expected_links = get_groups_and_expected_links(
        spark,
        np.column_stack([np.cos(angles), np.sin(angles)]),
        block_rows=60,
        recall=1.0,
    )
    assert groups.n_links.tolist() == expected_links.sum(axis=1).tolist()
    assert groups.component_id.tolist() == [0] * 300 + [300] * 100


def test_tiled_row_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = embedding_dedup._tiles
    tiled_row_counts = []

    def spy_on_tiles(*args):
        tiled_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    base = normalize_rows(rng.normal(size=(200, 32)))
    for num_duplicates in (500, 2_000):
        vectors = np.concatenate(
            [
                base,
                random_vectors_at_cosine(
                    rng, np.tile(base[0], (num_duplicates, 1)), 0.985
                ),
            ]
        )
        groups, expected_links = get_groups_and_expected_links(
            spark, vectors, block_rows=50, sample_rows=100
        )
        assert groups.n_links.tolist() == expected_links.sum(axis=1).tolist()
    assert tiled_row_counts[1] <= 4 * tiled_row_counts[0]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, None),
        (21, [1e-30, 2e-30]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (None, [1.0, 2.0])]
    expected = {
        (vec_id, 0, vec_id, True): 1
        for vec_id in [*range(len(invalid_vectors)), 22, 23, None]
    }
    groups_df = group_similar_vectors(
        with_conflicting_columns(create_dataframe(spark, rows, VECTORS_SCHEMA))
    )
    assert collect_row_counts(groups_df) == expected | {
        (20, 1, 20, True): 1,
        (21, 1, 20, False): 1,
    }


def test_empty_input(spark):
    assert (
        group_similar_vectors(create_dataframe(spark, [], VECTORS_SCHEMA)).count() == 0
    )
