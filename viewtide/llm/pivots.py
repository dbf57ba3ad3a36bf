"""Generate candidate vector pairs from signatures that list each vector's nearest pivots, nearest first.

Each vector is added to the posting lists of its first few pivots. Two vectors in the same list are
candidates if they share enough pivots. See Tellez et al., "Succinct Nearest Neighbor Search" (2011).

The pivots are seeded random directions, so the probability of finding a pair depends only on its cosine
similarity and can be measured in advance. It also means that a large group of near-duplicates can't skew
the pivots toward one region, as it would if they were sampled from the data.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

DESCRIBED = 32
MIN_PIVOTS = 256
MAX_PIVOTS = 1 << 16
# If a vector would need more postings than this, the number of pivots is reduced instead.
_MAX_POSTINGS_PER_VECTOR = 12
_TRIAL_PAIRS, _STEP_CELLS = 1_000, 1 << 21


class PivotPlan(NamedTuple):
    """Index parameters: the number of ``pivots``, postings per vector, and minimum pivots that candidates share."""

    pivots: int
    posted: int
    min_shared: int


def plan_index(
    dimension: int, num_vectors: int, threshold: float, recall: float, seed: int
) -> PivotPlan:
    """Return the most selective plan that achieves ``recall`` on simulated pairs at the cosine threshold.

    The pivot count scales with the square root of the vector count, balancing signature cost against list scans.
    """
    left, noise = np.random.default_rng(seed).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    right = left = normalize_rows(left)
    if dimension > 1:
        orthogonal = normalize_rows(
            noise - (noise * left).sum(axis=1, keepdims=True) * left
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    num_pivots = min(max(4 * math.isqrt(num_vectors), MIN_PIVOTS), MAX_PIVOTS)
    miss_rate = (1 - recall) / 2
    max_ranks = np.maximum.outer(np.arange(DESCRIBED), np.arange(DESCRIBED)) + 1
    while True:
        matches = (
            find_nearest_pivots(left, num_pivots, seed)[:, :, None]
            == find_nearest_pivots(right, num_pivots, seed)[:, None, :]
        )
        required_postings = np.where(matches, max_ranks, DESCRIBED).min(axis=(1, 2))
        num_postings = int(
            np.quantile(required_postings, 1 - miss_rate, method="higher")
        )
        if num_postings <= _MAX_POSTINGS_PER_VECTOR or num_pivots == DESCRIBED:
            return PivotPlan(
                num_pivots,
                num_postings,
                int(np.quantile(matches.sum(axis=(1, 2)), miss_rate, method="lower")),
            )
        num_pivots = max(num_pivots // 2, DESCRIBED)


def find_nearest_pivots(vectors: np.ndarray, num_pivots: int, seed: int) -> np.ndarray:
    """Return the ids of each unit vector's nearest pivots, nearest first."""
    directions = np.random.default_rng([seed, num_pivots]).standard_normal(
        (vectors.shape[1], num_pivots), np.float32
    )
    directions /= np.linalg.norm(directions, axis=0)
    signatures = []
    for batch in np.array_split(
        vectors, math.ceil(len(vectors) * num_pivots / _STEP_CELLS)
    ):
        distances = -batch.astype(np.float32) @ directions
        nearest = np.argpartition(distances, DESCRIBED - 1, axis=1)[:, :DESCRIBED]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        signatures.append(np.take_along_axis(nearest, order, axis=1).astype("<u2"))
    return np.concatenate(signatures)


def candidates(
    left: np.ndarray, right: np.ndarray, pivot: int, plan: PivotPlan
) -> np.ndarray:
    """Return a mask of candidate signature pairs in a pivot's posting list, excluding pairs in a lower pivot's list."""
    left_lists = left[:, : plan.posted]
    right_lists = right[:, : plan.posted].astype(np.int64)
    in_earlier_list = (
        _count_shared_pivots(left_lists, np.where(right_lists < pivot, right_lists, -1))
        > 0
    )
    return (_count_shared_pivots(left, right) >= plan.min_shared) & ~in_earlier_list


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow when extreme values are squared.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def iter_unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and L2-normalized float64 rows."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, normalize_rows(
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each left-right pair, using an inverted index of the right vectors."""
    pivot_ids, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_codes, right_codes = np.split(codes.reshape(-1, left.shape[1]), [len(left)])
    inverted_index = np.zeros((len(pivot_ids), len(right)), np.uint8)
    inverted_index[right_codes, np.arange(len(right))[:, None]] = 1
    counts = np.zeros((len(left), len(right)), np.uint8)
    for codes_at_rank in left_codes.T:
        counts += inverted_index[codes_at_rank]
    return counts
