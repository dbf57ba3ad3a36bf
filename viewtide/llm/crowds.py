"""Find dense clusters, in which every pair of vectors meets the similarity threshold, without pairwise comparison.

Two vectors within half the threshold angle of the same centre are within the full angle of each other.
This holds for any centre, so centres can be estimated from a sample: a poor one only affects performance.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from viewtide.llm.frames import bounded_sample
from viewtide.llm.pivots import iter_unit_vectors_by_dimension

NO_DENSE_CLUSTER = -1
# Minimum number of sampled vectors per cluster, which bounds the number of centres.
_MIN_CLUSTER_SAMPLES = 8
# Safety margin well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def find_centres(
    vectors: DataFrame, threshold: float, sample_rows: int
) -> list[np.ndarray]:
    """Return unit-length centres of the large clusters among ``sample_rows`` valid vectors, sampled by ``vec_id``."""
    sample = bounded_sample(
        vectors.select("vec_id", "vector"), sample_rows, "vec_id"
    ).toArrow()
    matrices = iter_unit_vectors_by_dimension(sample["vector"].combine_chunks())
    return [
        centre
        for _, unit_vectors in matrices
        for centre in _iter_centres(unit_vectors, threshold)
    ]


def assign_dense_clusters(
    unit_vectors: np.ndarray, centres: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the index of the first centre within half the threshold angle of each vector, or ``NO_DENSE_CLUSTER``."""
    centre_indices = [
        index
        for index, centre in enumerate(centres)
        if len(centre) == unit_vectors.shape[1]
    ]
    if not centre_indices:
        return np.full(len(unit_vectors), NO_DENSE_CLUSTER)
    cosines = unit_vectors @ np.column_stack(
        [centres[index] for index in centre_indices]
    )
    is_near = cosines >= math.sqrt((1 + threshold) / 2) + _MARGIN
    return np.where(
        is_near.any(axis=1),
        np.take(centre_indices, is_near.argmax(axis=1)),
        NO_DENSE_CLUSTER,
    )


def _iter_centres(unit_vectors: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    unassigned = np.ones(len(unit_vectors), bool)
    for i, seed in enumerate(unit_vectors):
        if (
            unassigned[i]
            and (
                members := unassigned & (unit_vectors @ seed > max(threshold, 0))
            ).sum()
            >= _MIN_CLUSTER_SAMPLES
        ):
            unassigned &= ~members
            vector_sum = unit_vectors[members].sum(axis=0)
            yield vector_sum / np.linalg.norm(vector_sum)
