"""An R-tree of count vectors that finds candidate pairs of sets for a Jaccard similarity threshold.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The overlap
of two sets is at most the sum of their vectors' element-wise minima, and the same bound holds against
the upper corner of a bounding box. See Zhang et al., "An Efficient Framework for Exact Set Similarity
Search Using Tree Structure Indexes" (2017).
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from viewtide.llm.batches import parent_indices
from viewtide.llm.words import IntegerSets

GROUPS, FANOUT = 256, 16


def count_vectors(sets: IntegerSets) -> np.ndarray:
    """Build a uint8 count vector per set. Counts are clipped at 255; the overlap bounds account for the excess."""
    cells = parent_indices(sets.sizes) * GROUPS + sets.members % GROUPS
    return (
        np.bincount(cells, minlength=len(sets.sizes) * GROUPS)
        .clip(max=255)
        .astype(np.uint8)
        .reshape(-1, GROUPS)
    )


class _Node(NamedTuple):
    rows: np.ndarray
    tiles: tuple[int, int]
    sizes: tuple[int, int]
    upper: np.ndarray
    children: list


class CountTree:
    """A bulk-loaded R-tree over sets from multiple tiles. Only sets in the same tile are paired."""

    def __init__(
        self,
        tiles: np.ndarray,
        sizes: np.ndarray,
        points: np.ndarray,
        threshold: Fraction,
    ):
        self._tiles = tiles
        self._sizes = sizes
        self._points = points
        self._threshold = threshold
        self._uncounted = sizes - points.sum(axis=1, dtype=np.int64)
        self._root = self._load(np.arange(len(sizes)))

    def connect(
        self, labels: np.ndarray, overlap_fn: Callable[[int, int], int] | None = None
    ) -> np.ndarray:
        """Merge the component labels of candidate pairs, verifying their exact overlap if ``overlap_fn`` is given.

        Sets that already share a label are never compared, so a group of duplicates takes linear work.
        """
        labels, pending = labels.copy(), np.ones(len(labels), bool)
        for left, right in self._search(
            self._root, np.arange(len(labels)), labels, pending
        ):
            if labels[left] == labels[right]:
                continue
            if overlap_fn is None or self._is_enough(
                overlap_fn(left, right), self._sizes[left], self._sizes[right]
            ):
                labels[labels == labels[left]] = labels[right]
        return labels

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield each pair not pruned by the bounds exactly once."""
        rows = np.arange(len(self._sizes))
        return self._search(self._root, rows, rows, np.ones(len(rows), bool))

    def _load(self, rows: np.ndarray) -> _Node:
        """Bulk-load a subtree: sort rows by tile, then by the widest remaining axis, and split them evenly."""
        tiles = self._tiles[rows]
        sizes = self._sizes[rows]
        points = self._points[rows]
        node = _Node(
            rows,
            (tiles.min(), tiles.max()),
            (sizes.min(), sizes.max()),
            points.max(axis=0),
            [],
        )
        if len(rows) > FANOUT:
            widths = node.upper - points.min(axis=0)
            split_key = (
                sizes if np.ptp(sizes) >= widths.max() else points[:, widths.argmax()]
            )
            sorted_rows = rows[np.lexsort([split_key, tiles])]
            num_children = min(FANOUT, math.ceil(len(rows) / FANOUT))
            node.children.extend(
                self._load(child_rows)
                for child_rows in np.array_split(sorted_rows, num_children)
            )
        return node

    def _search(
        self, node: _Node, queries: np.ndarray, labels: np.ndarray, pending: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate pairs for all queries in one traversal. The caller may update ``labels`` between yields."""
        tiles = self._tiles[queries]
        queries = queries[
            pending[queries] & (tiles >= node.tiles[0]) & (tiles <= node.tiles[1])
        ]
        node_labels = labels[node.rows]
        if (node_labels == node_labels[0]).all():
            queries = queries[labels[queries] != node_labels[0]]
        max_overlap = np.minimum(self._bound(queries, node.upper), node.sizes[1])
        queries = queries[
            self._is_enough(
                max_overlap,
                self._sizes[queries],
                np.maximum(max_overlap, node.sizes[0]),
            )
        ]
        if len(queries) and not node.children:
            yield from self._survivors(node.rows, queries, labels)
        elif len(queries):
            for child in node.children:
                yield from self._search(child, queries, labels, pending)
        # These sets have been checked against every query, so they can now be skipped as queries themselves.
        pending[node.rows] = False

    def _survivors(
        self, entries: np.ndarray, queries: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple]:
        query_col = queries[:, None]
        is_eligible = (self._tiles[query_col] == self._tiles[entries]) & (
            labels[query_col] != labels[entries]
        )
        is_eligible &= (query_col > entries) | (query_col != entries).all(
            axis=1, keepdims=True
        )
        sizes = self._sizes[query_col], self._sizes[entries]
        query_indices, entry_indices = np.nonzero(
            is_eligible & self._is_enough(np.minimum(*sizes), *sizes)
        )
        queries = queries[query_indices]
        entries = entries[entry_indices]
        max_overlap = self._bound(queries, self._points[entries])
        is_candidate = self._is_enough(
            max_overlap, self._sizes[queries], self._sizes[entries]
        )
        return zip(queries[is_candidate].tolist(), entries[is_candidate].tolist())

    def _bound(self, queries: np.ndarray, corners: np.ndarray) -> np.ndarray:
        return (
            np.minimum(self._points[queries], corners).sum(axis=1, dtype=np.uint16)
            + self._uncounted[queries]
        )

    def _is_enough(self, overlap, left_size, right_size):
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            left_size + right_size - overlap
        )
