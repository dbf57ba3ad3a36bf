"""Distributed connected components over integer ids. No component has to fit in a single task or on the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit, stack

from viewtide.llm.batches import rebatch_by_key
from viewtide.llm.frames import join_lookup
from viewtide.sources.workspace import materialize

LINKS_SCHEMA = "node long, root long"
_CONTRACTED_BYTES = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its connected component, returned as ``root``.

    Input edges point from a ``node`` to a smaller ``root``. Component roots get no output row.
    Two steps alternate, neither of which adds edges: local contraction within each task, and
    pointer jumping, which halves path lengths. Edges are partitioned by their larger endpoint
    to avoid skew from high-degree roots.
    """
    edges = materialize(_contract_links(edges))
    while (edge_count := edges.count()) and not _is_star_forest(edges):
        next_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        joined = join_lookup(edges, next_roots, "root", "node", edge_count)
        edges = materialize(
            _contract_links(
                joined.select("node", coalesce("next_root", "root").alias("root"))
            )
        )
    return edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return labels after adding edges from ``left`` to ``right``. Each label is its component's smallest index."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        unmerged = np.flatnonzero(left != right)
        if not len(unmerged):
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents


def _contract_links(edges: DataFrame) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node", _CONTRACTED_BYTES):
            ids, endpoints = np.unique(
                np.concatenate([batch["node"], batch["root"]]), return_inverse=True
            )
            roots = ids[merge_labels(np.arange(len(ids)), *np.split(endpoints, 2))]
            yield pa.record_batch(
                {"node": ids[roots != ids], "root": roots[roots != ids]}
            )

    return (
        edges.select("node", "root")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge, LINKS_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("id", "is_node")
    )
    status_by_id = endpoints.groupBy("id").agg(
        (bool_or("is_node") & (count("*") > 1)).alias("is_unsettled")
    )
    return status_by_id.filter("is_unsettled").count() == 0
