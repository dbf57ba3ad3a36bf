"""Group near-duplicate embeddings using a pivot-permutation index.

The inverted lists store only ids and compact signatures, regardless of vector dimension. A full vector is
shuffled only to the lists where it has a candidate match, for exact cosine verification. Vectors in a dense
cluster (the ``crowd`` column) are indexed as usual but compared only with vectors outside that cluster, so
the work stays linear for large groups of near-duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from viewtide.llm.batches import list_array, struct_array
from viewtide.llm.components import connected_components, merge_labels
from viewtide.llm.crowds import NO_DENSE_CLUSTER, assign_dense_clusters, find_centres
from viewtide.llm.frames import join_lookup, broadcast_if_small, with_struct_fields
from viewtide.llm.pivots import (
    DESCRIBED,
    PivotPlan,
    candidates,
    find_nearest_pivots,
    plan_index,
    iter_unit_vectors_by_dimension,
)
from viewtide.sources.workspace import materialize

_TILE = ("list", "first_block", "second_block")
_STEP_ROWS = 1024
# Each posting counts as this many narrow rows towards the broadcast threshold.
_ROWS_PER_POSTING = 4
# Above this candidate density, one matrix multiplication is cheaper than a dot product per pair.
_DENSE_SHARE = 1 / 32


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    block_rows: int = 8192,
    seed: int = 0,
    sample_rows: int = 4096,
) -> DataFrame:
    """Link the ``embedding`` pairs found by the index whose cosine similarity is at least ``threshold``.

    The index is tuned to reach roughly ``recall`` for pairs exactly at the threshold; recall is higher for
    more similar pairs. Inverted lists longer than ``block_rows`` are split across tasks. Similarities use
    double precision. Exact duplicates are indexed once, and tasks emit only counts and one link per vector
    instead of all pairs. Dense clusters are detected from a sample of at most ``sample_rows`` vectors; any
    that the sample misses are linked through the index.

    Returns one row per integer ``vec_id`` with its ``n_links``, its ``component_id`` (the smallest id in its
    connected component), and ``kept``, which is true for that smallest id.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked.
    Vectors of different dimensions are never linked to each other. Rows with the same id are deduplicated to
    the maximum valid vector. Rows with a null id collapse into one row, which is kept and has no links.
    Other columns are ignored.
    """
    valid_embedding = when(
        _is_valid_vector(col("embedding")) & col("vec_id").isNotNull(), col("embedding")
    )
    rows = vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(valid_embedding).alias("vector")
    )
    content_hash = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    rows = materialize(
        rows.withColumn("content", when(col("vector").isNotNull(), content_hash))
    )
    valid_df = rows.dropna().withColumn("length", size("vector"))
    distinct_df = materialize(
        _build_vector_signatures(
            valid_df,
            find_centres(valid_df, threshold, sample_rows),
            threshold,
            recall,
            seed,
        )
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for left, right, is_candidate in _iter_candidate_blocks(tile):
            has_candidate[left] |= is_candidate.any(axis=1)
            has_candidate[right] |= is_candidate.any(axis=0)
        return tile.filter(has_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile.sort_by("node"), threshold)

    tiles_df = _tiles(
        distinct_df.select("node", "length", "plan", "description", "crowd", "lists"),
        block_rows,
    )
    candidates_df = materialize(
        tiles_df.groupBy(*_TILE).applyInArrow(filter_candidates, tiles_df.schema)
    )
    candidates_df = broadcast_if_small(
        candidates_df, _ROWS_PER_POSTING * candidates_df.count()
    )
    candidate_vectors_df = distinct_df.select("node", "copies", "vector").join(
        candidates_df, "node"
    )
    verified_df = candidate_vectors_df.groupBy(*_TILE).applyInArrow(
        verify_tile, "node long, root long, links long"
    )
    links_df = materialize(verified_df.union(_link_dense_clusters(distinct_df)))

    components_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(links_df.filter(col("node") != col("root"))),
            "node",
            "left",
        )
        .select(
            "content",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_id = coalesce("root", "vec_id")
    return join_lookup(
        rows.drop("vector"), components_df, "content", "vec_id", rows.count()
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _build_vector_signatures(
    rows: DataFrame,
    centres: list[np.ndarray],
    threshold: float,
    recall: float,
    seed: int,
) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``copies``, ``plan``, ``description``, ``lists`` and ``crowd``."""

    @arrow_udf("pivots long, posted long, min_shared long")
    def build_plans(dimensions: pa.Array, counts: pa.Array) -> pa.Array:
        shapes = zip(dimensions.to_pylist(), counts.to_pylist())
        return pa.array(
            [
                plan_index(dimension, count, threshold, recall, seed)._asdict()
                for dimension, count in shapes
            ]
        )

    @arrow_udf("description binary, lists array<int>, crowd int")
    def compute_signatures(vectors: pa.Array, plans: pa.Array) -> pa.Array:
        posting_counts = plans.field("posted").to_numpy()
        nearest_pivots = np.empty((len(vectors), DESCRIBED), "<u2")
        cluster_ids = np.empty(len(vectors), np.int32)
        for indices, unit_vectors in iter_unit_vectors_by_dimension(vectors):
            nearest_pivots[indices] = find_nearest_pivots(
                unit_vectors, plans[indices[0]]["pivots"].as_py(), seed
            )
            cluster_ids[indices] = assign_dense_clusters(
                unit_vectors, centres, threshold
            )
        lists = list_array(
            posting_counts,
            nearest_pivots[np.arange(DESCRIBED) < posting_counts[:, None]].astype(
                np.int32
            ),
        )
        return struct_array(
            description=pa.array(map(bytes, nearest_pivots), pa.binary()),
            lists=lists,
            crowd=cluster_ids,
        )

    plans_df = materialize(
        rows.groupBy("length")
        .count()
        .select("length", build_plans("length", "count").alias("plan"))
    )
    distinct_df = rows.groupBy("content", "length", "vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    return with_struct_fields(
        join_lookup(distinct_df, plans_df, "length", "node"),
        compute_signatures("vector", "plan"),
    )


def _link_dense_clusters(vectors: DataFrame) -> DataFrame:
    """Return each dense cluster member with its ``root`` (the smallest node) and its ``links`` to other members."""
    members_df = vectors.filter(col("crowd") != NO_DENSE_CLUSTER)
    clusters_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer clusters than sampled vectors.
    members_df = members_df.join(broadcast(clusters_df), "crowd")
    return members_df.select(
        "node", "root", (col("size") - col("copies")).alias("links")
    )


def _tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign vectors to their inverted lists, split long lists into blocks, and form one tile per block pair.

    The largest dense cluster in each list gets separate blocks with negative ids, which are never paired
    with each other.
    """
    postings_df = vectors.withColumn("pivot", explode("lists")).withColumn(
        "list", struct("length", "pivot")
    )
    postings_df = join_lookup(
        postings_df,
        materialize(_plan_block_layouts(postings_df, block_rows)),
        "list",
        "node",
    ).fillna({"blocks": 1})
    in_largest_cluster = col("crowd") == col("largest")
    node_hash = xxhash64("node")
    paired_blocks = sequence(
        when(~in_largest_cluster, -col("crowd_blocks")).otherwise(0), col("blocks") - 1
    )
    return (
        postings_df.filter(col("blocks") > 0)
        .withColumn(
            "block",
            when(in_largest_cluster, -1 - pmod(node_hash, "crowd_blocks")).otherwise(
                pmod(node_hash, "blocks")
            ),
        )
        .withColumn("other", explode(paired_blocks))
        .withColumns(
            {
                "first_block": least("block", "other"),
                "second_block": greatest("block", "other"),
            }
        )
        .select(*_TILE, "block", "node", "plan", "description", "crowd")
    )


def _plan_block_layouts(postings_df: DataFrame, block_rows: int) -> DataFrame:
    """Compute the block layout of each list that contains a dense cluster or needs multiple blocks.

    Returns the ``largest`` cluster, its block count (``crowd_blocks``) and the number of remaining ``blocks``.
    """
    cluster = when(col("crowd") != NO_DENSE_CLUSTER, struct("count", "crowd"))
    list_stats = postings_df.groupBy("list", "crowd").count().groupBy("list")
    list_stats = list_stats.agg(
        F.max(cluster).alias("largest"), F.sum("count").alias("size")
    )
    largest_cluster_size = coalesce("largest.count", lit(0))
    layouts_df = list_stats.select(
        "list",
        col("largest.crowd").alias("largest"),
        ceil(largest_cluster_size / block_rows).alias("crowd_blocks"),
        ceil((col("size") - largest_cluster_size) / block_rows).alias("blocks"),
    )
    return layouts_df.filter((col("crowd_blocks") > 0) | (col("blocks") > 1))


def _iter_candidate_blocks(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, candidate mask) batches that cover each pair in the tile once."""
    [first_record] = tile.slice(0, 1).to_pylist()
    signatures = np.frombuffer(
        b"".join(tile["description"].to_pylist()), "<u2"
    ).reshape(-1, DESCRIBED)
    first_indices, second_indices = (
        np.flatnonzero(tile["block"].to_numpy() == first_record[name])
        for name in _TILE[1:]
    )
    plan = PivotPlan(**first_record["plan"])
    is_same_block = first_record["first_block"] == first_record["second_block"]
    cluster_ids = tile["crowd"].to_numpy()
    for row in range(0, len(first_indices), _STEP_ROWS):
        for column in range(
            row if is_same_block else 0, len(second_indices), _STEP_ROWS
        ):
            left = first_indices[row : row + _STEP_ROWS]
            right = second_indices[column : column + _STEP_ROWS]
            is_candidate = candidates(
                signatures[left], signatures[right], first_record["list"]["pivot"], plan
            )
            is_candidate &= (cluster_ids[left, None] != cluster_ids[right]) | (
                cluster_ids[right] == NO_DENSE_CLUSTER
            )
            yield left, right, (
                np.triu(is_candidate, 1)
                if is_same_block and row == column
                else is_candidate
            )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and smallest reachable id for each linked vector. The tile must be sorted by node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    [(_, vectors)] = iter_unit_vectors_by_dimension(tile["vector"].combine_chunks())
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right, is_candidate in _iter_candidate_blocks(tile):
        rows, columns = np.nonzero(is_candidate)
        if len(rows) > _DENSE_SHARE * is_candidate.size:
            similarities = (vectors[left] @ vectors[right].T)[rows, columns]
        else:
            similarities = np.einsum(
                "ij,ij->i", vectors[left[rows]], vectors[right[columns]]
            )
        src = left[rows[similarities >= threshold]]
        dst = right[columns[similarities >= threshold]]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        labels = merge_labels(labels, src, dst)
    return pa.table(
        {"node": nodes, "root": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)
