"""Segment users by viewing behaviour, using k-means on sparse vectors stored in long format."""

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from viewtide.operators.lookup import lookup
from viewtide.operators.sizes import compute_task_count
from viewtide.operators.visits import identified
from viewtide.sources.tables import OutputDirectory, Table
from viewtide.sources.workspace import materialize

# Scale for summing products as fixed-point integers. Sums are then independent of row order, so
# identical vectors always get identical distances.
FIXED_POINT = 2.0**60
# Centre values are broadcast for up to this many of the most popular pages; the rest use a sort-merge join.
MAX_BROADCAST_PAGES = 250_000


class _SplitVectors(NamedTuple):
    """All rows partitioned ``by_user``, the ``popular`` page ids, and the ``rare`` rows for the remaining pages, if any."""

    by_user: DataFrame
    popular: DataFrame
    rare: DataFrame | None


def build_user_vectors(views: DataFrame) -> DataFrame:
    """Return one row per user and page with its ``views`` and a ``weight`` that is L2-normalized per user."""
    counts = (
        identified(views).groupBy("userid", "pageid").agg(F.count("*").alias("views"))
    )
    squared_views = F.pow("views", 2)
    squared_norms = counts.groupBy("userid").agg(F.sum(squared_views).alias("squares"))
    weight = sqrt(squared_views / col("squares"))
    return lookup(counts, squared_norms, ["userid"]).select(
        *counts.columns, weight.alias("weight")
    )


def fit_segments(
    vectors: DataFrame, centres: Table, count: int, tolerance: float = 0.02
) -> DataFrame:
    """Fit k-means and return each user's ``views``, ``segment`` and ``distance`` to the segment's centre.

    The centres are written to ``centres``, with one row per page and one column per segment. They are the
    means of the returned segments. Fitting stops when the fraction of users closer to another centre
    is at most ``tolerance``.

    The vectors are partitioned by user once and persisted; a user has at most one row per page. Each iteration
    shuffles or broadcasts only the centres, the assignments and the rows of rarely viewed pages.
    """
    by_user = vectors.repartition(compute_task_count(vectors), "userid").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        return _fit_kmeans(_split_by_popularity(by_user), centres, count, tolerance)
    finally:
        by_user.unpersist()


def _split_by_popularity(by_user: DataFrame) -> _SplitVectors:
    pages = materialize(by_user.groupBy("pageid").agg(F.count("*").alias("users")))
    remaining_capacity = MAX_BROADCAST_PAGES
    # Safe to collect: n rows produce fewer than sqrt(2n) distinct per-page user counts.
    for num_users, num_pages in sorted(
        pages.groupBy("users").count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - num_pages) < 0:
            popular = pages.filter(col("users") > num_users).select("pageid")
            return _SplitVectors(
                by_user,
                popular,
                materialize(by_user.join(broadcast(popular), "pageid", "left_anti")),
            )
    return _SplitVectors(by_user, pages.select("pageid"), None)


def _fit_kmeans(
    vectors: _SplitVectors, centres: Table, count: int, tolerance: float
) -> DataFrame:
    assignments_table = OutputDirectory(centres.spark).table("assignments")
    assignments = assignments_table.replace(
        _compute_distances(
            vectors,
            centres.replace(_initialize_centres(vectors.by_user, count)),
            range(count),
        )
    )
    while True:
        assignments = assignments.select("userid", col("nearest").alias("segment"))
        segment_sizes = dict(assignments.groupBy("segment").count().take(count))
        assigned_vectors = vectors.by_user.join(
            assignments.hint("shuffle_hash"), "userid"
        )
        means = [
            _sum_segment_weights(segment) / segment_sizes.get(segment, 1)
            for segment in range(count)
        ]
        updated_centres = centres.replace(
            assigned_vectors.groupBy("pageid").agg(*_alias_centre_columns(means))
        )
        distances = _compute_distances(
            vectors, updated_centres, sorted(segment_sizes) or [0]
        )
        assignments = assignments_table.replace(
            distances.join(assignments.hint("shuffle_hash"), "userid")
        )
        num_reassigned = assignments.filter(col("nearest") != col("segment")).count()
        if num_reassigned <= tolerance * sum(segment_sizes.values()):
            distance = sqrt(greatest(get("squared", "segment"), lit(0.0)))
            return assignments.select(
                "userid", "views", "segment", distance.alias("distance")
            )


def _initialize_centres(vectors: DataFrame, count: int) -> DataFrame:
    """Initialize the centres as one-hot vectors for the pages with the largest sums of squared weights."""
    pages = vectors.groupBy("pageid").agg(
        _deterministic_sum(F.pow("weight", 2) / 2**32).alias("mass")
    )
    top_pages = pages.orderBy(desc("mass"), "pageid").take(count)
    rows = [
        (page.pageid, *[float(segment == index) for segment in range(count)])
        for index, page in enumerate(top_pages)
    ]
    schema = ", ".join(
        ["pageid STRING", *[f"centre_{segment} DOUBLE" for segment in range(count)]]
    )
    return vectors.sparkSession.createDataFrame(rows, schema)


def _compute_distances(
    vectors: _SplitVectors, centres: DataFrame, active_segments: list[int] | range
) -> DataFrame:
    """Compute each user's ``squared`` distance to every centre and their ``nearest`` active segment."""
    centre_cols = centres.columns[1:]
    squared_norms = centres.agg(
        *[F.sum(F.pow(name, 2)) for name in centre_cols]
    ).first()
    dot_products = {
        name: _fixed_point_sum(col("weight") * coalesce(name, lit(0.0)))
        for name in centre_cols
    }
    per_user = (
        vectors.by_user.join(
            broadcast(centres.join(vectors.popular, "pageid", "left_semi")),
            "pageid",
            "left",
        )
        .groupBy("userid")
        .agg(
            F.sum("views").alias("views"),
            *[product.alias(name) for name, product in dot_products.items()],
        )
    )
    if vectors.rare is not None:
        # This join has no hot keys, since each of these pages has fewer rows than any popular page.
        rare = vectors.rare.join(centres.hint("merge"), "pageid").groupBy("userid")
        rare = rare.agg(
            *[product.alias(f"rare_{name}") for name, product in dot_products.items()]
        )
        total_products = {
            name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in centre_cols
        }
        per_user = per_user.join(
            rare.hint("shuffle_hash"), "userid", "left"
        ).withColumns(total_products)
    squared_distances = [
        1 + (squared_norm or 0.0) - 2 * (col(name) / FIXED_POINT)
        for name, squared_norm in zip(centre_cols, squared_norms)
    ]
    per_user = per_user.select(
        "userid", "views", array(*squared_distances).alias("squared")
    )
    candidates = [
        struct(get("squared", segment), lit(segment).alias("segment"))
        for segment in active_segments
    ]
    return per_user.withColumn("nearest", array_min(array(*candidates))["segment"])


def _deterministic_sum(value: Column) -> Column:
    return _fixed_point_sum(value) / FIXED_POINT


def _fixed_point_sum(value: Column) -> Column:
    return F.sum((value * FIXED_POINT).cast("long"))


def _sum_segment_weights(segment: int) -> Column:
    return F.sum(when(col("segment") == segment, col("weight")).otherwise(0.0))


def _alias_centre_columns(values: list[Column]) -> list[Column]:
    return [value.alias(f"centre_{segment}") for segment, value in enumerate(values)]
