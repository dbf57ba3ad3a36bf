"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from viewtide.operators.lookup import lookup, salted_lookup
from viewtide.operators.ranking import top_k
from viewtide.operators.windows import SPAN_COLUMNS, Windows

# HyperLogLog with 2^13 registers: about 8 KiB at most, and a standard error of 1.2%.
REGISTER_BITS = 13
# A KLL sketch of this size has a rank error of about 0.14% of a group's rows.
QUANTILE_SKETCH_SIZE = 2_048


def build_audience_sketch(user_col: str = "userid") -> Column:
    """Aggregate user ids into an HLL sketch. Ids are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(user_col), xxhash64(user_col)), REGISTER_BITS)


def merge_sketches(sketch_col: str = "audience") -> Column:
    """Merge a group's HLL sketches into one."""
    return hll_union_agg(sketch_col, allowDifferentLgConfigK=True)


def as_unsketched(views: DataFrame) -> DataFrame:
    """Add a null ``audience`` column so that views can be unioned with the output of ``sketch_spans``."""
    return views.withColumn("audience", lit(None).cast("binary"))


def sketch_spans(spanned: DataFrame) -> DataFrame:
    """Aggregate views and existing sketches into one row per span, gender and page, with a null ``userid``."""
    audience = hll_union(
        build_audience_sketch(), merge_sketches(), allowDifferentLgConfigK=True
    )
    # Merging zero sketches returns one of the default size, which would reduce the new sketch's precision.
    audience = when(count("audience") > 0, audience).otherwise(build_audience_sketch())
    return (
        spanned.groupBy(*SPAN_COLUMNS, "gender", "pageid")
        .agg(F.sum("viewtime").alias("viewtime"), audience.alias("audience"))
        .withColumn("userid", lit(None).cast("string"))
    )


def with_estimated_users(
    ranked: DataFrame, spanned: DataFrame, windows: Windows
) -> DataFrame:
    """Add an estimated ``usercount`` to ranked pages, from their views and sketches. ``ranked`` is read twice."""
    span_ends = windows.span_ends(ranked)
    join_keys = ["last_window", "gender", "pageid"]
    top_page_views = salted_lookup(
        spanned,
        span_ends.select(*join_keys).distinct(),
        join_keys,
        "userid",
        how="left_semi",
    )
    return (
        lookup(sketch_spans(top_page_views), span_ends, join_keys, "inner")
        .filter(col("first_window") <= windows.last("window_start"))
        .groupBy(*ranked.columns)
        .agg(hll_sketch_estimate(merge_sketches()).cast("int").alias("usercount"))
    )


def roll_up_reach(summaries: DataFrame) -> DataFrame:
    """Roll up views and estimated users by page and gender, by page, and by gender, using only the summaries."""
    merged = summaries.groupBy("pageid", "gender").agg(
        F.sum("views").alias("views"), merge_sketches().alias("audience")
    )
    level = (
        when(grouping("gender") == 1, "page")
        .when(grouping("pageid") == 1, "gender")
        .otherwise("page_gender")
    )
    return (
        merged.groupingSets(
            [["pageid", "gender"], ["pageid"], ["gender"]], "pageid", "gender"
        )
        .agg(
            level.alias("level"),
            F.sum("views").alias("views"),
            hll_sketch_estimate(merge_sketches()).alias("usercount"),
        )
        .select("level", "pageid", "gender", "views", "usercount")
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, wanted: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per group and count its non-null ``values``. Each quantile is an observed value.

    The sketch stores 64-bit integers, so values too large for a double lose no precision.
    """
    sketch = kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(sketch, lit(list(wanted.values())))
    stats = (
        df.filter(isnotnull(column))
        .groupBy(*keys)
        .agg(count("*").alias("values"), quantiles.alias("_found"))
    )
    return stats.select(
        *keys,
        "values",
        *[col("_found")[i].alias(name) for i, name in enumerate(wanted)],
    )


def merge_page_counters(
    counters: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Reduce rows of ``pageid`` and ``views`` to a Misra-Gries summary of ``size`` pages per group.

    Counters are summed, then the count at rank ``size + 1`` is subtracted from the top ``size``.
    However often summaries are merged, a page is undercounted by at most ``1 / (size + 1)`` of its
    group's views (Agarwal et al., "Mergeable Summaries", 2012).
    """
    totals = counters.groupBy(*group_cols, "pageid").agg(F.sum("views").alias("views"))
    top_pages = top_k(totals, group_cols, [desc("views"), asc("pageid")], size + 1)
    decrement = F.max(when(col("rank") > size, col("views")).otherwise(0)).over(
        Window.partitionBy(*group_cols)
    )
    return top_pages.select(
        *group_cols, "pageid", (col("views") - decrement).alias("views")
    ).filter(col("views") > 0)
