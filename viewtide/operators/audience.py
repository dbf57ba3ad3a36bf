"""Exact audience metrics, including reach, overlap, retention and concurrency.

Each first aggregates views to one row per user and group, which distributes a hot page or user across
the cluster. Window functions here run over one row per minute or hour, never over raw views.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    grouping,
    isnotnull,
    lit,
    max_by,
    row_number,
    sequence,
    stack,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from viewtide.functions.time import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    truncate_timestamp,
)
from viewtide.operators.lookup import lookup, salted_lookup
from viewtide.operators.ordered import (
    OrderedGroups,
    add_non_null,
    prefix_max,
    prefix_sum,
)
from viewtide.operators.ranking import DEPTH, view_time_order, top_k
from viewtide.operators.visits import identified
from viewtide.sources.workspace import materialize

NEVER = 2**63 - 1


def _audience_and_top(
    views: DataFrame, group_cols: Sequence[str], depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return view time per group, page and user (with a ``rank`` for top pages), and the top pages themselves."""
    audience = views.groupBy(*group_cols, "pageid", "userid").agg(
        F.sum("viewtime").alias("viewtime")
    )
    audience = materialize(audience)
    page_totals = audience.groupBy(*group_cols, "pageid").agg(
        F.sum("viewtime").alias("totalviewtime")
    )
    top_pages = materialize(
        top_k(page_totals, group_cols, view_time_order(), depth).drop("totalviewtime")
    )
    return (
        salted_lookup(audience, top_pages, [*group_cols, "pageid"], "userid"),
        top_pages,
    )


def compute_top_coverage(
    views: DataFrame, group_cols: Sequence[str], depth: int = DEPTH
) -> DataFrame:
    """Compute each group's view time and distinct users, overall and for its top pages only."""
    audience, _ = _audience_and_top(views, group_cols, depth)
    is_top_page = isnotnull("rank")
    user_totals = audience.groupBy(*group_cols, "userid").agg(
        F.sum("viewtime").alias("viewtime"),
        F.sum(when(is_top_page, col("viewtime"))).alias("top_viewtime"),
        bool_or(is_top_page).alias("saw_top"),
    )
    return user_totals.groupBy(*group_cols).agg(
        F.sum("viewtime").alias("totalviewtime"),
        count("userid").cast("int").alias("usercount"),
        F.sum("top_viewtime").alias("top_viewtime"),
        count_if(col("saw_top") & isnotnull("userid"))
        .cast("int")
        .alias("top_usercount"),
    )


def compute_top_overlap(
    views: DataFrame, group_cols: Sequence[str], depth: int = DEPTH
) -> DataFrame:
    """Count the users shared by each pair of a group's top pages.

    The top pages each user viewed are encoded as a bitmask, and users are counted per mask
    before the join to page pairs.
    """
    if depth > 63:
        raise ValueError("overlaps are measured for 63 ranks at most")
    audience, top_pages = _audience_and_top(views, group_cols, depth)
    mask_counts = (
        audience.filter(isnotnull("rank") & isnotnull("userid"))
        .groupBy(*group_cols, "userid")
        .agg(bit_or(expr("shiftleft(1L, rank)")).alias("mask"))
        .groupBy(*group_cols, "mask")
        .agg(count("*").alias("users"))
    )
    pages_b = top_pages.filter(col("rank") > 1).withColumnsRenamed(
        {"rank": "rank_b", "pageid": "page_b"}
    )
    pages_b = pages_b.withColumn("rank_a", explode(sequence(lit(1), col("rank_b") - 1)))
    pairs = lookup(
        pages_b,
        top_pages.withColumnsRenamed({"rank": "rank_a", "pageid": "page_a"}),
        [*group_cols, "rank_a"],
    )
    pages_viewed = bit_get("mask", "rank_a") + bit_get("mask", "rank_b")

    def count_users(min_pages: int) -> Column:
        return F.sum(when(pages_viewed >= min_pages, col("users")).otherwise(0))

    return (
        lookup(pairs, mask_counts, group_cols)
        .groupBy(*group_cols, "rank_a", "rank_b", "page_a", "page_b")
        .agg(count_users(2).alias("shared_users"), count_users(1).alias("either_users"))
    )


def build_totals_cube(views: DataFrame) -> DataFrame:
    """Aggregate views, view time and distinct users for every subset of ``hour_start``, ``gender`` and ``pageid``.

    Each user must have one gender. User counts are then additive across genders, so only half of the
    eight grouping sets need a distinct count.
    """
    user_totals = views.groupBy("hour_start", "gender", "pageid", "userid").agg(
        count("*").alias("views"), F.sum("viewtime").alias("totalviewtime")
    )
    grouping_sets = [
        ["gender", *cols]
        for cols in ([], ["hour_start"], ["pageid"], ["hour_start", "pageid"])
    ]
    by_gender = user_totals.groupingSets(
        grouping_sets, "hour_start", "gender", "pageid"
    ).agg(
        (grouping("hour_start") == 0).alias("by_hour"),
        (grouping("pageid") == 0).alias("by_page"),
        F.sum("views").alias("views"),
        F.sum("totalviewtime").alias("totalviewtime"),
        count_distinct("userid").alias("usercount"),
    )
    return (
        by_gender.withColumn("by_gender", explode(lit([True, False])))
        .withColumn("gender", when(col("by_gender"), col("gender")))
        .groupBy("by_hour", "by_gender", "by_page", "hour_start", "gender", "pageid")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("views", "totalviewtime", "usercount")
            ]
        )
    )


def compute_gender_affinity(audience: DataFrame) -> DataFrame:
    """Compute each gender's share of a page's users relative to its share of all users.

    ``audience`` has one row per page and user, with the user's gender, and is read several times.
    """
    site_totals = materialize(
        audience.groupBy("gender").agg(count_distinct("userid").alias("site_users"))
    )
    total_users = site_totals.agg(F.sum("site_users")).first()[0]
    page_totals = audience.groupBy("pageid").agg(count("*").alias("page_users"))
    counts = audience.groupBy("pageid", "gender").agg(count("*").alias("usercount"))
    page_share = col("usercount") / col("page_users")
    site_share = col("site_users") / total_users
    return lookup(
        lookup(counts, page_totals, ["pageid"]), site_totals, ["gender"]
    ).select(
        *counts.columns,
        page_share.alias("page_share"),
        site_share.alias("site_share"),
        (page_share / site_share).alias("affinity"),
    )


def compute_reach_curve(views: DataFrame, period: int = MINUTE) -> DataFrame:
    """Compute distinct users, new users and cumulative reach per page and period."""
    visits = (
        identified(views)
        .select(
            "pageid", "userid", truncate_timestamp("ts", period).alias("window_start")
        )
        .distinct()
    )
    is_new = (
        row_number().over(
            Window.partitionBy("userid", "pageid").orderBy("window_start")
        )
        == 1
    )
    return (
        visits.withColumn("is_new", is_new)
        .groupBy("pageid", "window_start")
        .agg(count("*").alias("usercount"), count_if("is_new").alias("new_users"))
        .withColumn(
            "reach",
            F.sum("new_users").over(
                Window.partitionBy("pageid").orderBy("window_start")
            ),
        )
    )


def get_active_hours(views: DataFrame) -> DataFrame:
    """Collect the indexes of the ``hours`` in which each user has at least one view."""
    user_hours = views.filter(isnotnull("userid")).select(
        "userid", period_index("ts", HOUR).alias("hour")
    )
    return (
        user_hours.distinct().groupBy("userid").agg(collect_list("hour").alias("hours"))
    )


def compute_retention(users: DataFrame) -> DataFrame:
    """Count active users per hour for each cohort, defined by first active hour and gender."""
    cohort_cols = ["cohort_hour", "gender"]
    return (
        users.select("gender", "hours", array_min("hours").alias("first"))
        .select("gender", "first", explode("hours").alias("hour"))
        .groupBy(
            period_start(col("first"), HOUR).alias("cohort_hour"),
            "gender",
            (col("hour") - col("first")).cast("int").alias("hours_later"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy(*cohort_cols))
        )
    )


def compute_peak_concurrency(views: DataFrame) -> DataFrame:
    """Compute each page's peak concurrent users and the time that peak was first reached.

    A view covers ``viewtime`` milliseconds from its ``ts``. Any overlap with the user's earlier
    views of the page is trimmed first, so a running sum of start and end events counts
    users rather than views.
    """
    start = unix_micros("ts")
    end = coalesce(try_add(start, try_multiply("viewtime", lit(1_000))), lit(NEVER))
    intervals = identified(views).filter(col("viewtime") > 0)
    intervals = intervals.select(
        "userid", "pageid", start.alias("start"), end.alias("end")
    )
    trimmed = (
        OrderedGroups(intervals, ["userid", "pageid"], ["start", "end"])
        .preceding({"covered": prefix_max(col("end"))}, drop_copies=True)
        .withColumn("start", greatest("start", "covered"))
        .filter(col("start") < col("end"))
    )
    events = trimmed.select(
        "pageid", stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "step")
    )
    deltas = materialize(
        events.groupBy("pageid", "at").agg(F.sum("step").alias("step"))
    )
    running_counts = OrderedGroups(deltas, ["pageid"], ["at"]).preceding(
        {"before": prefix_sum(col("step"))}
    )
    return (
        running_counts.groupBy(
            "pageid", add_non_null(col("before"), col("step")).alias("users")
        )
        .agg(F.min("at").alias("at"))
        .groupBy("pageid")
        .agg(
            F.max("users").alias("peak_users"),
            timestamp_micros(max_by("at", "users")).alias("peak_at"),
        )
    )
