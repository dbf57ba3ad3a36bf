"""Reports on page rankings: rank changes, streaks, and audience coverage and overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide.functions.time import (
    HOUR,
    MINUTE,
    truncate_timestamp,
    with_utc_ntz_timestamps,
)
from viewtide.operators.audience import compute_top_coverage, compute_top_overlap
from viewtide.operators.leaderboard import compute_rank_updates
from viewtide.operators.ranking import (
    DEPTH,
    page_totals,
    rank_by_view_time,
    compute_rank_changes,
    ranking_lists,
    compute_streaks,
)
from viewtide.operators.records import flatten
from viewtide.operators.windows import HOPPING_WINDOWS, Windows
from viewtide.plans._inputs import read_views_with_gender
from viewtide.plans._job import job, scale_partitions_by
from viewtide.schemas import ARRIVAL_ORDER, PAGEVIEWS
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.workspace import materialize


@job
def top_pages_rank_changes(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Return the pages that entered, left or moved within a gender's ranking since the previous window."""
    rankings = rank_by_view_time(
        windows.span(read_views_with_gender(spark, data_dir)), windows, depth
    )
    return with_utc_ntz_timestamps(compute_rank_changes(rankings, windows))


@job
def top_pages_streaks(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Return each page's streaks of consecutive windows in a gender's ranking."""
    rankings = rank_by_view_time(
        windows.span(read_views_with_gender(spark, data_dir)), windows, depth
    )
    return with_utc_ntz_timestamps(compute_streaks(rankings, windows))


@job
def top_pages_coverage(
    spark: SparkSession, data_dir: str, period: int = MINUTE, depth: int = DEPTH
) -> DataFrame:
    """Measure how much of each gender's view time and audience the top pages account for in each period."""
    views = read_views_with_gender(spark, data_dir).withColumn(
        "window_start", truncate_timestamp("ts", period)
    )
    return with_utc_ntz_timestamps(
        compute_top_coverage(views, ["window_start", "gender"], depth)
    )


@job
def top_pages_audience_overlap(
    spark: SparkSession, data_dir: str, depth: int = DEPTH
) -> DataFrame:
    """Count the users shared by each pair of top pages, per hour and gender."""
    views = read_views_with_gender(spark, data_dir).withColumn(
        "hour_start", truncate_timestamp("ts", HOUR)
    )
    return with_utc_ntz_timestamps(
        compute_top_overlap(views, ["hour_start", "gender"], depth)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def ranking_update_feed(
    spark: SparkSession, data_dir: str, period: int = MINUTE, depth: int = DEPTH
) -> DataFrame:
    """Replay each period's views in arrival order, returning those that change the viewed page's top-N rank."""
    group_keys = ["window_start", "gender"]
    views = read_views_with_gender(spark, data_dir).withColumn(
        "window_start", truncate_timestamp("ts", period)
    )
    distinct_views = materialize(
        views.select(*group_keys, *ARRIVAL_ORDER, "pageid", "viewtime").distinct()
    )
    return materialize(
        with_utc_ntz_timestamps(compute_rank_updates(distinct_views, group_keys, depth))
    )


@job
def regroup_ordered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
    part_length: int | None = None,
) -> DataFrame:
    """Store the full ranking per window and gender as an ordered list that can be truncated to any depth.

    Each list is a single record, limited to 2 GiB; set ``part_length`` to split all lists into chunks of
    that many pages. Returns the stored lists exploded to one row per page.
    """
    totals = page_totals(windows.span(read_views_with_gender(spark, data_dir)), windows)
    totals = materialize(totals) if part_length else totals
    ranked_lists = windows.with_end(
        ranking_lists(totals, ["window_start", "gender"], part_length)
    )
    return flatten(
        OutputDirectory(spark, output_dir).publish("ranking_lists", ranked_lists),
        "pages",
        "page",
    ).select(
        "window_start",
        "window_end",
        "gender",
        (col("ranks_before") + col("position")).cast("int").alias("rank"),
        "page.*",
        col("list_size").cast("int"),
    )
