"""Unranked aggregates of stored page views, used as the basis for other reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtide.functions.keys import window_key
from viewtide.functions.time import (
    HOUR,
    MINUTE,
    truncate_timestamp,
    with_utc_ntz_timestamps,
)
from viewtide.operators.audience import build_totals_cube
from viewtide.operators.sketches import estimate_quantiles
from viewtide.operators.text import count_delimited_tokens, concat_window_values
from viewtide.operators.updates import compute_running_totals
from viewtide.operators.windows import HOPPING_WINDOWS, Windows, aggregate_by_window
from viewtide.plans._inputs import read_user_genders, read_views_with_gender
from viewtide.plans._job import job, scale_partitions_by
from viewtide.schemas import ARRIVAL_ORDER, PAGEVIEWS, WINDOWED_PAGE_TOTALS
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.workspace import materialize

PAGE_KEY = ("gender", "pageid")
DISTINCT_USERS_SPEC = ("usercount", "userid")


@job
def hopping_window(
    spark: SparkSession, data_dir: str, windows: Windows = HOPPING_WINDOWS
) -> DataFrame:
    """Return the site-wide view count, view time, and distinct user and page counts per window."""
    views = windows.span(read_dataset(spark, data_dir, PAGEVIEWS))
    traffic = aggregate_by_window(
        views,
        windows,
        [],
        {"views": lit(1), "totalviewtime": col("viewtime")},
        DISTINCT_USERS_SPEC,
    )
    page_counts = aggregate_by_window(
        views, windows, [], distinct=("pagecount", "pageid")
    )
    return with_utc_ntz_timestamps(
        windows.with_end(traffic.join(page_counts, "window_start"))
    )


@job
@scale_partitions_by(PAGEVIEWS)
def windowed_page_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
) -> DataFrame:
    """Publish the view count, view time and distinct user count per window, gender and page."""
    views = windows.span(read_views_with_gender(spark, data_dir))
    totals = aggregate_by_window(
        views,
        windows,
        PAGE_KEY,
        {"views": lit(1), "totalviewtime": col("viewtime")},
        DISTINCT_USERS_SPEC,
    )
    return OutputDirectory(spark, output_dir).publish(
        "page_totals", windows.with_end(totals).to(WINDOWED_PAGE_TOTALS)
    )


@job
def windowed_sum(
    spark: SparkSession, data_dir: str, windows: Windows = HOPPING_WINDOWS
) -> DataFrame:
    """Return the total view time per window, gender and page."""
    views = windows.span(read_views_with_gender(spark, data_dir))
    totals = aggregate_by_window(
        views, windows, PAGE_KEY, {"totalviewtime": col("viewtime")}
    )
    return with_utc_ntz_timestamps(windows.with_end(totals))


@job
def windowed_distinct_count(
    spark: SparkSession, data_dir: str, windows: Windows = HOPPING_WINDOWS
) -> DataFrame:
    """Return the exact distinct user count per window, gender and page."""
    views = windows.span(read_views_with_gender(spark, data_dir))
    return with_utc_ntz_timestamps(
        windows.with_end(
            aggregate_by_window(views, windows, PAGE_KEY, distinct=DISTINCT_USERS_SPEC)
        )
    )


@job
def format_window_key(
    spark: SparkSession, data_dir: str, windows: Windows = HOPPING_WINDOWS
) -> DataFrame:
    """Return each ranking's message key, window, gender and view count, for validating a sink."""
    counts = aggregate_by_window(
        windows.span(read_views_with_gender(spark, data_dir)),
        windows,
        ["gender"],
        {"views": lit(1)},
    )
    return with_utc_ntz_timestamps(
        windows.with_end(counts).select(window_key("gender").alias("msg_key"), "*")
    )


@job
def windowed_collect(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = HOPPING_WINDOWS,
    in_parts: bool = False,
) -> DataFrame:
    """Collect user IDs per window, gender and page into a pipe-delimited string in arrival order.

    Strings are limited to 2 GiB. With ``in_parts``, a long string is returned as multiple rows, to be read
    in ``part`` order.
    """
    views = materialize(
        read_views_with_gender(spark, data_dir).select(
            *PAGE_KEY, *ARRIVAL_ORDER, "ts", "userid"
        )
    )
    viewer_lists = concat_window_values(
        windows.span(views),
        windows,
        PAGE_KEY,
        ARRIVAL_ORDER,
        "userid",
        in_parts=in_parts,
    )
    return with_utc_ntz_timestamps(
        windows.with_end(
            viewer_lists.withColumnsRenamed({"joined": "userids", "rows": "views"})
        )
    )


@job
@scale_partitions_by(PAGEVIEWS)
def delimited_distinct_count(
    spark: SparkSession, data_dir: str, period: int = MINUTE
) -> DataFrame:
    """Return token counts for each pipe-delimited viewer list alongside the true distinct user count.

    The distinct counts can differ when an ID is empty or contains a pipe, so no other job counts users
    from these lists.
    """
    views = read_dataset(spark, data_dir, PAGEVIEWS).withColumn(
        "window_start", truncate_timestamp("ts", period)
    )
    counts = count_delimited_tokens(views, ["window_start", "pageid"], "userid")
    return materialize(
        with_utc_ntz_timestamps(
            counts.withColumnRenamed("distinct_values", "usercount")
        )
    )


@job
def table_to_changelog(
    spark: SparkSession, data_dir: str, windows: Windows = HOPPING_WINDOWS
) -> DataFrame:
    """Return a changelog of every update to each page's windowed totals, including the previous total."""
    views = read_dataset(spark, data_dir, PAGEVIEWS)
    return with_utc_ntz_timestamps(
        compute_running_totals(views, read_user_genders(spark, data_dir), windows)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def page_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view time and exact distinct user counts by hour, gender and page, with all subtotals."""
    views = read_views_with_gender(spark, data_dir).withColumn(
        "hour_start", truncate_timestamp("ts", HOUR)
    )
    return materialize(with_utc_ntz_timestamps(build_totals_cube(views)))


@job
def viewtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 view time per gender and page, as a summary that is robust to outliers."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimate_quantiles(
        read_views_with_gender(spark, data_dir), PAGE_KEY, "viewtime", quantiles
    ).withColumnRenamed("values", "views")
