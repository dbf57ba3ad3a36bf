"""Detect late records within each partition of a log.

A record's *stream time* is the maximum event time at earlier offsets of its own partition. Records
in a lagging partition are therefore never dropped because another partition is ahead.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from viewtide.functions.time import floor_div
from viewtide.operators.ordered import OrderedGroups, prefix_max
from viewtide.operators.windows import SPAN_COLUMNS, Windows, clip_spans


def with_stream_time(
    log: DataFrame, drop_copies: bool = False, order: Sequence[str] = ("log_offset",)
) -> DataFrame:
    """Add ``stream_time``; it is null for the first record of a partition.

    If duplicates are kept, a record's stream time may come from its duplicate. That never closes one
    of its own windows, so duplicates are always accepted or dropped together.
    """
    partitions = OrderedGroups(log, ["log_partition"], order)
    return partitions.preceding({"stream_time": prefix_max(col("ts"))}, drop_copies)


def windows_missed(windows: Windows) -> Column:
    """Count how many of a record's windows had closed by its ``stream_time``."""
    first_window = windows.first("ts")
    first_open = greatest(windows.first_open("stream_time"), first_window)
    return (least(first_open, windows.last("ts") + 1) - first_window).cast("int")


def assign_open_windows(records: DataFrame, windows: Windows) -> DataFrame:
    """Assign each record the span of its windows that were still open at its ``stream_time``."""
    return clip_spans(windows.span(records), first=windows.first_open("stream_time"))


def count_on_time_and_late_views(views: DataFrame, windows: Windows) -> DataFrame:
    """Count on-time and late views per window, and sum the view time of the on-time views."""
    first_open = col("first_window") + windows_missed(windows)
    span_totals = (
        windows.span(views)
        .groupBy(*SPAN_COLUMNS, windows.start(first_open).alias("open_from"))
        .agg(count("*").alias("views"), F.sum("viewtime").alias("viewtime"))
    )
    is_on_time = col("window_start") >= col("open_from")
    return (
        windows.explode(span_totals)
        .groupBy("window_start")
        .agg(
            F.sum(when(is_on_time, col("views")).otherwise(0)).alias("kept_views"),
            F.sum(when(is_on_time, 0).otherwise(col("views"))).alias("dropped_views"),
            F.sum(when(is_on_time, col("viewtime"))).alias("totalviewtime"),
        )
    )


def compute_losses_by_grace(
    views: DataFrame, windows: Windows, grace_periods: Sequence[int]
) -> DataFrame:
    """Measure the late data that would be dropped under each grace period, in a single pass."""
    window_count = windows.last("ts") - windows.first("ts") + 1

    def aggregate_losses(grace: int) -> Column:
        missed = col(f"missed_{grace}")
        return struct(
            lit(grace).alias("grace_seconds"),
            count_if(missed == 0).alias("views_whole"),
            count_if((missed > 0) & (missed < col("own_windows"))).alias(
                "views_partial"
            ),
            count_if(missed == col("own_windows")).alias("views_lost"),
            coalesce(F.sum(missed), lit(0)).alias("windows_missed"),
        )

    missed_cols = {
        f"missed_{grace}": windows_missed(replace(windows, grace=grace))
        for grace in grace_periods
    }
    annotated = views.withColumns({"own_windows": window_count, **missed_cols})
    return annotated.agg(
        array(*map(aggregate_losses, grace_periods)).alias("losses")
    ).select(inline("losses"))


def audit_partitions(log: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order events for each partition of a log."""
    log = log.select("log_partition", "log_offset", "ts")
    lag_micros = greatest(unix_micros("stream_time") - unix_micros("ts"), lit(0))
    partition_stats = (
        with_stream_time(log, drop_copies=True)
        .groupBy("log_partition")
        .agg(
            count("*").alias("records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            (F.max("log_offset") - F.min("log_offset") - count("*") + 1).alias(
                "missing_offsets"
            ),
            count_if(lag_micros > 0).alias("out_of_order"),
            floor_div(F.max(lag_micros), 1_000).alias("max_lag_ms"),
        )
    )
    return (
        log.groupBy("log_partition")
        .agg(count("*").alias("row_count"))
        .join(partition_stats, "log_partition")
    )
