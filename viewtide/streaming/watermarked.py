"""Streaming aggregations that use Spark's built-in state store and watermark-based eviction.

Each uses partial aggregation before the shuffle and keeps fixed-size state per key, so hot keys need no
special handling. Use ``closing`` for overlapping windows, which would multiply the state here.

The watermark can't be paused while a backlog is read across several micro-batches, so rows after the first
batch would be treated as late. Input streams must therefore read all available data in one micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from viewtide.functions.time import DAY, add_seconds
from viewtide.operators.windows import Windows

# The watermark starts at the Unix epoch and would drop pre-1970 rows, so shift event time forward.
WATERMARK_OFFSET = 10_000 * 365 * DAY


def aggregate_stream_by_window(
    stream: DataFrame, windows: Windows, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``window_start`` and ``keys``, emitting final rows in append mode or every change in update mode.

    Filter the result rather than the input: Spark pushes filters below the watermark operator, so
    filtered-out rows would no longer advance the watermark and close windows.
    """
    offset = WATERMARK_OFFSET // windows.hop * windows.hop
    watermarked_df = stream.withColumn(
        "_clock", add_seconds("ts", offset)
    ).withWatermark("_clock", f"{windows.grace} seconds")
    window = F.window("_clock", f"{windows.size} seconds", f"{windows.hop} seconds")
    aggregated_df = watermarked_df.groupBy(window, *keys).agg(*agg_exprs)
    return aggregated_df.select(
        add_seconds("window.start", -offset).alias("window_start"),
        *aggregated_df.columns[1:],
    )


def deduplicate_stream(
    stream: DataFrame, retention_seconds: int | None = None
) -> DataFrame:
    """In update mode, emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines
    duplicates map-side. A row is new if its earliest and latest batch timestamps are equal.

    Without ``retention_seconds``, state is kept indefinitely. Otherwise, a row is evicted once its ``ts``
    is that many seconds behind the maximum event time, and older rows are then dropped as duplicates.
    """
    keys = list(stream.columns)
    if retention_seconds is not None:
        stream = stream.withColumn("_clock", add_seconds("ts", WATERMARK_OFFSET))
        stream = stream.withWatermark("_clock", f"{retention_seconds} seconds")
    eviction_keys = (
        [] if retention_seconds is None else [F.window("_clock", "1 minute")]
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *eviction_keys, *keys
    )
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").select(*keys)
