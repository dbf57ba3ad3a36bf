"""Jobs that measure data loss from late views and audit the view log's partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide.functions.time import with_utc_ntz_timestamps
from viewtide.operators.lateness import (
    audit_partitions,
    compute_losses_by_grace,
    windows_missed,
    with_stream_time,
)
from viewtide.operators.windows import HOPPING_WINDOWS, Windows
from viewtide.plans._inputs import VIEW_COLUMNS
from viewtide.plans._job import job
from viewtide.schemas import LOG_POSITION, PAGEVIEWS
from viewtide.sources.logs import read_dataset
from viewtide.streaming.keyed import maintain_lateness_totals
from viewtide.streaming.runs import StreamRun

CANDIDATE_GRACE_PERIODS = (0, 10, 30, 60, 300, 1_800, 7_200)


@job
def late_data_grace(
    spark: SparkSession, data_dir: str, windows: Windows = HOPPING_WINDOWS
) -> DataFrame:
    """Return the deduplicated views that arrive after at least one of their windows has closed."""
    views = read_dataset(spark, data_dir, PAGEVIEWS).select(
        *LOG_POSITION, *VIEW_COLUMNS
    )
    views_with_lateness = with_stream_time(views, drop_copies=True).withColumn(
        "windows_missed", windows_missed(windows)
    )
    return with_utc_ntz_timestamps(
        views_with_lateness.filter(col("windows_missed") > 0)
    )


@job
def grace_period_sweep(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = HOPPING_WINDOWS,
    graces: Sequence[int] = CANDIDATE_GRACE_PERIODS,
) -> DataFrame:
    """Compare candidate grace periods by how many views each would drop from some or all of their windows."""
    views = read_dataset(spark, data_dir, PAGEVIEWS).select(*LOG_POSITION, "ts")
    return compute_losses_by_grace(
        with_stream_time(views, drop_copies=True), windows, graces
    )


@job
def late_data_grace_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
) -> DataFrame:
    """Aggregate the stream's accepted and dropped views per window, evaluating lateness per log partition."""
    run = run or StreamRun(spark)
    for views in run.feed(data_dir, PAGEVIEWS, "log_offset"):
        totals = maintain_lateness_totals(views, run, windows)
    return with_utc_ntz_timestamps(windows.with_end(totals))


@job
def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the view log for redeliveries, offset gaps and out-of-order events."""
    return audit_partitions(read_dataset(spark, data_dir, PAGEVIEWS))
