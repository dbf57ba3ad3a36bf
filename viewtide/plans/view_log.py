"""View log maintenance jobs: archiving, rekeying, deduplication, rate limiting and user erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, pmod

from viewtide.functions.time import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    to_utc_ntz,
    with_utc_ntz_timestamps,
)
from viewtide.operators.changelog import (
    DELETE_FLAG_COLUMN,
    latest_by_key,
    project_values,
)
from viewtide.operators.records import rekey, to_messages
from viewtide.plans._inputs import VIEW_COLUMNS
from viewtide.plans._job import job
from viewtide.schemas import (
    ARRIVAL_ORDER,
    LOG_POSITION,
    PAGEVIEWS,
    USER_CHANGES,
    VIEW_FIELDS,
)
from viewtide.sources.archive import ARCHIVE_HOUR, HourlyArchive
from viewtide.sources.logs import read_dataset, stream_dataset
from viewtide.sources.tables import OutputDirectory, PartitionSpec
from viewtide.streaming.keyed import publish_throttled
from viewtide.streaming.runs import StreamRun
from viewtide.streaming.upserts import upsert_latest
from viewtide.streaming.watermarked import deduplicate_stream


@job
def scan_event_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Archive the view stream, partitioned by UTC event date and hour."""
    run = run or StreamRun(spark)
    hour = pmod(period_index("ts", HOUR), lit(24)).cast("int")
    partition_columns = {
        "event_date": to_utc_ntz("ts").cast("date"),
        "event_hour": hour,
    }
    views = with_utc_ntz_timestamps(
        run.stream(data_dir, PAGEVIEWS).withColumns(partition_columns)
    )
    return run.to_files(views, "archive", partition_by=list(partition_columns))


@job
def rekey_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey stored views by user ID instead of by producer."""
    views = rekey(read_dataset(spark, data_dir, PAGEVIEWS), "userid")
    return with_utc_ntz_timestamps(
        views.select("msg_key", *LOG_POSITION, *VIEW_COLUMNS)
    )


@job
def sink_keyed_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None, buckets: int = 64
) -> DataFrame:
    """Republish the view stream keyed by user.

    All messages for a key go to the same ``key_bucket`` partition, and files are sorted by key, so a
    query that filters on both bucket and key scans few row groups.
    """
    run = run or StreamRun(spark)
    partition_spec = PartitionSpec(
        "key_bucket", pmod(F.hash("msg_key"), lit(buckets)), order=["msg_key", "ts"]
    )
    sink = run.table("views_by_user", partition_spec)
    messages = to_messages(
        rekey(run.stream(data_dir, PAGEVIEWS), "userid"), VIEW_FIELDS.names
    )
    run.each_batch(with_utc_ntz_timestamps(messages), sink.append)
    return sink.read().select("msg_key", "ts", "value.*")


@job
def drop_repeated_views_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    horizon: int | None = None,
) -> DataFrame:
    """Deduplicate the view stream, dropping redelivered and resent views.

    By default, state is retained indefinitely so that no view is lost or duplicated. Setting ``horizon``
    limits state to that many seconds of event time. In that case, views that arrive later than the
    horizon are dropped as duplicates, and a backlog is always read as a single micro-batch.
    """
    run = run or StreamRun(spark)
    sink = run.table("distinct_views")
    views = (
        run.stream(data_dir, PAGEVIEWS)
        if horizon is None
        else stream_dataset(spark, data_dir, PAGEVIEWS)
    )
    deduplicated_views = deduplicate_stream(views.select(*VIEW_COLUMNS), horizon)
    run.each_result(with_utc_ntz_timestamps(deduplicated_views), sink.append, "update")
    return sink.read()


@job
def stream_to_table(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Upsert the view stream into a table of each user's latest view by arrival order."""
    run = run or StreamRun(spark)
    for views in run.feed(data_dir, PAGEVIEWS, "arrived_at"):
        upserts = views.filter(isnotnull("userid")).drop("msg_key")
        latest_views = upsert_latest(
            upserts, run, "last_views", ["userid"], ARRIVAL_ORDER
        )
    return with_utc_ntz_timestamps(
        latest_views.read().select("userid", *LOG_POSITION, "ts", "pageid", "viewtime")
    )


@job
def throttle_updates(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    limit: int = MINUTE,
) -> DataFrame:
    """Rate-limit views per page: buffer them for ``limit`` seconds, then publish only the latest."""
    run = run or StreamRun(spark)
    updates = run.stream(data_dir, PAGEVIEWS).select(*LOG_POSITION, *VIEW_COLUMNS)
    return publish_throttled(
        updates, run, ["pageid"], ["ts", *LOG_POSITION], limit
    ).drop(*LOG_POSITION)


@job
def erase_deleted_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase deleted users' views from the hourly archive and report erasure counts per hour.

    If the archive doesn't exist, it is first backfilled from the view log. Erased views are no longer
    visible to readers, but this job never deletes files written by earlier runs. Their directories are
    listed in the ``still_to_remove`` table and must be removed to physically delete the data.
    """
    outputs = OutputDirectory(spark, output_dir)
    archive = HourlyArchive(spark, outputs.path("archive"))
    if not archive.exists():
        archive.store(read_dataset(spark, data_dir, PAGEVIEWS))
    changes = project_values(read_dataset(spark, data_dir, USER_CHANGES).drop("ts"), [])
    erased_counts = archive.erase_users(
        latest_by_key(changes, ["userid"], ["log_offset"])
        .filter(DELETE_FLAG_COLUMN)
        .select("userid")
    )
    outdated_dirs = lit(archive.purge()).cast("array<string>")
    outputs.publish(
        "still_to_remove",
        spark.range(1, numPartitions=1).select(explode(outdated_dirs).alias("folder")),
    )
    retained_counts = (
        archive.read().groupBy(ARCHIVE_HOUR).agg(count("*").alias("kept_views"))
    )
    hour_start = to_utc_ntz(period_start(col(ARCHIVE_HOUR), HOUR)).alias("hour_start")
    report = retained_counts.join(erased_counts, ARCHIVE_HOUR, "full").fillna(0)
    return outputs.publish(
        "report",
        report.select(hour_start, "kept_views", "erased_views", "erased_users"),
    )
