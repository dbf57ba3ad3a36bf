"""Streaming top-pages jobs that emit on window close, on a timer, or continuously."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros

from viewtide.functions.keys import window_key
from viewtide.functions.time import (
    MINUTE,
    period_index,
    truncate_timestamp,
    with_utc_ntz_timestamps,
)
from viewtide.operators.profiles import with_profile_asof
from viewtide.operators.ranking import DEPTH, page_totals, rank_by_view_time, rank_pages
from viewtide.operators.sketches import (
    as_unsketched,
    sketch_spans,
    with_estimated_users,
)
from viewtide.operators.updates import compute_totals_changelog, per_viewer
from viewtide.operators.windows import (
    HOPPING_WINDOWS,
    MINUTE_WINDOWS,
    SPAN_COLUMNS,
    Windows,
)
from viewtide.plans._inputs import VIEW_COLUMNS
from viewtide.plans._job import job, scale_partitions_by
from viewtide.schemas import ARRIVAL_ORDER, LOG_POSITION, PAGEVIEWS, USER_CHANGES
from viewtide.session import COMPACT_FILE_SETTINGS, session_settings, get_unset_settings
from viewtide.sources.logs import read_dataset, stream_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.workspace import materialize
from viewtide.streaming.closing import WindowCloseBuffer, ThrottledRankings
from viewtide.streaming.joins import (
    CurrentGenderEnricher,
    foreach_batch_with_history,
    foreach_batch_with_profile_asof,
)
from viewtide.streaming.partition_clocks import PartitionedWindows
from viewtide.streaming.runs import SMALL_STORE_SETTINGS, StreamRun
from viewtide.streaming.upserts import maintain_rankings_from_views, upsert_aggregates
from viewtide.streaming.watermarked import aggregate_stream_by_window


@job
def top_pages_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish the top pages per gender on window close, as one keyed message per page.

    Each micro-batch is enriched with gender from the profiles stored at processing time. Views that arrive
    too late for a window are copied to the ``late_views`` table.
    """
    run = run or StreamRun(spark)

    def build_messages(closed_views: DataFrame) -> DataFrame:
        return _with_window_key(
            rank_pages(closed_views, windows, depth), windows, "gender"
        )

    views = run.stream(data_dir, PAGEVIEWS).select(*VIEW_COLUMNS)
    return WindowCloseBuffer(run, windows).publish(
        views, "top_pages", build_messages, CurrentGenderEnricher(spark, data_dir)
    )


@job
def emit_on_window_close(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
) -> DataFrame:
    """Publish final view time and distinct user counts on window close, as one message per gender and page."""
    run = run or StreamRun(spark)

    def build_messages(closed_views: DataFrame) -> DataFrame:
        return _with_window_key(
            page_totals(closed_views, windows), windows, "gender", "pageid"
        )

    views = run.stream(data_dir, PAGEVIEWS).select(*VIEW_COLUMNS)
    return WindowCloseBuffer(run, windows).publish(
        views, "page_totals", build_messages, CurrentGenderEnricher(spark, data_dir)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def page_viewtime_updates_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
) -> DataFrame:
    """Publish each page's windowed view time whenever it changes, without waiting for the window to close.

    Returns the latest published value per window and page. Windows are closed by Spark's watermark, so a
    backlog is always read as one micro-batch. The state partition count is set from the log size on the first run.
    """
    run = run or StreamRun(spark)
    run.pin(windows)
    views = stream_dataset(spark, data_dir, PAGEVIEWS)
    totals = aggregate_stream_by_window(
        views, windows, ["pageid"], F.sum("viewtime").alias("totalviewtime")
    )
    updates = with_utc_ntz_timestamps(windows.with_end(totals))
    with session_settings(spark, get_unset_settings(spark, SMALL_STORE_SETTINGS)):
        sink = upsert_aggregates(
            updates, run, "page_viewtimes", ["window_start", "pageid"]
        )
    return materialize(sink.read())


@job
def top_pages_per_period(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = MINUTE_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish the top pages per gender for each one-minute tumbling window, as one keyed message per page."""
    return top_pages_stream(spark, data_dir, run or StreamRun(spark), windows, depth)


@job
def top_pages_stream_restart(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Simulate a restart by stopping the job at the midpoint of the log's arrival times, then resuming it.

    ``run_number`` identifies the run that published each row. Open windows survive the restart, and late
    data never changes a published window.
    """
    run = run or StreamRun(spark)
    gender_enricher = CurrentGenderEnricher(spark, data_dir)
    view_log = read_dataset(spark, data_dir, PAGEVIEWS)
    arrival_micros = unix_micros("arrived_at")
    midpoint_micros = (
        sum(
            bound or 0
            for bound in view_log.agg(
                F.min(arrival_micros), F.max(arrival_micros)
            ).first()
        )
        // 2
    )

    def run_once(views: DataFrame, run_number: int) -> None:
        def build_rankings(closed_views: DataFrame) -> DataFrame:
            return windows.with_end(
                rank_pages(closed_views, windows, depth)
            ).withColumn("run_number", lit(run_number))

        WindowCloseBuffer(run, windows).publish(
            views.select(*VIEW_COLUMNS), "top_pages", build_rankings, gender_enricher
        )

    for run_number, views in enumerate(
        run.replay(view_log, PAGEVIEWS, arrival_micros, [midpoint_micros]), start=1
    ):
        run_once(views, run_number)
    return run.table("top_pages").read()


@job
def top_pages_two_streams(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish top pages, joining views to the profile stream to get the user's gender as of event time."""
    run = run or StreamRun(spark)
    window_buffer = WindowCloseBuffer(run, windows)
    sink = run.table("top_pages")

    def process_batch(enriched_views: DataFrame, batch_id: int) -> None:
        rankings = rank_pages(
            window_buffer.advance(enriched_views, batch_id), windows, depth
        )
        sink.append(with_utc_ntz_timestamps(windows.with_end(rankings)), batch_id)

    views = run.stream(data_dir, PAGEVIEWS).select(*VIEW_COLUMNS)
    changes = run.stream(data_dir, USER_CHANGES)
    foreach_batch_with_profile_asof(views, changes, run, process_batch)
    return sink.read()


@job
def top_pages_partition_clocks(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
    partitions: Sequence[int] = (),
) -> DataFrame:
    """Publish top pages using a continuously updated user table and per-partition stream time.

    A view is excluded only from windows that its own log partition has passed, in which case it is copied
    to ``late_views``. A window is published once all ``partitions`` have passed it; these default to the
    partitions in the stored log on the first run. The as-of join for gender is deferred until then, so a
    profile change applies even if it arrives after the view.
    """
    run = run or StreamRun(spark)
    expected_partitions = _read_log_partitions(spark, data_dir, partitions)
    sink = run.table("top_pages")
    window_state = PartitionedWindows(
        run,
        windows,
        expected_partitions,
        ["log_offset"],
        lambda df: df.select(*SPAN_COLUMNS, *VIEW_COLUMNS),
    )

    def process_batch(batch: DataFrame, history: DataFrame, batch_id: int) -> None:
        closed_views = with_profile_asof(
            window_state.advance(batch, batch_id).closed, history
        )
        sink.append(
            with_utc_ntz_timestamps(
                windows.with_end(rank_pages(closed_views, windows, depth))
            ),
            batch_id,
        )

    changes = run.stream(data_dir, USER_CHANGES)
    offset = col("log_offset")
    for views in run.feed(data_dir, PAGEVIEWS, offset):
        foreach_batch_with_history(
            views.select(*LOG_POSITION, *VIEW_COLUMNS),
            changes,
            run,
            process_batch,
            offset,
        )
    return sink.read()


@job
@scale_partitions_by(PAGEVIEWS)
def page_totals_changelog_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    partitions: Sequence[int] = (),
) -> DataFrame:
    """Publish a streaming changelog of windowed view time and distinct user counts per gender and page.

    Each arrival minute emits one row per changed total, including the previous values; a minute split
    across two deliveries emits a row for each. Lateness is evaluated per log partition in arrival order,
    and a window's state is evicted once all ``partitions`` have passed it.
    """
    run = run or StreamRun(spark)
    gender_enricher = CurrentGenderEnricher(spark, data_dir)
    sink = run.table("changelog")
    expected_partitions = _read_log_partitions(spark, data_dir, partitions)
    minute_index = period_index("arrived_at", MINUTE)
    window_state = PartitionedWindows(
        run, windows, expected_partitions, ["arrived_at", "log_offset"], per_viewer
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        step = window_state.advance(batch, batch_id, gender_enricher.join)
        new_views = step.arrived.withColumn(
            "arrival_minute", truncate_timestamp("arrived_at", MINUTE)
        )
        changes = windows.with_end(
            compute_totals_changelog(
                step.carried, new_views, windows, "arrival_minute", log=step.plain
            )
        )
        other_columns = changes.drop("arrival_minute").columns
        sink.append(
            with_utc_ntz_timestamps(changes.select("arrival_minute", *other_columns)),
            batch_id,
        )

    with session_settings(spark, get_unset_settings(spark, COMPACT_FILE_SETTINGS)):
        for views in run.feed(data_dir, PAGEVIEWS, minute_index):
            run.each_batch_in_order(
                views.select(*ARRIVAL_ORDER, *VIEW_COLUMNS), process_batch, minute_index
            )
    return sink.read()


@job
def top_pages_throttled(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
    limit: int = MINUTE,
) -> DataFrame:
    """Publish rate-limited top pages, buffering each ranking for ``limit`` seconds after its first view."""
    run = run or StreamRun(spark)
    gender_enricher = CurrentGenderEnricher(spark, data_dir)
    sink = run.table("top_pages")
    ranking_buffer = ThrottledRankings(run, windows, limit, depth)

    def process_batch(views: DataFrame, batch_id: int) -> None:
        due_rankings = ranking_buffer.advance(gender_enricher(views), batch_id)
        sink.append(
            with_utc_ntz_timestamps(_with_window_key(due_rankings, windows, "gender")),
            batch_id,
        )

    run.each_batch_in_order(
        run.stream(data_dir, PAGEVIEWS).select(*VIEW_COLUMNS), process_batch
    )
    return sink.read().drop("msg_key")


@job
def top_pages_approx_users(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish top pages with approximate distinct user counts, keeping the state size per page fixed."""
    run = run or StreamRun(spark)
    ranked_pages_table = OutputDirectory(spark).table("leaders")

    def build_rankings(closed_spans: DataFrame) -> DataFrame:
        ranked = ranked_pages_table.replace(
            rank_by_view_time(closed_spans, windows, depth)
        )
        return windows.with_end(with_estimated_users(ranked, closed_spans, windows))

    window_buffer = WindowCloseBuffer(run, windows, compact=sketch_spans)
    views = run.stream(data_dir, PAGEVIEWS).select(*VIEW_COLUMNS)
    return window_buffer.publish(
        views,
        "top_pages",
        build_rankings,
        CurrentGenderEnricher(spark, data_dir),
        as_unsketched,
    )


@job
@scale_partitions_by(PAGEVIEWS)
def top_pages_live_upsert(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Upsert current rankings, including open windows, into a serving table as views arrive."""
    run = run or StreamRun(spark)
    gender_enricher = CurrentGenderEnricher(spark, data_dir)
    for views in run.feed(data_dir, PAGEVIEWS, "arrived_at"):
        rankings = maintain_rankings_from_views(
            views.select(*VIEW_COLUMNS), run, windows, depth, gender_enricher.join
        )
    return with_utc_ntz_timestamps(windows.with_end(rankings.read()))


def _read_log_partitions(
    spark: SparkSession, data_dir: str, partitions: Sequence[int]
) -> DataFrame:
    if partitions:
        return spark.range(1).select(
            explode(lit(list(partitions)).cast("array<long>")).alias("log_partition")
        )
    return read_dataset(spark, data_dir, PAGEVIEWS).select("log_partition").distinct()


def _with_window_key(df: DataFrame, windows: Windows, *key_columns: str) -> DataFrame:
    return windows.with_end(df).select(window_key(*key_columns).alias("msg_key"), "*")
