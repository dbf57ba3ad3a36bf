"""Jobs with keyed event-time state: timers, sessions, baselines and per-partition clocks.

Spark's stateful operators send all rows for a key to a single task. These jobs instead run each
micro-batch together with the previous batch's state through the batch operators, which split hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit

from viewtide.functions.time import add_seconds, with_utc_ntz_timestamps
from viewtide.operators.changelog import latest_by_key
from viewtide.operators.lateness import count_on_time_and_late_views
from viewtide.operators.lookup import lookup
from viewtide.operators.throttle import throttle
from viewtide.operators.trends import DECAY_FACTOR, with_ewma_baseline
from viewtide.operators.visits import (
    SESSION_GAP,
    to_session_pages,
    merge_sessions,
    summarize_sessions,
)
from viewtide.operators.windows import SPAN_COLUMNS, Windows, aggregate_by_window
from viewtide.sources.tables import KeyedTable
from viewtide.streaming.closing import WindowCloseBuffer, StreamClock
from viewtide.streaming.partition_clocks import with_partition_time
from viewtide.streaming.runs import StreamRun


def publish_throttled(
    updates: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    order_by: Sequence[str],
    delay: int,
) -> DataFrame:
    """Buffer each key's updates for ``delay`` seconds after the first, then publish the latest.

    Updates are identified by ``ts`` and ``order_by``, and duplicates count once. A late update takes effect at
    the stream clock, so intervals never overlap. An update at least ``delay`` seconds late could duplicate a
    published one, so it goes to the run's ``late_views`` table. Only open intervals and the deduplication keys
    from the last ``delay`` seconds carry over to the next batch.
    """
    intervals = run.table("intervals")
    recent = run.table("recent_updates")
    sink = run.table("released")
    dedup_keys = list(dict.fromkeys(["ts", *order_by]))
    expiry = add_seconds("ts", delay)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        clock = StreamClock.advance(intervals, batch, batch_id)
        interval_end = add_seconds("interval_start", delay)
        df = batch.withColumns(
            {"interval_start": greatest("ts", clock.before), "updates": lit(1)}
        )
        if clock.previous is not None:
            run.table("late_views").append(
                with_utc_ntz_timestamps(batch.filter(expiry <= clock.before)), batch_id
            )
            df = lookup(
                df.filter(expiry > clock.before).distinct(),
                recent.read(batch_id),
                dedup_keys,
                "left_anti",
            )
            df = df.unionByName(
                intervals.read(before=batch_id).filter(interval_end > clock.before)
            )
        recent.replace(
            recent.union(batch.select(*dedup_keys), batch_id).filter(
                expiry > clock.now
            ),
            batch_id,
        )
        throttled = intervals.replace(
            throttle(df, keys, order_by, delay), batch_id, clock=clock.current
        )
        sink.append(
            with_utc_ntz_timestamps(throttled.filter(interval_end <= clock.now)),
            batch_id,
        )

    run.each_batch_in_order(updates, process_batch)
    return sink.read()


def publish_sessions(
    views: DataFrame, run: StreamRun, gap: int = SESSION_GAP
) -> DataFrame:
    """Publish each user session once the stream clock is ``gap`` seconds past its last view.

    A view at least ``gap`` seconds late could reopen a published session, so it goes to the run's
    ``late_views`` table instead.
    """
    state = run.table("recent_sessions")
    sink = run.table("sessions")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        clock = StreamClock.advance(state, batch, batch_id)
        session_end = add_seconds("last_ts", gap)
        session_pages = to_session_pages(batch)
        if clock.previous is not None:
            run.table("late_views").append(
                batch.filter(add_seconds("ts", gap) <= clock.before), batch_id
            )
            session_pages = state.union(session_pages, before=batch_id).filter(
                session_end > clock.before
            )
        merged = state.replace(
            merge_sessions(session_pages, gap), batch_id, clock=clock.current
        )
        sink.append(
            with_utc_ntz_timestamps(
                summarize_sessions(merged.filter(session_end <= clock.now))
            ),
            batch_id,
        )

    run.each_batch_in_order(
        views.select("ts", "userid", "pageid", "viewtime"), process_batch
    )
    return sink.read()


def publish_spike_scores(
    views: DataFrame, run: StreamRun, windows: Windows, decay: float = DECAY_FACTOR
) -> DataFrame:
    """Score each page's view count in every closed window against its exponentially weighted moving average."""
    view_count = F.sum("views").alias("views")
    buffer = WindowCloseBuffer(
        run,
        windows,
        compact=lambda df: df.groupBy(*SPAN_COLUMNS, "pageid").agg(view_count),
    )
    baselines = KeyedTable(run.table("baselines"), ["pageid"])
    scores = run.table("scores")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        closed = buffer.advance(
            batch, batch_id, lambda df: df.filter(isnotnull("pageid"))
        )
        counts = aggregate_by_window(
            closed, windows, ["pageid"], {"views": col("views")}
        )
        traffic = counts.withColumn("weight", col("views").cast("double"))
        if baselines.exists(before=batch_id):
            prev_weights = baselines.read(
                before=batch_id, among=traffic.select("pageid")
            )
            traffic = traffic.unionByName(prev_weights, allowMissingColumns=True)
        scored = with_ewma_baseline(traffic, windows, decay).filter(isnotnull("views"))
        score = (col("views") / (1 + col("baseline"))).alias("score")
        scores.append(
            with_utc_ntz_timestamps(
                scored.select("window_start", "pageid", "views", score)
            ),
            batch_id,
        )
        # Compact each page's history into a single weight that produces the same baseline.
        weight = (col("views") + col("baseline") * decay / (1 - decay)).alias("weight")
        weights = scored.select("pageid", "window_start", weight)
        baselines.upsert(latest_by_key(weights, ["pageid"], ["window_start"]), batch_id)

    run.each_batch_in_order(
        views.select("ts", "pageid", lit(1).cast("long").alias("views")), process_batch
    )
    return scores.read()


def maintain_lateness_totals(
    views: DataFrame, run: StreamRun, windows: Windows
) -> DataFrame:
    """Maintain on-time and late view totals per window, using a separate clock for each log partition.

    Records must arrive in offset order within each partition; ordering across partitions doesn't matter.
    """
    run.pin(windows)
    clocks = run.table("partition_clocks")
    totals = run.table("totals")

    def sum_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *[F.sum(name).alias(name) for name in df.columns[1:]]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        timestamped = with_partition_time(batch, batch_id, clocks, ["log_offset"])
        totals.append(
            count_on_time_and_late_views(timestamped, windows),
            batch_id,
            compact=sum_by_window,
        )

    run.each_batch_in_order(
        views.select("log_partition", "log_offset", "ts", "viewtime"),
        process_batch,
        col("log_offset"),
    )
    return sum_by_window(totals.read())
