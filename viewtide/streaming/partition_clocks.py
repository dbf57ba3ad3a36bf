"""Windowing with a clock per log partition, so a fast partition can't make a lagging one's views late."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, unix_micros, when

from viewtide.operators.lateness import assign_open_windows, with_stream_time
from viewtide.operators.lookup import lookup
from viewtide.operators.sizes import estimate_result_bytes
from viewtide.operators.windows import Windows, clip_spans
from viewtide.sources.tables import OutputDirectory, Table, Transform
from viewtide.streaming.closing import StreamClock, write_late_rows, unchanged
from viewtide.streaming.runs import StreamRun

MAX_BROADCAST_CLOCK_BYTES = 4 * 2**20


def with_partition_time(
    batch: DataFrame,
    batch_id: int,
    clocks: Table,
    order: Sequence[str],
    partitions: DataFrame | None = None,
) -> DataFrame:
    """Add ``stream_time`` to each record, resuming from and updating the stored ``clock`` per ``log_partition``.

    On the first batch, ``partitions`` are initialized with a clock that stays null until they deliver a record.
    """
    df = with_stream_time(batch, order=order)
    times = batch.select("log_partition", col("ts").alias("clock"))
    if clocks.exists(before=batch_id):
        previous = clocks.read(before=batch_id)
        times = times.union(previous)
        previous = (
            broadcast(previous)
            if estimate_result_bytes(previous) <= MAX_BROADCAST_CLOCK_BYTES
            else previous
        )
        df = lookup(df, previous, ["log_partition"]).withColumn(
            "stream_time", greatest("stream_time", "clock")
        )
    elif partitions is not None:
        times = times.unionByName(partitions, allowMissingColumns=True)
    clocks.replace(
        times.groupBy("log_partition").agg(F.max("clock").alias("clock")), batch_id
    )
    return df.drop("clock")


class WindowBatch(NamedTuple):
    """Rows with window spans: prior state (``carried``), new input (``arrived``), and newly ``closed`` windows.

    ``plain`` holds the new input before enrichment, which is cheaper to read.
    """

    carried: DataFrame
    arrived: DataFrame
    closed: DataFrame
    plain: DataFrame


class PartitionedWindows:
    """Evaluates lateness per log partition and closes a window once every partition has passed it.

    ``partitions`` lists the ``log_partition`` values to wait for. Each must arrive sorted by ``order``. An
    unlisted partition is tracked from its first record and is late for any windows already closed.
    Late views are copied to ``late_views``. ``keep`` transforms views into the rows to buffer.
    """

    def __init__(
        self,
        run: StreamRun,
        windows: Windows,
        partitions: DataFrame,
        order: Sequence[str],
        keep: Transform,
    ):
        run.pin(windows)
        self._run = run
        self._windows = windows
        self._partitions = partitions
        self._order = order
        self._keep = keep
        self._timed = OutputDirectory(run.spark).table("timed")

    def advance(
        self, batch: DataFrame, batch_id: int, enrich: Transform = unchanged
    ) -> WindowBatch:
        """Process a micro-batch.

        ``enrich`` adds columns after lateness is determined, so each consumer joins only the rows and columns it needs.
        """
        windows = self._windows
        state = self._run.table("open_windows")
        clocks = self._run.table("partition_clocks")
        views = with_partition_time(
            batch, batch_id, clocks, self._order, self._partitions
        )
        min_clock = when(count("clock") == count("*"), F.min(unix_micros("clock")))
        clock = StreamClock.advance_to(
            state, clocks.read().agg(min_clock).first()[0], batch_id
        )
        materialized = self._timed.replace(
            views.withColumn("stream_time", greatest("stream_time", clock.before))
        )
        views = enrich(materialized)
        views = views.select(*views.drop("stream_time").columns, "stream_time")
        write_late_rows(self._run, views, windows, batch_id)

        incoming = assign_open_windows(views, windows)
        first_open = windows.first_open(clock.now)
        prev_state = state.union(self._keep(incoming).limit(0), before=batch_id)
        buffered = prev_state.unionByName(incoming.select(*prev_state.columns))
        state.replace(
            self._keep(clip_spans(buffered, first=first_open)),
            batch_id,
            clock=clock.current,
        )
        closed = clip_spans(buffered, last=first_open - 1).filter(clock.now.isNotNull())
        return WindowBatch(
            prev_state, incoming, closed, assign_open_windows(materialized, windows)
        )
