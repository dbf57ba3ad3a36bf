"""Buffer rows until their windows close, then apply the same operators that a backfill uses.

In Spark's state store, exact distinct user counts over six overlapping windows need six entries per user
and page, and a stateful query can't split a hot key in its join. These jobs therefore run as stateless
queries and keep a single copy of each open-window row in a state table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_micros

from viewtide.functions.time import add_seconds, instant, with_utc_ntz_timestamps
from viewtide.operators.lateness import windows_missed
from viewtide.operators.lookup import lookup
from viewtide.operators.ranking import DEPTH, rerank
from viewtide.operators.windows import SPAN_COLUMNS, Windows, clip_spans
from viewtide.sources.tables import Table, Transform
from viewtide.streaming.runs import StreamRun


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class StreamClock(NamedTuple):
    """Event-time progress in microseconds before and after a micro-batch; None until a time is known."""

    previous: int | None
    current: int | None

    @classmethod
    def advance(cls, state: Table, batch: DataFrame, batch_id: int) -> "StreamClock":
        """Advance the clock to the batch's maximum event time."""
        return cls.advance_to(
            state, batch.agg(F.max(unix_micros("ts"))).first()[0], batch_id
        )

    @classmethod
    def advance_to(
        cls, state: Table, time_micros: int | None, batch_id: int
    ) -> "StreamClock":
        """Advance monotonically from the ``clock`` metadata that the previous batch stored in ``state``."""
        previous = state.note("clock", before=batch_id)
        return cls(
            previous,
            max((ts for ts in (previous, time_micros) if ts is not None), default=None),
        )

    @property
    def before(self) -> Column:
        return instant(self.previous)

    @property
    def now(self) -> Column:
        return instant(self.current)


def write_late_rows(
    run: StreamRun, df: DataFrame, windows: Windows, batch_id: int
) -> None:
    """Append rows that are too late for a window at their ``stream_time`` to the run's ``late_views`` table."""
    late_rows = df.withColumn("windows_missed", windows_missed(windows)).filter(
        col("windows_missed") > 0
    )
    run.table("late_views").append(with_utc_ntz_timestamps(late_rows), batch_id)


def _on_time(
    run: StreamRun, rows: DataFrame, windows: Windows, clock: StreamClock, batch_id: int
) -> DataFrame:
    """Assign window spans, clipped to the windows still open before this batch, and record late rows."""
    if clock.previous is None:
        return windows.span(rows)
    write_late_rows(
        run, rows.withColumn("stream_time", clock.before), windows, batch_id
    )
    return clip_spans(windows.span(rows), first=windows.first_open(clock.before))


class WindowCloseBuffer:
    """Buffers rows and emits them as their windows close.

    A late row counts only toward its open windows and is copied to ``late_views``. Rows are evicted once
    all their windows have closed; ``compact`` can reduce the remaining state.
    """

    def __init__(
        self, run: StreamRun, windows: Windows, compact: Transform = unchanged
    ):
        run.pin(windows)
        self._run = run
        self._windows = windows
        self._compact = compact

    def publish(
        self,
        stream: DataFrame,
        sink: str,
        build_report: Transform,
        enrich: Transform = unchanged,
        keep: Transform = unchanged,
    ) -> DataFrame:
        """Run the stream, append ``build_report``'s output for closed windows to the sink, and return its rows.

        ``enrich`` adds columns to each micro-batch. See ``advance`` for ``keep``.
        """
        table = self._run.table(sink)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            table.append(
                with_utc_ntz_timestamps(
                    build_report(self.advance(enrich(batch), batch_id, keep))
                ),
                batch_id,
            )

        self._run.each_batch_in_order(stream, process_batch)
        return table.read()

    def advance(
        self, batch: DataFrame, batch_id: int, keep: Transform = unchanged
    ) -> DataFrame:
        """Process a micro-batch and return the rows of newly closed windows, with their window spans.

        ``keep`` transforms the batch into the rows to buffer and must preserve ``ts``. Every input row
        advances the clock, including rows that ``keep`` filters out.
        """
        windows = self._windows
        state = self._run.table("open_windows")
        clock = StreamClock.advance(state, batch, batch_id)
        buffered = state.union(
            _on_time(self._run, keep(batch), windows, clock, batch_id).drop("ts"),
            batch_id,
        )
        first_open = windows.first_open(clock.now)
        state.replace(
            self._compact(clip_spans(buffered, first=first_open)),
            batch_id,
            clock=clock.current,
        )
        return clip_spans(buffered, last=first_open - 1)


class ThrottledRankings:
    """Rate-limits ranking updates.

    A ranking is suppressed for ``limit`` seconds of event time after its first update, then emitted
    based on all its views so far. The next update starts a new timer. Each view counts as an update to the
    ranking of each of its windows. If more than ``capacity`` updates are buffered, the rankings with the
    earliest deadlines are emitted early.
    """

    def __init__(
        self,
        run: StreamRun,
        windows: Windows,
        limit: int,
        depth: int = DEPTH,
        capacity: int | None = None,
    ):
        run.pin(windows)
        self._run = run
        self._open_rows = run.table("open_windows")
        self._waiting = run.table("waiting_rankings")
        self._windows = windows
        self._limit = limit
        self._depth = depth
        self._capacity = capacity

    def advance(self, views: DataFrame, batch_id: int) -> DataFrame:
        """Process a micro-batch of views enriched with gender; return the emitted ranks with ``release_at``."""
        windows = self._windows
        keys = ["window_start", "gender"]
        clock = StreamClock.advance(self._open_rows, views, batch_id)
        on_time = _on_time(self._run, views, windows, clock, batch_id)
        rows = self._open_rows.union(
            on_time.select(*SPAN_COLUMNS, "gender", "pageid", "userid", "viewtime"),
            batch_id,
        )
        first_retained = windows.first(
            add_seconds(clock.now, -max(self._limit, windows.grace))
        )
        self._open_rows.replace(
            clip_spans(rows, first=first_retained), batch_id, clock=clock.current
        )

        release_at = add_seconds(F.min("ts"), self._limit).alias("release_at")
        timers = windows.explode(
            on_time.groupBy(*SPAN_COLUMNS, "gender").agg(
                release_at, count("*").alias("updates")
            )
        )
        if self._waiting.exists(before=batch_id):
            timers = timers.unionByName(
                self._waiting.read(before=batch_id).filter("is_held").drop("is_held")
            )
        timers = timers.groupBy(*keys).agg(
            F.min("release_at").alias("release_at"), F.sum("updates").alias("updates")
        )
        timers = self._waiting.replace(self._mark_held(timers, clock, keys), batch_id)
        due_timers = timers.filter(~col("is_held")).select(*keys, "release_at")
        return lookup(
            rerank(rows, due_timers.select(*keys), windows, self._depth),
            due_timers,
            keys,
        )

    def _mark_held(
        self, timers: DataFrame, clock: StreamClock, keys: list[str]
    ) -> DataFrame:
        is_pending = col("release_at") > clock.now
        if self._capacity is None:
            return timers.withColumn("is_held", is_pending)
        latest_first = [desc(name) for name in ("release_at", *keys)]
        # Every ranking has at least one update, so the running sum needs at most ``capacity`` rows.
        latest = timers.filter(is_pending).orderBy(latest_first).limit(self._capacity)
        within_capacity = (
            F.sum("updates").over(Window.orderBy(latest_first)) <= self._capacity
        )
        return lookup(
            timers, latest.select(*keys, within_capacity.alias("is_held")), keys
        ).fillna({"is_held": False})
