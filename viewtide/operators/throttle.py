"""Rate limiting in event time: at most one update per key and interval."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zip_with,
)

from viewtide.functions.time import MICROS_PER_SECOND, add_seconds, period_index
from viewtide.operators.lookup import lookup
from viewtide.operators.sizes import estimate_input_bytes

# Minimum input size for pruning hot keys' timestamps before the sequential scan. Does not affect results.
THIN_BYTES_SETTING = "spark.viewtide.thinUpdatesFromBytes"
DEFAULT_THIN_BYTES = 256 * 2**20
# A key is hot if it has at least this many distinct timestamps in any one second.
HOT_KEY_TIMESTAMP_THRESHOLD = 8


def throttle(
    updates: DataFrame, keys: Sequence[str], order: Sequence[str], interval_seconds: int
) -> DataFrame:
    """Group each key's updates into intervals of ``interval_seconds`` and keep the last update in each.

    An update opens an interval at its ``interval_start`` unless it falls inside the previous one; later
    updates don't extend it. The ``updates`` column is a row's weight, and duplicate rows count once. The
    result has the same columns, so open intervals can be fed back in together with new updates.
    """
    starts = _compute_interval_starts(updates, keys, interval_seconds)
    # Bin the range join: an interval overlaps at most two fixed periods of its own length, and vice versa.
    period = period_index("_start", interval_seconds)
    starts = starts.withColumn("_period", explode(array(period, period + 1)))
    value_cols = [
        name
        for name in updates.columns
        if name not in (*keys, "interval_start", "updates")
    ]
    event_time = col("interval_start")
    return (
        lookup(
            updates.distinct().withColumn(
                "_period", period_index(event_time, interval_seconds)
            ),
            starts,
            [*keys, "_period"],
            "inner",
        )
        .filter(
            (event_time >= col("_start"))
            & (event_time < add_seconds("_start", interval_seconds))
        )
        .groupBy(*keys, col("_start").alias("interval_start"))
        .agg(
            F.sum("updates").alias("updates"),
            max_by(struct(*value_cols), struct(*order)).alias("_last"),
        )
        .select(*keys, "interval_start", "updates", "_last.*")
    )


def filter_candidate_starts(
    per_second: DataFrame, keys: Sequence[str], interval_micros: int
) -> DataFrame:
    """Prune the sorted ``instants`` of each key and ``second`` to those that may start an interval.

    The first timestamp, last timestamp and largest gap of each second bound where a hot key's intervals start, so
    only those statistics are shuffled to one task while the timestamps stay distributed. Each interval widens the
    bounds by the largest gap in a second. Gaps shrink as traffic grows, so under steady traffic the number of retained
    timestamps grows logarithmically with a key's traffic and quadratically with the number of intervals in its chain.
    """
    gaps = zip_with(
        "instants",
        F.slice("instants", 2, size("instants")),
        lambda ts, next_ts: next_ts - ts,
    )
    key_window = Window.partitionBy(*keys)
    continues_chain = (
        col("first") < lag("last").over(key_window.orderBy("second")) + interval_micros
    )
    hot_key_stats = (
        per_second.withColumns(
            {"first": array_min("instants"), "last": array_max("instants")}
        )
        .select(
            *keys,
            "second",
            "first",
            "last",
            array_max(gaps).alias("gap"),
            size("instants").alias("size")
        )
        .withColumn("opens_chain", ~continues_chain.eqNullSafe(True))
        .withColumn(
            "is_busy", F.max("size").over(key_window) >= HOT_KEY_TIMESTAMP_THRESHOLD
        )
        .filter("is_busy")
        .sortWithinPartitions(*keys, "second")
    )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = None
        for batch in batches:
            spans = []
            for row in batch.select(
                ["first", "last", "gap", "opens_chain"]
            ).to_pylist():
                bounds = (
                    IntervalStartBounds(row["first"], interval_micros)
                    if row["opens_chain"]
                    else bounds
                )
                spans.append(bounds.advance(row["first"], row["last"], row["gap"]))
            yield batch.select([*keys, "second"]).append_column(
                "span", pa.array(spans, pa.list_(pa.int64()))
            )

    schema = per_second.select(
        *keys, "second", lit(None).cast("array<long>").alias("span")
    ).schema
    spans = hot_key_stats.mapInArrow(compute_bounds, schema)
    span = col("span")
    candidates = F.filter(
        "instants", lambda ts: span.isNull() | ts.between(span[0], span[1])
    )
    pruned = lookup(per_second, spans, [*keys, "second"]).select(
        *keys, "second", candidates.alias("instants")
    )
    return pruned.filter(size("instants") > 0)


class IntervalStartBounds:
    """Tracks the earliest and latest possible start of each interval in a chain, using per-second statistics."""

    def __init__(self, chain_start: int, interval_micros: int):
        self._wait = interval_micros
        self._early_free = chain_start
        self._late_free = chain_start
        # Number of intervals by which the lower bound is ahead of the upper bound.
        self._lead = 0

    def advance(
        self, first_ts: int, last_ts: int, max_gap: int | None
    ) -> tuple[int, int]:
        """Consume the next second's statistics and return inclusive bounds on any interval start within it."""
        lower = first_ts if self._lead else self._early_free
        upper = last_ts
        if self._early_free <= last_ts:
            self._early_free = max(self._early_free, first_ts) + self._wait
            self._lead += 1
        if self._late_free <= last_ts:
            latest_start = (
                first_ts
                if self._late_free <= first_ts
                else min(self._late_free + max_gap - 1, last_ts)
            )
            self._late_free = latest_start + self._wait
            self._lead -= 1
            upper = last_ts if self._lead else latest_start
        return lower, upper


def _compute_interval_starts(
    updates: DataFrame, keys: Sequence[str], interval_seconds: int
) -> DataFrame:
    """Compute the ``_start`` of every interval for each key.

    A gap of ``interval_seconds`` always ends an interval, so it splits a key's updates into independent chains
    (sessions). A chain shorter than that is a single interval, so all but the hottest keys are resolved in the JVM.
    In a longer chain each start depends on the previous one, which requires a sequential scan. The scan
    reads one row of candidate start timestamps per second rather than the updates themselves.
    """
    per_second = updates.groupBy(
        *keys, period_index("interval_start", 1).alias("second")
    ).agg(sort_array(collect_set(unix_micros("interval_start"))).alias("instants"))
    first_ts = array_min("instants")
    last_ts = array_max("instants")
    interval_micros = interval_seconds * MICROS_PER_SECOND
    if estimate_input_bytes(updates) >= int(
        updates.sparkSession.conf.get(THIN_BYTES_SETTING, str(DEFAULT_THIN_BYTES))
    ):
        per_second = filter_candidate_starts(per_second, keys, interval_micros)
    key_window = Window.partitionBy(*keys).orderBy("second")
    chained = (
        per_second.repartition(*keys)
        .withColumn(
            "opens_chain",
            ~(first_ts < lag(last_ts).over(key_window) + interval_micros).eqNullSafe(
                True
            ),
        )
        .withColumn(
            "chain_start", F.max(when(col("opens_chain"), first_ts)).over(key_window)
        )
    )
    # The first interval of every chain is already known, so the scan starts where that interval ends.
    remaining = chained.filter(last_ts >= col("chain_start") + interval_micros)
    is_first_remaining = (
        ~lag("chain_start").over(key_window).eqNullSafe(col("chain_start"))
    )
    remaining = remaining.withColumn(
        "free_from", when(is_first_remaining, col("chain_start") + interval_micros)
    )
    ordered = remaining.sortWithinPartitions(*keys, "second").select(
        *keys, "instants", "free_from"
    )

    def scan_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        interval_end = None
        for batch in batches:
            timestamps = batch["instants"].values.to_numpy()
            offsets = batch["instants"].offsets.to_numpy()
            last_timestamps = timestamps[offsets[1:] - 1].tolist()
            row_indices, starts = [], []
            for i, first_interval_end in enumerate(batch["free_from"].to_pylist()):
                interval_end = (
                    interval_end if first_interval_end is None else first_interval_end
                )
                if last_timestamps[i] >= interval_end:
                    row_timestamps = timestamps[offsets[i] : offsets[i + 1]]
                    row_indices.append(i)
                    starts.append(
                        int(row_timestamps[row_timestamps.searchsorted(interval_end)])
                    )
                    interval_end = starts[-1] + interval_micros
            key_batch = batch.select(list(keys)).take(pa.array(row_indices, pa.int64()))
            yield key_batch.append_column("_start", pa.array(starts, pa.int64()))

    chain_starts = chained.filter("opens_chain").select(*keys, first_ts.alias("_start"))
    return chain_starts.union(
        ordered.mapInArrow(scan_starts, chain_starts.schema)
    ).withColumn("_start", timestamp_micros("_start"))
