"""Hopping event-time windows, with exact sums and distinct counts.

Windows are indexed from the epoch. A row's *span* is the range of windows it belongs to, stored in
the columns ``first_window`` and ``last_window``. Late data handling, window closing and partial
refreshes are all implemented by clipping spans, which avoids exploding to one row per window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sequence

from viewtide.functions.time import (
    MINUTE,
    add_seconds,
    floor_div,
    period_index,
    period_start,
)

SPAN_COLUMNS = ("first_window", "last_window")
# Wider window blocks would push the aggregation past Spark's codegen size limits.
MAX_STRIP_WIDTH = 16


@dataclass(frozen=True)
class Windows:
    """Half-open, epoch-aligned windows of ``size`` seconds that advance by ``hop`` seconds.

    A window accepts late rows until the maximum observed event time is ``grace`` seconds past its end.
    """

    size: int = 60
    hop: int = 10
    grace: int = 0

    def __post_init__(self):
        if not 0 < self.hop <= self.size or self.grace < 0:
            raise ValueError(f"need 0 < hop <= size and grace >= 0, got {self}")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return -(-self.size // self.hop)

    def first(self, ts: Column | str) -> Column:
        """Return the index of the earliest window containing ``ts``."""
        return period_index(add_seconds(ts, -self.size), self.hop) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the latest window containing ``ts``."""
        return period_index(ts, self.hop)

    def first_open(self, stream_time: Column | str) -> Column:
        """Return the index of the earliest window still open at ``stream_time``."""
        return self.first(add_seconds(stream_time, -self.grace))

    def start(self, window_index: Column) -> Column:
        """Return the start time of the window at ``window_index``."""
        return period_start(window_index, self.hop)

    def span(self, df: DataFrame, ts: str = "ts") -> DataFrame:
        """Add span columns covering all windows that contain each row's timestamp."""
        return df.withColumns(
            {"first_window": self.first(ts), "last_window": self.last(ts)}
        )

    def explode(self, spanned: DataFrame) -> DataFrame:
        """Explode each span to one row per window, identified by ``window_start``."""
        exploded = spanned.withColumn("_window", F.explode(sequence(*SPAN_COLUMNS)))
        return exploded.withColumn("window_start", self.start(col("_window"))).drop(
            "_window", *SPAN_COLUMNS
        )

    def span_ends(self, df: DataFrame) -> DataFrame:
        """Explode to one row per possible ``last_window`` of a span that includes the ``window_start`` window.

        Using ``last_window`` as a join key matches a few windows to their events without exploding the events.
        """
        window_index = self.last("window_start")
        return df.withColumn(
            "last_window",
            F.explode(sequence(window_index, window_index + self.overlap - 1)),
        )

    def with_end(self, df: DataFrame) -> DataFrame:
        """Add ``window_end`` and make ``window_start`` and ``window_end`` the first two columns."""
        window_end = add_seconds("window_start", self.size).alias("window_end")
        return df.select(
            "window_start",
            window_end,
            *[name for name in df.columns if name != "window_start"],
        )


HOPPING_WINDOWS = Windows()
MINUTE_WINDOWS = Windows(MINUTE, MINUTE)


def clip_spans(
    spanned: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Clip spans to the windows from ``first`` to ``last``, inclusive, and drop rows with empty spans.

    An omitted or null bound is ignored.
    """
    if first is not None:
        spanned = spanned.withColumn("first_window", greatest("first_window", first))
    if last is not None:
        spanned = spanned.withColumn("last_window", least("last_window", last))
    return spanned.filter(col("first_window") <= col("last_window"))


class WindowBlocks:
    """Packs a block of consecutive windows into one row, with an indexed *slot* per window.

    With six overlapping windows, a row belongs to 1.4 blocks on average and is shuffled once per
    block. Only final results are exploded to one row per window.
    """

    def __init__(self, windows: Windows):
        self._windows = windows
        self.width = (
            1 if windows.overlap == 1 else min(2 * windows.overlap, MAX_STRIP_WIDTH)
        )
        self.slots = range(self.width)

    def enter(self, spanned: DataFrame) -> DataFrame:
        """Explode each span to one row per block, with the block index ``_strip`` and the slot bitmask ``_used``."""
        if self.width == 1:
            return spanned.withColumns(
                {"_strip": col("last_window"), "_used": lit(1)}
            ).drop(*SPAN_COLUMNS)
        block_indices = sequence(
            *[floor_div(col(bound), self.width) for bound in SPAN_COLUMNS]
        )
        first_slot = f"int(greatest(first_window - _strip * {self.width}, 0))"
        last_slot = f"int(least(last_window - _strip * {self.width}, {self.width - 1}))"
        slot_mask = F.expr(f"shiftleft(2, {last_slot}) - shiftleft(1, {first_slot})")
        return (
            spanned.withColumn("_strip", F.explode(block_indices))
            .withColumn("_used", slot_mask)
            .drop(*SPAN_COLUMNS)
        )

    def leave(self, block_rows: DataFrame) -> DataFrame:
        """Explode each block to one row per used ``_slot`` and add its ``window_start``."""
        slot_rows = block_rows.withColumn(
            "_slot", F.explode(lit(list(self.slots)))
        ).filter("bit_get(_used, _slot) = 1")
        return slot_rows.withColumn(
            "window_start",
            self._windows.start(col("_strip") * self.width + col("_slot")),
        )

    def spread(self, column: str) -> dict[str, str]:
        """Map per-slot column names to SQL expressions that return ``column`` if the slot is used, else null."""
        return {
            f"{column}_{slot}": f"if(bit_get(_used, {slot}) = 1, {column}, NULL)"
            for slot in self.slots
        }

    def pick(self, column: str) -> Column:
        """Select the per-slot value of ``column`` for the row's ``_slot``."""
        return F.expr(
            f"CASE _slot {' '.join(f'WHEN {slot} THEN {column}_{slot}' for slot in self.slots)} END"
        )


def aggregate_by_window(
    spanned: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    distinct: tuple[str, str] | None = None,
    prune: Callable[[DataFrame, WindowBlocks], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate rows with span columns by window and ``keys``.

    ``sums`` maps output names to the expressions to sum. ``distinct`` is an (output name, input column)
    pair for an exact count of distinct non-null values. ``prune`` can filter the final totals before
    their window blocks are exploded.

    The distinct column is a grouping key in a first aggregation rather than being collected into a set, so
    a hot page's users are distributed across the cluster. Both stages use partial aggregation before the shuffle.
    """
    blocks, sums = WindowBlocks(windows), sums or {}
    block_rows = blocks.enter(spanned.withColumns(dict(sums)))
    measures = list(sums)
    agg_exprs = {
        slot_column: f"sum({expr})"
        for name in sums
        for slot_column, expr in blocks.spread(name).items()
    }
    if distinct:
        name, distinct_column = distinct
        block_rows = _aggregate_by_block(
            block_rows.withColumn(name, col(distinct_column)), [*keys, name], agg_exprs
        )
        agg_exprs = {slot_column: f"sum({slot_column})" for slot_column in agg_exprs}
        agg_exprs |= {
            slot_column: f"int(count({expr}))"
            for slot_column, expr in blocks.spread(name).items()
        }
        measures.append(name)
    totals = _aggregate_by_block(block_rows, keys, agg_exprs)
    totals = blocks.leave(prune(totals, blocks) if prune else totals)
    return totals.select(
        "window_start", *keys, *[blocks.pick(name).alias(name) for name in measures]
    )


def _aggregate_by_block(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    aggregates = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {"_used": "bit_or(_used)", **agg_exprs}.items()
    ]
    return df.groupBy(*keys, "_strip").agg(*aggregates)
