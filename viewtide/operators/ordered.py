"""Running aggregates over ordered groups of any size.

A plain window function sorts a whole group in one task, which fails when one user, page or log
partition holds a large share of the rows. Here large groups are split into consecutive chunks, as
in range partitioning: split points are sampled at random, each chunk is scanned independently,
and the results are combined with a small table of aggregates over the preceding chunks. The choice
of split points affects only how the work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewtide.operators.lookup import lookup

CHUNK, IS_CUT = "_chunk", "_is_cut"
CHUNK_ROWS_SETTING = "spark.viewtide.chunkRows"
DEFAULT_CHUNK_ROWS = 20_000
# Chunks grow on large inputs so that there are about this many split points at most. That bounds the two
# broadcasts below: the split points themselves, and the carry-over table with two rows per split point.
MAX_SPLIT_POINTS = 100_000
# Oversampling factor: only every Nth sampled row becomes a split point, which keeps chunk sizes roughly equal.
SAMPLES_PER_SPLIT_POINT = 8
# A group with fewer split points than this is small enough for one task.
MIN_SPLIT_POINTS = 4


class PrefixAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding rows of a group. Null values are skipped.

    ``running`` aggregates within a window frame, ``per_chunk`` aggregates a chunk's values given their
    positions, and ``combine`` merges an earlier partial result with a later one.
    """

    value: Column
    running: Callable[[Column], Column]
    per_chunk: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool


def prefix_sum(value: Column) -> PrefixAggregate:
    """Return an aggregate for the sum of the preceding values."""
    return PrefixAggregate(
        value, F.sum, lambda values, _: F.sum(values), add_non_null, False
    )


def prefix_max(value: Column) -> PrefixAggregate:
    """Return an aggregate for the maximum of the preceding values."""
    return PrefixAggregate(
        value, F.max, lambda values, _: F.max(values), greatest, True
    )


def prefix_bit_or(value: Column) -> PrefixAggregate:
    """Return an aggregate for the bitwise OR of the preceding values."""
    return PrefixAggregate(
        value,
        bit_or,
        lambda values, _: bit_or(values),
        lambda earlier, later: coalesce(earlier.bitwiseOR(later), earlier, later),
        True,
    )


def prefix_last(value: Column) -> PrefixAggregate:
    """Return an aggregate for the last non-null preceding value."""
    return PrefixAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda values, position: max_by(values, when(values.isNotNull(), position)),
        lambda earlier, later: coalesce(later, earlier),
        True,
    )


def add_non_null(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like ``sum``: the result is null only if both are null."""
    return coalesce(left + right, left, right)


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered, ascending with nulls first, by the ``order`` columns.

    ``rows`` is read several times, so it should be a plain scan or a materialized result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order)
        self._position = struct(*order)
        self._group = xxhash64(lit(0), *keys)
        self._draw_cuts()

    @property
    def last_chunk(self) -> int:
        """Upper bound on the chunk number; zero if no group was split."""
        return 2 * self._most_cuts

    def chunked(self) -> DataFrame:
        """Add a ``_chunk`` number that is non-decreasing in each group's sort order.

        It is found by binary search over the group's split points, and is odd for rows equal to a split point.
        ``_is_cut`` indicates whether the group was split.
        """
        if not self._most_cuts:
            return self._rows.withColumns({CHUNK: lit(0), IS_CUT: lit(False)})
        rows = self._rows.withColumns(
            {"_group": self._group, "_at": self._position, "_passed": lit(0)}
        )
        rows = rows.join(broadcast(self._cuts), "_group", "left")
        for power in reversed(range(self._most_cuts.bit_length())):
            probe = f"_passed + {2**power}"
            rows = rows.withColumn(
                "_passed", expr(f"if(get(_cuts, {probe} - 1) <= _at, {probe}, _passed)")
            )
        # The one-element explode keeps later filters from inlining the whole search at every step.
        chunk_id = explode(
            array(expr("2 * _passed - int(get(_cuts, _passed - 1) <=> _at)"))
        )
        return rows.select(
            *self._rows.columns, chunk_id.alias(CHUNK), isnotnull("_cuts").alias(IS_CUT)
        )

    def preceding(
        self, aggregates: Mapping[str, PrefixAggregate], drop_copies: bool = False
    ) -> DataFrame:
        """Add a column per aggregate, computed over the rows that precede each row in its group.

        Rows with equal sort keys may or may not be included in each other's result, so sums need a unique
        order. With ``drop_copies`` such rows are treated as duplicates, and only one is kept.
        """
        if drop_copies and not all(agg.ignores_copies for agg in aggregates.values()):
            raise ValueError("remove copies before a running sum")
        value_cols = {f"_value_{name}": agg.value for name, agg in aggregates.items()}
        rows = self.chunked().withColumns(value_cols)
        if self._has_crowded_cut:
            # Any number of rows may equal a split point. They only need the carry-over, so they
            # bypass the shuffle that would send them all to one task.
            on_boundary = col(CHUNK) % 2 == 1
            boundary_rows = (
                rows.filter(on_boundary).distinct()
                if drop_copies
                else rows.filter(on_boundary)
            )
            scanned = self._scan_chunks(
                rows.filter(~on_boundary), aggregates, drop_copies
            )
            scanned = scanned.unionByName(boundary_rows, allowMissingColumns=True)
        else:
            scanned = self._scan_chunks(rows, aggregates, drop_copies)
        if self._most_cuts:
            scanned = lookup(
                scanned,
                broadcast(self._carry_over(rows, aggregates)),
                [*self._keys, CHUNK],
            )
            scanned = scanned.withColumns(
                {
                    name: agg.combine(col(f"_carry_{name}"), col(name))
                    for name, agg in aggregates.items()
                }
            )
        return scanned.select(*self._rows.columns, *aggregates)

    def _draw_cuts(self) -> None:
        spark = self._rows.sparkSession
        self._most_cuts, self._has_crowded_cut = 0, False
        row_count = self._rows.count()
        chunk_rows = max(
            int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))),
            row_count / MAX_SPLIT_POINTS,
        )
        if row_count < MIN_SPLIT_POINTS * chunk_rows:
            return
        split_points = F.filter(
            sort_array(collect_list("_at")),
            lambda _, i: (i + 1) % SAMPLES_PER_SPLIT_POINT == 0,
        )
        splits_df = (
            self._rows.select(self._group.alias("_group"), self._position.alias("_at"))
            .sample(min(SAMPLES_PER_SPLIT_POINT / chunk_rows, 1.0), seed=0)
            .groupBy("_group")
            .agg(
                array_distinct(split_points).alias("_cuts"),
                size(split_points).alias("with_repeats"),
            )
            .filter(col("with_repeats") >= MIN_SPLIT_POINTS)
        )
        # Collect once so that every stage and every retried task uses the same split points.
        splits_arrow = splits_df.toArrow()
        distinct_counts = (
            splits_arrow["_cuts"].combine_chunks().value_lengths().to_pylist()
        )
        self._most_cuts = max(distinct_counts, default=0)
        self._has_crowded_cut = (
            distinct_counts != splits_arrow["with_repeats"].to_pylist()
        )
        if self._most_cuts:
            self._cuts = spark.createDataFrame(splits_arrow, splits_df.schema).select(
                "_group", "_cuts"
            )

    def _scan_chunks(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, PrefixAggregate],
        drop_copies: bool,
    ) -> DataFrame:
        chunk_window = Window.partitionBy(*self._keys, CHUNK).orderBy(*self._order)
        prior_rows = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        result_cols = {
            name: agg.running(col(f"_value_{name}")).over(prior_rows)
            for name, agg in aggregates.items()
        }
        if not drop_copies:
            return rows.withColumns(result_cols)
        is_duplicate = lag(self._position).over(chunk_window).eqNullSafe(self._position)
        return rows.withColumns({**result_cols, "_is_copy": is_duplicate}).filter(
            ~col("_is_copy")
        )

    def _carry_over(
        self, rows: DataFrame, aggregates: Mapping[str, PrefixAggregate]
    ) -> DataFrame:
        """Aggregate the preceding chunks for each chunk of a split group."""
        chunk_aggs = [
            agg.per_chunk(col(f"_value_{name}"), self._position).alias(name)
            for name, agg in aggregates.items()
        ]
        chunk_totals = rows.filter(IS_CUT).groupBy(*self._keys, CHUNK).agg(*chunk_aggs)
        prior_chunks = (
            Window.partitionBy(*self._keys)
            .orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = [
            agg.running(col(name)).over(prior_chunks).alias(f"_carry_{name}")
            for name, agg in aggregates.items()
        ]
        return chunk_totals.select(*self._keys, CHUNK, *carry_cols)
