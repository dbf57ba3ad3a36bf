"""The null-safe equi-join shared by the other operators, with salting for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from viewtide.operators.sizes import broadcast_bytes, estimate_result_bytes

# Number of rows sampled to detect hot keys. Skew is negligible in inputs no larger than this.
DRAWN_ROWS_SETTING = "spark.viewtide.hotKeyDraws"
DEFAULT_DRAWN_ROWS = 100_000
# A hot key accounts for at least this fraction of the sample, so there are about a thousand at most.
MIN_HOT_SHARE = 0.001
# Salts are hash-partitioned, so several are needed per partition to balance the load.
SALTS_PER_PARTITION = 4
# A table at least this large is pre-filtered to the input's keys when the input is too small to have hot keys.
LARGE_TABLE_BYTES = 256 * 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys`` using null-safe equality.

    Spark picks the strategy from the measured sizes: a small table is broadcast, and otherwise
    adaptive query execution splits skewed partitions. By default it won't split a join whose
    partitioning is reused downstream. Aggregations can't reuse a null-safe join's partitioning, so hot
    keys are split regardless of what follows. The result keeps the key columns of ``rows``.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark will broadcast the table automatically."""
    return estimate_result_bytes(table) <= broadcast_bytes(table)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    salt_col: str,
    source: DataFrame | None = None,
    size: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` that salts hot keys by ``salt_col`` to distribute their rows across all partitions.

    Only the table's rows for hot keys are replicated. Detecting them takes one scan, plus another to
    count the rows unless an approximate ``size`` is given. Both scans can use a cheaper ``source`` with the
    same keys, and are skipped if Spark will broadcast the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    source = rows if source is None else source
    table_bytes = estimate_result_bytes(table)
    if table_bytes <= broadcast_bytes(table):
        return lookup(rows, table, keys, how)
    if table_bytes <= broadcast_bytes(table) * _partitions(rows):
        # Each partition of the table fits within the broadcast threshold, so use a hash join to avoid sorting.
        table = table.hint("shuffle_hash")
    size = source.count() if size is None or size <= _get_sample_size(rows) else size
    if (
        size <= _get_sample_size(rows)
        and table_bytes >= LARGE_TABLE_BYTES
        and source is rows
    ):
        key_hashes = broadcast(rows.select(xxhash64(*keys).alias("_wanted")))
        table = table.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")
    return HotKeys(source, keys, salt_col, size).lookup(rows, table, how)


class HotKeys:
    """Skewed join keys that would each add at least 25% to their partition's load.

    Reuse an instance to join the same rows to several tables without sampling again.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_col: str,
        size: int | None = None,
    ):
        self._keys = list(keys)
        self._salt = salt_col
        self._hashes = []
        self._has_hot_salt = False
        size = rows.count() if size is None else size
        if size <= _get_sample_size(rows):
            return
        sample = rows.select(xxhash64(*keys).alias("hash"), salt_col).sample(
            _get_sample_size(rows) / size, seed=0
        )
        counts = sample.groupBy("hash", salt_col).count().rollup("hash")
        counts = counts.agg(
            F.sum("count").alias("drawn"), F.max("count").alias("of_one_salt")
        )
        # The rollup's grand total has a null hash and the highest count.
        top_keys = counts.orderBy(desc("drawn")).take(round(1 / MIN_HOT_SHARE) + 1)
        threshold = top_keys and top_keys[0].drawn * max(
            0.25 / _partitions(rows), MIN_HOT_SHARE
        )
        self._hashes = [
            row.hash
            for row in top_keys
            if row.hash is not None and row.drawn >= threshold
        ]
        self._has_hot_salt = any(row.of_one_salt >= threshold for row in top_keys)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return xxhash64(*self._keys).isin(self._hashes) if self._hashes else lit(False)

    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        if not self._hashes:
            return lookup(rows, table, self._keys, how)
        # Duplicate rows differ only in their input partition ID. It is stable across task retries, but
        # it blocks predicate pushdown through the join, so it is added to the salt only when needed.
        extra_salt = [spark_partition_id()] if self._has_hot_salt else []
        num_salts = when(
            self.is_hot, SALTS_PER_PARTITION * _partitions(rows)
        ).otherwise(1)
        salted_rows = rows.withColumn(
            "_salt", pmod(F.hash(self._salt, *extra_salt), num_salts)
        )
        replicated_table = table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return lookup(salted_rows, replicated_table, [*self._keys, "_salt"], how).drop(
            "_salt"
        )


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_sample_size(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(DRAWN_ROWS_SETTING, str(DEFAULT_DRAWN_ROWS)))
