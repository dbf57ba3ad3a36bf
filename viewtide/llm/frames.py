"""DataFrame helpers shared by the corpus operators: size-aware joins, bounded sampling and struct expansion."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from viewtide.operators.lookup import salted_lookup

# Row limit for broadcasting a narrow table (a few numeric columns). Larger tables are shuffled.
BROADCAST_ROWS_SETTING = "spark.viewtide.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the broadcast row limit.

    ``row_count`` may be an upper bound. If it is omitted, the rows are counted.
    """
    return broadcast(df) if _is_broadcastable(df, row_count) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: str,
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Left-join a narrow lookup table with unique, non-null keys.

    The lookup table is broadcast if its size, or the upper bound ``lookup_row_count``, is within the row
    limit. Otherwise both sides are shuffled, and hot keys are salted using ``salt_col``.
    """
    if _is_broadcastable(lookup_df, lookup_row_count):
        return df.join(broadcast(lookup_df), join_key, "left")
    return salted_lookup(df, lookup_df, join_key, salt_col)


def bounded_sample(df: DataFrame, sample_size: int, key_col: str) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hash of ``key_col``, independent of partitioning."""
    key_hash = pmod(xxhash64(key_col), lit(1 << 62))
    # Pre-filter so that each partition doesn't send its own top ``sample_size`` rows.
    fraction = min(1.0, (2 * sample_size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * (1 << 62)))
        .orderBy(key_hash)
        .limit(sample_size)
    )


def unique_column_name() -> str:
    """Generate a column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _is_broadcastable(df: DataFrame, row_count: int | None) -> bool:
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (df.count() if row_count is None else row_count) <= limit
