"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers with full 64-bit precision, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``ts``."""
    return floor_div(unix_micros(ts), seconds * MICROS_PER_SECOND)


def period_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * (seconds * MICROS_PER_SECOND))


def truncate_timestamp(ts: Column | str, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its minute, hour or other fixed-length period."""
    return period_start(period_index(ts, seconds), seconds)


def add_seconds(ts: Column | str, seconds: int | Column) -> Column:
    """Add elapsed seconds to ``ts``, regardless of daylight saving changes in the session time zone."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def instant(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros).cast("long"))


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert ``ts`` to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(ts)


def with_utc_ntz_timestamps(df: DataFrame) -> DataFrame:
    """Convert all timestamp columns to ``TIMESTAMP_NTZ`` in UTC, the format used for published results."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: to_utc_ntz(name) for name in timestamp_cols})
