"""Key expressions for published messages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, unix_millis


def window_key(
    *key_cols: str, start: str = "window_start", end: str = "window_end"
) -> Column:
    """Build the message key ``[key@start/end]`` for a windowed row, with bounds in epoch milliseconds.

    Key columns are concatenated without a separator and nulls are written as ``null``. Keys of
    different rows can therefore collide, so they are used only for message routing, never for grouping.
    """
    key_parts = [coalesce(col(name).cast("string"), lit("null")) for name in key_cols]
    start_ms, end_ms = (unix_millis(bound).cast("string") for bound in (start, end))
    return concat(lit("["), *key_parts, lit("@"), start_ms, lit("/"), end_ms, lit("]"))
