"""Row-level transformations. All work on batch and streaming DataFrames, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType


def rekey(df: DataFrame, field: str) -> DataFrame:
    """Set the message key to ``field``, cast to a string."""
    return df.withColumn("msg_key", col(field).cast("string"))


def rekey_by_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Set the message key to a composite of ``fields``, encoded as a JSON array.

    Unlike concatenation, this avoids collisions between keys such as ``("a", "bc")`` and ``("ab", "c")``.
    """
    return df.withColumn(
        "msg_key", to_json(array(*[col(field).cast("string") for field in fields]))
    )


def to_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert keyed rows to messages with ``msg_key``, event time and a ``value`` struct of ``fields``."""
    return df.select("msg_key", "ts", struct(*fields).alias("value"))


def missing_fields(schema: StructType) -> Column:
    """Return a column with the comma-separated names of the required ``schema`` fields that are null."""
    required = [field.name for field in schema if not field.nullable]
    return concat_ws(",", *[when(isnull(name), name) for name in required])


def split_valid_invalid(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that have every required field of ``schema`` and invalid rows tagged with ``missing_fields``."""
    valid = df.dropna(subset=[field.name for field in schema if not field.nullable])
    checked = df.withColumn("missing_fields", missing_fields(schema))
    return valid, checked.filter(col("missing_fields") != "")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of ``schema`` in order and cast them to its types."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def flatten(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode an array column into one row per element with a 1-based ``position``, keeping the other columns."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, posexplode(array_col).alias("position", element_col)
    )
    return exploded.withColumn("position", col("position") + 1)
