"""Helpers for reading corpus tables, locating the tokenizer file and assigning evaluation folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its stored columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(path: str | None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer in ``TOKENIZER_DIR``."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a deterministic predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
