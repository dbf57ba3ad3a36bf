"""Batch and streaming readers for the input datasets, using their declared schemas."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtide.schemas import Dataset
from viewtide.sources import files

# By default a file stream silently skips files that are a week older than the newest one.
MAX_FILE_AGE = "36500d"


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read an entire dataset as a batch DataFrame."""
    path = _get_validated_path(spark, data_dir, dataset)
    return spark.read.schema(dataset.schema).parquet(path).select(*dataset.schema.names)


def stream_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset, max_files: int | None = None
) -> DataFrame:
    """Read a dataset as a stream of its existing files, followed by new files as they arrive.

    ``max_files`` limits the number of files per micro-batch. Files are processed oldest first.
    """
    path = dataset_path(data_dir, dataset)
    is_file = files.is_file(spark, path)
    if is_file or files.has_data_files(spark, path):
        _get_validated_path(spark, data_dir, dataset)
    reader = spark.readStream.schema(dataset.schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file else path).select(
        *dataset.schema.names
    )


def read_available_data(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read the current contents of a growing dataset, which may not have any files yet."""
    return spark.read.schema(dataset.schema).parquet(dataset_path(data_dir, dataset))


def list_dataset_files(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> list[str]:
    """Return the URIs of the files currently in a dataset."""
    return read_available_data(spark, data_dir, dataset).inputFiles()


def read_files(
    spark: SparkSession, dataset: Dataset, file_uris: Iterable[str]
) -> DataFrame:
    """Read a subset of the files returned by ``list_dataset_files``."""
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in file_uris
    ]
    return spark.read.schema(dataset.schema).parquet(*escaped_paths)


def dataset_path(data_dir: str, dataset: Dataset) -> str:
    return f"{str(data_dir).rstrip('/')}/{dataset.name}.parquet"


def _get_validated_path(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Return the dataset path, failing fast on missing columns, which would otherwise be read as nulls."""
    path = dataset_path(data_dir, dataset)
    missing = _find_missing_columns(dataset.schema, spark.read.parquet(path).schema)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return path


def _find_missing_columns(
    expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    missing = []
    for field in expected_schema:
        if field.name not in actual_schema.names:
            missing.append(field.name)
        elif isinstance(field.dataType, StructType) and isinstance(
            actual_schema[field.name].dataType, StructType
        ):
            missing_nested = _find_missing_columns(
                field.dataType, actual_schema[field.name].dataType
            )
            missing += [f"{field.name}.{name}" for name in missing_nested]
    return missing
