"""Size estimates from Spark's plan statistics, used to choose between equivalent query plans."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import session_settings

# Approximate size of a log row in Parquet, and the threshold at which an estimate is treated as unknown.
STORED_ROW_BYTES, UNKNOWN_BYTES = 16, 2**56
# Target on-disk input size per task. An aggregation or sort needs about 40 times as much memory.
TASK_BYTES_SETTING = "spark.viewtide.taskBytes"
DEFAULT_TASK_BYTES = 8 * 2**20
# Above this task count, partitions grow instead, since the driver tracks every shuffle block.
MAX_TASKS = 2**15
PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def estimate_result_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, in bytes."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the number of bytes read to compute ``df``."""
    sources = _get_optimized_plan(df).collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def estimate_row_count(df: DataFrame) -> int:
    """Estimate a log's row count to within a small factor. Falls back to ``count()`` if Spark has no estimate."""
    input_bytes = estimate_input_bytes(df)
    return (
        input_bytes // STORED_ROW_BYTES if input_bytes < UNKNOWN_BYTES else df.count()
    )


def broadcast_bytes(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def compute_task_count(source: DataFrame) -> int:
    """Return the number of tasks needed to process stored data at the target task size and use every core."""
    spark = source.sparkSession
    input_bytes = estimate_input_bytes(source)
    num_tasks = (
        -(-input_bytes // _get_target_task_bytes(spark, input_bytes))
        if input_bytes < UNKNOWN_BYTES
        else int(spark.conf.get(PARTITION_COUNT_SETTINGS[0]))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def scale_partitions_for(source: DataFrame) -> AbstractContextManager:
    """Return a context in which scans and shuffles use more partitions, not larger ones, as the stored data grows.

    Session settings that already give smaller or more partitions are preserved.
    """
    spark = source.sparkSession
    input_bytes = estimate_input_bytes(source)
    task_bytes = _get_target_task_bytes(spark, input_bytes)
    num_tasks = compute_task_count(source)
    if input_bytes <= task_bytes:
        return nullcontext()
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_conf = {
        key: str(min(parse_bytes(spark.conf.get(key)), task_bytes))
        for key in PARTITION_SIZE_SETTINGS
    }
    count_conf = {
        key: str(max(int(count), num_tasks))
        for key in PARTITION_COUNT_SETTINGS
        if (count := spark.conf.get(key))
    }
    return session_settings(spark, size_conf | count_conf)


def _get_target_task_bytes(spark: SparkSession, input_bytes: int) -> int:
    return max(
        int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))),
        input_bytes // MAX_TASKS,
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
