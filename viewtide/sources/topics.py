"""Kafka source and sink for framed messages. Requires Spark's Kafka connector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def stream_topics(
    spark: SparkSession, brokers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream ``topics`` from the earliest offsets, using the ``wire_messages`` schema."""
    base_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**(base_options | options)).load()
    )


def send_to_topic(
    messages: DataFrame, brokers: str, topic: str, **options: str
) -> None:
    """Publish ``msg_key`` and ``msg_value`` to ``topic`` with at-least-once delivery."""
    base_options = {"kafka.bootstrap.servers": brokers, "topic": topic}
    to_kafka_records(messages).write.format("kafka").options(
        **(base_options | options)
    ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the column names used by the jobs."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the ``key`` and ``value`` columns expected by the Kafka sink."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"), col("msg_value").alias("value")
    )
