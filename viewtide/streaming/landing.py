"""Ingest streamed messages into landing tables, deduplicating redeliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from viewtide.functions.time import with_utc_ntz_timestamps
from viewtide.schemas import LOG_POSITION
from viewtide.sources.tables import OutputDirectory, PartitionSpec, Table
from viewtide.sources.wire import MessageCodec, dead_letters
from viewtide.streaming.runs import StreamRun

MESSAGE_POSITION = ["topic", *LOG_POSITION]


def land_messages(
    messages: DataFrame, run: StreamRun, get_codec: Callable[[], MessageCodec]
) -> DataFrame:
    """Append each message with its flattened ``leaves`` to the ``landed`` table, partitioned by topic.

    Schemas are reloaded for every micro-batch. Undecodable messages go to ``quarantine``.
    """
    sink = run.table("landed", PartitionSpec("of_topic", col("topic")))
    quarantine = run.table("quarantine")
    decoded_table = OutputDirectory(run.spark).table("decoded")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_table.replace(
            get_codec().decode_leaves(_filter_new_messages(sink, batch, batch_id))
        )
        quarantine.append(
            _filter_new_messages(quarantine, dead_letters(decoded), batch_id), batch_id
        )
        sink.append(
            with_utc_ntz_timestamps(
                decoded.filter(isnull("reason")).drop("reason", "msg_value")
            ),
            batch_id,
        )

    run.each_batch(messages, process_batch)
    return sink.read()


def write_dead_letters(
    messages: DataFrame, run: StreamRun, get_codec: Callable[[], MessageCodec]
) -> DataFrame:
    """Append undecodable messages to the ``dead_letters`` table, which also serves as the job's only state."""
    sink = run.table("dead_letters")
    invalid_table = OutputDirectory(run.spark).table("unreadable")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        invalid_messages = invalid_table.replace(
            dead_letters(get_codec().decode(batch))
        )
        sink.append(_filter_new_messages(sink, invalid_messages, batch_id), batch_id)

    run.each_batch(messages, process_batch)
    return sink.read()


def _filter_new_messages(table: Table, messages: DataFrame, batch_id: int) -> DataFrame:
    """Return distinct messages whose log position is not in ``table``, skipping files with only lower offsets."""
    if not table.exists(before=batch_id):
        return messages.distinct()
    min_offset = messages.agg(F.min("log_offset")).first()[0]
    existing = (
        table.read(before=batch_id)
        .filter(col("log_offset") >= lit(min_offset))
        .select(*MESSAGE_POSITION)
    )
    return messages.distinct().join(existing, MESSAGE_POSITION, "left_anti")
