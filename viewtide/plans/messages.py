"""Jobs for wire-format messages: encoding, decoding, dead-letter routing and end-to-end page ranking."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    inline_outer,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from viewtide.functions.keys import window_key
from viewtide.functions.time import MINUTE, with_utc_ntz_timestamps
from viewtide.operators.changelog import to_table
from viewtide.operators.profiles import enrich_views
from viewtide.operators.ranking import DEPTH, rank_pages
from viewtide.operators.records import split_valid_invalid
from viewtide.operators.windows import HOPPING_WINDOWS, Windows
from viewtide.plans._inputs import VIEW_COLUMNS
from viewtide.plans._job import job
from viewtide.schemas import (
    COMPLETE_VIEW,
    ENRICHED_VIEW,
    LOG_POSITION,
    MESSAGE_FIELDS,
    PAGEVIEWS,
    PROFILE_FIELDS,
    USER_CHANGES,
    VIEW_FIELDS,
    WIRE_MESSAGES,
    WRITER_SCHEMAS,
)
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.topics import send_to_topic, stream_topics
from viewtide.sources.wire import (
    RANKINGS_TOPIC,
    USERS_TOPIC,
    VIEWS_TOPIC,
    MessageCodec,
    dead_letters,
    extract_user_changes,
    extract_views,
)
from viewtide.sources.workspace import materialize
from viewtide.streaming.closing import ThrottledRankings
from viewtide.streaming.joins import foreach_decoded_batch
from viewtide.streaming.landing import (
    MESSAGE_POSITION,
    write_dead_letters,
    land_messages,
)
from viewtide.streaming.runs import StreamRun

# Topic, schema ID and Avro schemas for full-profile messages.
PROFILES_TOPIC = "profiles"
PROFILES_SCHEMA_REF = "00000200"
PROFILE_RECORD = {
    "type": "record",
    "name": "Profile",
    "fields": [
        {"name": "registertime", "type": ["null", "long"]},
        {"name": "regionid", "type": ["null", "string"]},
        {"name": "gender", "type": ["null", "string"]},
        {
            "name": "interests",
            "type": ["null", {"type": "array", "items": ["null", "string"]}],
        },
    ],
}
PROFILE_CHANGE_RECORD = {
    "type": "record",
    "name": "ProfileChange",
    "namespace": "viewtide",
    "fields": [
        {"name": "changed_at", "type": "long"},
        {"name": "profile", "type": PROFILE_RECORD},
    ],
}


@job
def decode_pageview_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode page-view messages of mixed schema versions into one typed table, skipping malformed messages."""
    messages = read_dataset(spark, data_dir, WIRE_MESSAGES).filter(
        col("topic") == VIEWS_TOPIC
    )
    views = extract_views(_load_codec(spark, data_dir).decode(messages, VIEW_FIELDS))
    return OutputDirectory(spark, output_dir).publish("views", views)


@job
def decode_user_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the current user table from profile messages. Malformed messages cause no updates or deletes."""
    messages = read_dataset(spark, data_dir, WIRE_MESSAGES).filter(
        col("topic") == USERS_TOPIC
    )
    changes = extract_user_changes(
        _load_codec(spark, data_dir).decode(messages, PROFILE_FIELDS)
    )
    users = to_table(changes, ["userid"], LOG_POSITION).drop("log_partition")
    return OutputDirectory(spark, output_dir).publish("users", users)


@job
def wire_dead_letters(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Write each undecodable message in the stream to a dead-letter table once, with the failure reason."""
    run = run or StreamRun(spark)
    return write_dead_letters(
        run.stream(data_dir, WIRE_MESSAGES), run, partial(_load_codec, spark, data_dir)
    )


@job
def land_topics_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Ingest all fields of every topic's messages, regardless of their schema or when it is registered.

    Redelivered messages are deduplicated and undecodable messages are quarantined. Returns the landed
    records flattened to one row per leaf value, with its field path and type.
    """
    run = run or StreamRun(spark)
    landed = land_messages(
        run.stream(data_dir, WIRE_MESSAGES), run, partial(_load_codec, spark, data_dir)
    )
    return landed.select(*MESSAGE_POSITION, "ts", "msg_key", inline("leaves"))


@job
def profile_messages_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the profile changelog as framed messages with full nested profiles, and read them back.

    The writer schema is stored alongside the messages and used to decode them. Deletes are written as
    tombstones (null values). Interests are returned as a pipe-delimited string.
    """
    outputs = OutputDirectory(spark, output_dir)
    schema_entry = map(
        lit,
        [
            PROFILES_SCHEMA_REF,
            f"{PROFILES_TOPIC}-value",
            1,
            json.dumps(PROFILE_CHANGE_RECORD),
        ],
    )
    schemas = (
        spark.range(1, numPartitions=1)
        .select(*schema_entry)
        .toDF(*WRITER_SCHEMAS.schema.names)
    )
    codec = MessageCodec(outputs.publish("writer_schemas", schemas))
    changes = (
        read_dataset(spark, data_dir, USER_CHANGES)
        .distinct()
        .withColumn("changed_at", unix_micros("ts"))
    )
    value = when(
        isnotnull("profile"), codec.encode(PROFILES_TOPIC, 1, changes.columns)
    ).alias("msg_value")
    key = col("userid").cast("binary").alias("msg_key")
    messages = outputs.publish(
        "messages", changes.select("userid", "log_offset", key, value)
    )
    decoded = messages.select("*", inline_outer(array(codec.record(PROFILES_TOPIC, 1))))
    profiles = decoded.select(*messages.columns, "changed_at", "profile.*")
    return profiles.withColumn("interests", array_join("interests", "|", "null"))


@job
def encode_pageview_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_version: int = 1,
) -> DataFrame:
    """Encode the stored views as framed messages keyed by user, to replay them into a log.

    Redelivered records are deduplicated; views with a null field are quarantined.
    """
    value = _load_codec(spark, data_dir).encode(
        VIEWS_TOPIC, schema_version, VIEW_FIELDS.names
    )
    views = read_dataset(spark, data_dir, PAGEVIEWS).select(
        *LOG_POSITION, *VIEW_COLUMNS
    )
    valid, invalid = split_valid_invalid(views.distinct(), COMPLETE_VIEW)
    outputs = OutputDirectory(spark, output_dir)
    outputs.publish("quarantine", invalid)
    key = col("userid").cast("binary").alias("msg_key")
    return outputs.publish(
        "messages", valid.select(*LOG_POSITION, "ts", key, value.alias("msg_value"))
    )


@job
def top_pages_wire_to_wire(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Compute top pages from stored view and user messages, and encode the rankings as messages.

    The output schema is non-nullable, so views with a missing field or gender are quarantined.
    Undecodable messages go to a dead-letter table.
    """
    codec = _load_codec(spark, data_dir)
    outputs = OutputDirectory(spark, output_dir)
    decoded = materialize(
        codec.decode(read_dataset(spark, data_dir, WIRE_MESSAGES), MESSAGE_FIELDS)
    )
    outputs.publish("dead_letters", dead_letters(decoded))
    users = to_table(extract_user_changes(decoded), ["userid"], LOG_POSITION).select(
        "userid", "gender"
    )
    valid, invalid = split_valid_invalid(
        enrich_views(extract_views(decoded), users), ENRICHED_VIEW
    )
    outputs.publish("quarantine", invalid)
    rankings = windows.with_end(rank_pages(windows.span(valid), windows, depth))
    return outputs.publish(
        "top_pages", rankings.withColumns(_encode_ranking_message(codec))
    )


@job
def top_pages_live_topics(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
    limit: int = MINUTE,
    capacity: int = 1_000_000,
    brokers: str | None = None,
) -> DataFrame:
    """Run the end-to-end streaming pipeline from encoded view and user messages to rate-limited encoded rankings.

    Each view is joined to the latest profile read so far. A ranking is buffered for ``limit`` seconds
    from its first update, or emitted early while more than ``capacity`` updates are buffered. It is
    republished if more views arrive; its messages with the highest ``batch`` supersede earlier ones.

    If ``brokers`` is set, the topics are read from Kafka and the rankings are also written to Kafka.
    Otherwise the messages are read from ``data_dir``, which supplies the schemas in both cases.
    """
    run = run or StreamRun(spark)
    codec_factory = partial(_load_codec, spark, data_dir)
    sink = run.table("top_pages")
    throttler = ThrottledRankings(run, windows, limit, depth, capacity)
    message_columns = _encode_ranking_message(codec_factory())

    def write_batch(views: DataFrame, batch_id: int) -> None:
        messages = windows.with_end(throttler.advance(views, batch_id)).withColumns(
            message_columns
        )
        sink.append(
            with_utc_ntz_timestamps(messages).withColumn(
                "batch", lit(batch_id).cast("long")
            ),
            batch_id,
        )
        if brokers:
            send_to_topic(sink.read_version(batch_id), brokers, RANKINGS_TOPIC)

    if brokers:
        streams = [stream_topics(spark, brokers, [VIEWS_TOPIC, USERS_TOPIC])]
    else:
        streams = run.feed(data_dir, WIRE_MESSAGES, "ts")
    for messages in streams:
        foreach_decoded_batch(messages, run, codec_factory, write_batch)
    return sink.read()


def _load_codec(spark: SparkSession, data_dir: str) -> MessageCodec:
    return MessageCodec(read_dataset(spark, data_dir, WRITER_SCHEMAS))


def _encode_ranking_message(codec: MessageCodec) -> dict[str, Column]:
    value = codec.encode(
        RANKINGS_TOPIC, 1, ["gender", "pageid", "totalviewtime", "usercount"]
    )
    return {"msg_key": window_key("gender"), "msg_value": value}
