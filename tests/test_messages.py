"""Check Avro decoding and encoding against a byte-by-byte reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests import plain_avro
from tests.helpers import (
    write_dataset_file,
    assert_matches_sql,
    at,
    connect,
    collect_row_counts,
)
from viewtide import StreamRun, Table, Windows
from viewtide.plans import messages as jobs
from viewtide.plans._sql import with_window_key
from viewtide.plans.rankings_sql import TOP_PAGES
from viewtide.schemas import (
    LOG_POSITION,
    PAGEVIEWS,
    USER_CHANGES,
    VIEW_FIELDS,
    WIRE_MESSAGES,
    WRITER_SCHEMAS,
)
from viewtide.sources.topics import from_kafka_records, to_kafka_records
from viewtide.sources.wire import MessageCodec

# Values on both sides of every boundary where the varint encoding changes length.
VARINT_BOUNDARY_VALUES = [
    sign * 2**bits + delta
    for bits in range(6, 63, 7)
    for sign in (1, -1)
    for delta in (-1, 0)
]
VARINT_BOUNDARY_VALUES += [0, -1, 2**63 - 1, -(2**63)]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def codec(spark):
    return MessageCodec(
        spark.createDataFrame(plain_avro.SCHEMAS, WRITER_SCHEMAS.schema)
    )


def records(data_dir, sql):
    return connect(data_dir).sql(sql).to_arrow_table().to_pylist()


def pick(row, columns):
    return tuple(row.get(column) for column in columns)


def decoded(data_dir):
    """Yield every message in partition and offset order, with its decoded fields and failure ``reason``, if any."""
    schemas = records(data_dir, "FROM writer_schemas")
    for message in records(
        data_dir, "FROM wire_messages ORDER BY log_partition, log_offset"
    ):
        reason, fields = plain_avro.decode(message, schemas)
        yield {**message, **(fields or {}), "reason": reason}


def get_valid_messages(data_dir, topic):
    return [
        message
        for message in decoded(data_dir)
        if message["topic"] == topic and not message["reason"]
    ]


def current_users(data_dir):
    latest = {
        message["msg_key"].decode(): message
        for message in get_valid_messages(data_dir, "users")
    }
    return [
        {**message, "userid": userid}
        for userid, message in latest.items()
        if message["msg_value"] is not None
    ]


def test_decodes_pageview_messages(spark, data_dir):
    actual = jobs.decode_pageview_messages(spark, data_dir)
    assert collect_row_counts(actual) == Counter(
        pick(view, actual.columns) for view in get_valid_messages(data_dir, "pageviews")
    )


def test_decodes_user_messages(spark, data_dir):
    actual = jobs.decode_user_messages(spark, data_dir)
    assert collect_row_counts(actual) == Counter(
        pick(user, actual.columns) for user in current_users(data_dir)
    )


def test_undecodable_messages_are_dead_lettered_once(spark, data_dir):
    actual = jobs.wire_dead_letters(spark, data_dir)
    undecodable = {
        pick(message, actual.columns)
        for message in decoded(data_dir)
        if message["reason"]
    }
    assert collect_row_counts(actual) == Counter(undecodable)


def test_encodes_pageview_messages(spark, data_dir, tmp_path):
    [schema] = records(
        data_dir,
        "FROM writer_schemas WHERE subject = 'pageviews-value' AND schema_version = 1",
    )
    views = records(data_dir, "SELECT DISTINCT * FROM pageviews")
    expected = Counter(
        (
            *pick(view, [*LOG_POSITION, "ts"]),
            view["userid"].encode(),
            plain_avro.encode(schema, **view),
        )
        for view in views
        if None not in pick(view, VIEW_FIELDS.names)
    )
    assert (
        collect_row_counts(jobs.encode_pageview_messages(spark, data_dir, tmp_path))
        == expected
    )
    assert Table(spark, tmp_path / "quarantine").read().count() == len(views) - len(
        expected
    )


def test_top_pages_decodes_input_and_encodes_rankings(spark, data_dir, tmp_path):
    users = {
        user["userid"]: user
        for user in current_users(data_dir)
        if user["gender"] is not None
    }
    views = [
        v
        for v in get_valid_messages(data_dir, "pageviews")
        if v["userid"] in users and None not in pick(v, VIEW_FIELDS.names)
    ]
    write_dataset_file(
        tmp_path, PAGEVIEWS, [{**view, "msg_key": None} for view in views]
    )
    write_dataset_file(
        tmp_path,
        USER_CHANGES,
        [{**user, "profile": {"gender": user["gender"]}} for user in users.values()],
    )
    actual = jobs.top_pages_wire_to_wire(spark, data_dir, tmp_path / "output")
    assert assert_matches_sql(
        actual.drop("msg_value"), tmp_path, with_window_key(TOP_PAGES)
    )
    [schema] = records(
        data_dir, "FROM writer_schemas WHERE subject = 'top_pages-value'"
    )
    assert all(
        row.msg_value == plain_avro.encode(schema, **row.asDict())
        for row in actual.collect()
    )
    quarantined_count = Table(spark, tmp_path / "output" / "quarantine").read().count()
    assert quarantined_count == len(get_valid_messages(data_dir, "pageviews")) - len(
        views
    )


def test_decoding_fuzzed_messages_matches_reference_decoder(spark, codec, as_if_large):
    rng = random.Random(3)
    messages = []
    for number in VARINT_BOUNDARY_VALUES * 40:
        view = {
            "userid": rng.choice([None, "", "é€"]),
            "pageid": "p" * rng.choice([0, 1, 200]),
        }
        value = bytearray(
            plain_avro.encode(
                plain_avro.VIEW_V2, build=number % 2**31, viewtime=number, **view
            )
        )
        # Inject synthetic corruption into the message body.
        for _ in range(rng.randrange(3)):
            index = rng.randrange(5, len(value))
            value[index : index + 1] = rng.choice(
                [rng.randbytes(1), b"\xff" * rng.randrange(1, 11), b"\xed\xa0\x80"]
            )
        messages.append(
            {"topic": "pageviews", "msg_key": None, "msg_value": bytes(value)}
        )
    df = spark.createDataFrame(
        messages, "topic string, msg_key binary, msg_value binary"
    )
    rows = codec.decode(df, VIEW_FIELDS).collect()
    assert len(rows) == len(messages) and {row.reason for row in rows} == {
        None,
        "bad_body",
    }
    for row in map(lambda row: row.asDict(), rows):
        reason, fields = plain_avro.decode(row, plain_avro.SCHEMAS)
        assert row["reason"] == reason
        assert reason or pick(row, VIEW_FIELDS.names) == pick(fields, VIEW_FIELDS.names)


def test_unions_and_boundary_values_round_trip(spark, codec):
    rows = [
        (-1, None, None, None),
        *[(2**31 - 1, "", "ü" * 99, number) for number in VARINT_BOUNDARY_VALUES],
    ]
    views = spark.createDataFrame(
        rows, "build int, userid string, pageid string, viewtime long"
    )
    value = codec.encode("pageviews", 2, views.columns).alias("msg_value")
    messages = views.select(
        lit("pageviews").alias("topic"), lit(b"").alias("msg_key"), value
    )
    assert collect_row_counts(
        codec.decode(messages, views.schema), *views.columns
    ) == Counter(rows)


def test_encode_returns_null_for_invalid_row_and_raises_for_missing_schema(
    spark, codec
):
    view = spark.sql("SELECT 'u' AS userid, 'p' AS pageid, bigint(NULL) AS viewtime")
    assert collect_row_counts(view, codec.encode("pageviews", 1, view.columns)) == {
        (None,): 1
    }
    with pytest.raises(LookupError):
        codec.encode("pageviews", 9, view.columns)


def test_kafka_records_round_trip(spark):
    kafka_df = spark.sql(
        "VALUES (X'01', X'02', 't', 3, 4L, now()) t(key, value, topic, partition, offset, timestamp)"
    )
    assert (
        from_kafka_records(kafka_df).schema.simpleString()
        == WIRE_MESSAGES.schema.simpleString()
    )
    assert collect_row_counts(
        to_kafka_records(from_kafka_records(kafka_df)), "key", "value"
    ) == {(b"\x01", b"\x02"): 1}


def test_streaming_job_uses_consumed_profiles_and_emits_early_when_buffer_is_full(
    spark, tmp_path
):
    def make_profile(second, gender):
        value = plain_avro.encode(plain_avro.USER_V1, gender=gender, registertime=0)
        return {
            "topic": "users",
            "ts": at(second),
            "log_offset": second,
            "msg_key": b"u",
            "msg_value": value,
        }

    def make_view(second, userid, viewtime):
        value = plain_avro.encode(
            plain_avro.VIEW_V1, userid=userid, pageid="p", viewtime=viewtime
        )
        return {
            "topic": "pageviews",
            "ts": at(second),
            "log_offset": second,
            "msg_value": value,
        }

    write_dataset_file(tmp_path, WRITER_SCHEMAS, plain_avro.SCHEMAS)
    for batch in (
        [
            make_profile(0, "F"),
            make_view(1, "u", 1),
            make_view(2, "stranger", 1),
            {"topic": "pageviews", "ts": at(3)},
        ],
        [make_profile(4, "M"), make_view(5, "u", 10)],
        [make_view(6, "u", 100), make_view(65, "u", 1_000)],
    ):
        write_dataset_file(
            tmp_path,
            WIRE_MESSAGES,
            [{"log_partition": 0, **message} for message in batch],
        )
        run = StreamRun(spark, tmp_path / "run")
        published = jobs.top_pages_live_topics(
            spark, tmp_path, run, Windows(60, 60), capacity=1
        )
    assert collect_row_counts(
        published, "batch", "gender", "totalviewtime", "release_at"
    ) == {
        (1, "F", 1, at(61)): 1,
        (2, "M", 110, at(65)): 1,
    }
    assert collect_row_counts(
        run.table("quarantine").read(), "userid", "missing_fields"
    ) == {("stranger", "gender"): 1}
    assert collect_row_counts(run.table("dead_letters").read(), "reason") == {
        ("no_value",): 1
    }
