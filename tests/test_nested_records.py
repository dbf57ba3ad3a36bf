"""Check records covering every Avro type, using synthetic messages and synthetic corruption."""

import json
import math
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import write_dataset_file, at, run_query, collect_row_counts
from tests.plain_avro import number
from viewtide import StreamRun, Table
from viewtide.functions import avro
from viewtide.functions.avro_schema import parse_schema
from viewtide.plans.messages import (
    decode_pageview_messages,
    land_topics_stream,
    profile_messages_round_trip,
)
from viewtide.schemas import WIRE_MESSAGES, WRITER_SCHEMAS


def record(name, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


def text(value):
    return number(len(value.encode())) + value.encode()


MOOD_SCHEMA = {"type": "enum", "name": "Mood", "symbols": ["CALM", "KEEN"]}
FIELDS = {
    "flag": "boolean",
    "near": "float",
    "exact": "double",
    "raw": "bytes",
    "pair": {"type": "fixed", "name": "Pair", "size": 2},
    "mood": MOOD_SCHEMA,
    "moods": {"type": "array", "items": ["null", "Mood"]},
    "empty": {"type": "array", "items": "int"},
    "scores": {
        "type": "map",
        "values": record("Score", day={"type": "int", "logicalType": "date"}),
    },
    "pageid": "string",
}
ENCODED_BODY = (
    b"\x01"
    + struct.pack("<fd", 1.5, 0.1)
    + number(2)
    + b"\xab\x00"
    + b"\x01\xff"
    + number(1)
)
# The array spans two blocks; the first has a negative item count followed by its size in bytes.
ENCODED_BODY += (
    number(-2)
    + number(3)
    + number(1)
    + number(0)
    + number(0)
    + number(1)
    + number(1)
    + number(1)
    + number(0)
)
ENCODED_BODY += (
    number(0) + number(1) + text("a/~b") + number(-7) + number(0) + text("é")
)
EXPECTED_LEAVES = [
    ("/flag", "boolean", 1, None, None),
    ("/near", "float", None, 1.5, None),
    ("/exact", "double", None, 0.1, None),
    ("/raw", "bytes", None, None, "ab00"),
    ("/pair", "fixed", None, None, "01ff"),
    ("/mood", "enum", None, None, "KEEN"),
    ("/moods/0", "enum", None, None, "CALM"),
    ("/moods/1", "null", None, None, None),
    ("/moods/2", "enum", None, None, "KEEN"),
    ("/scores/a~1~0b/day", "int", -7, None, None),
    ("/pageid", "string", None, None, "é"),
]
RICH = b"\x00\x00\x00\x00\x0a"
CHAIN = b"\x00\x00\x00\x00\x0b"


def write_messages(data_dir, *messages):
    rows = [
        {"topic": topic, "log_offset": offset, "msg_value": value}
        for topic, offset, value in messages
    ]
    write_dataset_file(
        data_dir,
        WIRE_MESSAGES,
        [{"log_partition": 0, "ts": at(0), **row} for row in rows],
    )


@pytest.fixture
def folder(tmp_path):
    schemas = [
        ("0000000a", "pageviews-value", 1, json.dumps(record("site.Rich", **FIELDS))),
        (
            "0000000b",
            "chains-value",
            1,
            json.dumps(record("Link", next=["null", "Link"])),
        ),
        ("0000000c", "unused-value", 1, "not even JSON"),
    ]
    write_dataset_file(
        tmp_path,
        WRITER_SCHEMAS,
        [dict(zip(WRITER_SCHEMAS.schema.names, schema)) for schema in schemas],
    )
    return tmp_path


def test_ingests_each_value_once_and_quarantines_invalid_messages(spark, folder):
    truncated = [
        ("pageviews", 100 + size, RICH + ENCODED_BODY[:size])
        for size in range(len(ENCODED_BODY))
    ]
    first_batch = [("pageviews", 1, RICH + ENCODED_BODY)] * 2 + truncated
    new_messages = [
        ("chains", 1, CHAIN + b"\x02\x02\x00"),
        ("chains", 2, None),
        ("other", 1, RICH + ENCODED_BODY),
    ]
    for batch in (first_batch, first_batch + new_messages):
        write_messages(folder, *batch, ("chains", 3, CHAIN + b"\x02" * 5_000))
        run = StreamRun(spark, folder / "run")
        landed = land_topics_stream(spark, folder, run)
    null_leaves = [(path, "null", None, None, None) for path in ("/next/next/next", "")]
    assert collect_row_counts(landed, *landed.columns[-5:]) == Counter(
        EXPECTED_LEAVES + null_leaves
    )
    assert collect_row_counts(run.table("quarantine").read(), "reason") == {
        ("bad_body",): len(truncated) + 1,
        ("wrong_subject",): 1,
    }
    assert collect_row_counts(
        spark.read.parquet(f"{run.folder}/landed"), "of_topic"
    ) == {("pageviews",): 1, ("chains",): 2}


def test_flat_decoding_skips_nested_fields_and_tolerates_corruption(spark, folder):
    rng = random.Random(8)
    corrupted = [
        ENCODED_BODY[:pos]
        + rng.randbytes(rng.randrange(1, 9))
        + ENCODED_BODY[pos + 1 :]
        for pos in [*range(len(ENCODED_BODY))] * 20
    ]
    write_messages(
        folder,
        *[
            ("pageviews", offset, RICH + body)
            for offset, body in enumerate([ENCODED_BODY, *corrupted])
        ],
    )
    assert collect_row_counts(
        decode_pageview_messages(spark, folder).filter("log_offset = 0"), "pageid"
    ) == {("é",): 1}


def test_decode_preserves_nested_structure(spark):
    df = spark.createDataFrame(
        [(ENCODED_BODY,), (ENCODED_BODY[:-1],), (None,)], "body binary"
    )
    schema = parse_schema(json.dumps(record("R", **FIELDS)))
    valid_row, *invalid_rows = df.select(avro.decode(col("body"), schema)).collect()
    scores = {"a/~b": (-7,)}
    assert valid_row[0] == (
        True,
        1.5,
        0.1,
        b"\xab\x00",
        b"\x01\xff",
        "KEEN",
        ["CALM", None, "KEEN"],
        [],
        scores,
        "é",
    )
    assert invalid_rows == [(None,), (None,)]


def test_encodes_nested_values_and_returns_null_for_invalid_item(spark):
    schema = parse_schema(
        json.dumps(
            record("R", flag="boolean", moods={"type": "array", "items": MOOD_SCHEMA})
        )
    )
    values = [(True, ["KEEN", "CALM"]), (False, []), (True, ["ODD"])]
    df = spark.createDataFrame(values, "flag boolean, moods array<string>")
    encoded = [
        row[0] for row in df.select(avro.encode(schema, F.struct("*"))).collect()
    ]
    assert encoded == [b"\x01\x04\x02\x00\x00", b"\x00\x00", None]


@pytest.mark.parametrize("kind, layout", [("float", "<f"), ("double", "<d")])
def test_floating_point_encoding_is_bit_exact(spark, kind, layout):
    values = [0.0, -0.0, 0.1, -1.5, 1e-45, 5e-324, 3e38, math.inf, -math.inf, math.nan]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value double")
    encoded = [
        row[0]
        for row in df.select(
            avro.encode(parse_schema(f'"{kind}"'), col("value"))
        ).collect()
    ]
    assert encoded == [*(struct.pack(layout, value) for value in values), None]


def test_union_encoding_selects_first_lossless_branch(spark):
    df = spark.createDataFrame([(3.0,), (1.5,), (0.1,), (None,)], "value double")
    schema = parse_schema('["long", "float", "double", "null"]')
    assert [
        row[0] for row in df.select(avro.encode(schema, col("value"))).collect()
    ] == [
        number(0) + number(3),
        number(1) + struct.pack("<f", 1.5),
        number(2) + struct.pack("<d", 0.1),
        number(3),
    ]


def test_record_with_all_avro_types_round_trips(spark):
    schema = parse_schema(
        json.dumps(record("R", **FIELDS, rates={"type": "map", "values": "double"}))
    )
    body = ENCODED_BODY + number(1) + text("eur") + struct.pack("<d", 1.1) + number(0)
    df = spark.createDataFrame([(body,)], "body binary").select(
        avro.decode(col("body"), schema).alias("value")
    )
    value = col("value")
    oversized = avro.encode(schema, value.withField("pair", lit(b"abc")))
    before, after, oversized_result = df.select(
        value, avro.decode(avro.encode(schema, value), schema), oversized
    ).first()
    assert before.rates == {"eur": 1.1} and after == before and oversized_result is None


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_full_profiles_round_trip(spark, request, data, tmp_path):
    def encode_nullable(value, encode):
        return number(0) if value is None else number(1) + encode(value)

    def encode_array(items):
        return (
            (number(len(items)) if items else b"")
            + b"".join(encode_nullable(item, text) for item in items)
            + number(0)
        )

    data_dir = request.getfixturevalue(data)
    expected = Counter()
    changes = run_query(
        data_dir,
        "SELECT DISTINCT userid, log_offset, epoch_us(ts), profile FROM user_changes",
    )
    for userid, offset, micros, profile in changes:
        decoded = [None] * 6
        if profile is not None:
            *scalars, interests = fields = list(
                map(profile.get, ["registertime", "regionid", "gender", "interests"])
            )
            body = number(micros) + b"".join(
                map(encode_nullable, fields, [number, text, text, encode_array])
            )
            value = b"\x00\x00\x00\x02\x00" + body
            joined_interests = (
                None
                if interests is None
                else "|".join("null" if item is None else item for item in interests)
            )
            decoded = [value, micros, *scalars, joined_interests]
        expected[userid, offset, userid.encode(), *decoded] += 1
    assert (
        collect_row_counts(profile_messages_round_trip(spark, data_dir, tmp_path))
        == expected
    )
    assert collect_row_counts(
        Table(spark, tmp_path / "writer_schemas").read(), "schema_ref"
    ) == {("00000200",): 1}
