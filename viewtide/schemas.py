"""Input dataset definitions and the schemas enforced on output records.

Timestamps are stored without a time zone and represent UTC. They are declared as ``TimestampType``
so that Spark reads the stored microseconds unchanged in any session time zone.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT, TIME = StringType(), TimestampType()

# Identifies a record in its log. Delivery is at-least-once, so rows with the same position are duplicates.
LOG_POSITION = ("log_partition", "log_offset")
# Sort key for arrival order across log partitions.
ARRIVAL_ORDER = ("arrived_at", *LOG_POSITION)


class Dataset(NamedTuple):
    """An input dataset stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

    name: str
    schema: StructType


def _build_struct(*, nullable: bool = True, **fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type, nullable) for name, data_type in fields.items()]
    )


PAGEVIEWS = Dataset(
    "pageviews",
    _build_struct(
        log_partition=LONG,
        log_offset=LONG,
        ts=TIME,
        userid=TEXT,
        pageid=TEXT,
        viewtime=LONG,
        arrived_at=TIME,
        msg_key=TEXT,
    ),
)
USER_CHANGES = Dataset(
    "user_changes",
    _build_struct(
        userid=TEXT,
        log_offset=LONG,
        ts=TIME,
        profile=_build_struct(
            registertime=LONG, regionid=TEXT, gender=TEXT, interests=ArrayType(TEXT)
        ),
    ),
)
USER_SNAPSHOT = Dataset(
    "user_snapshot", _build_struct(userid=TEXT, gender=TEXT, updated_at=TIME)
)
WIRE_MESSAGES = Dataset(
    "wire_messages",
    _build_struct(
        topic=TEXT,
        log_partition=LONG,
        log_offset=LONG,
        ts=TIME,
        msg_key=BYTES,
        msg_value=BYTES,
    ),
)
WRITER_SCHEMAS = Dataset(
    "writer_schemas",
    _build_struct(schema_ref=TEXT, subject=TEXT, schema_version=INT, schema_json=TEXT),
)
TEXT_LINES = Dataset(
    "text_lines",
    _build_struct(log_partition=LONG, log_offset=LONG, ts=TIME, line_text=TEXT),
)
DOCUMENTS = Dataset("documents", _build_struct(text=TEXT))
EVENTS = Dataset(
    "events", _build_struct(ts=TIME, user_id=LONG, value=DOUBLE, props=TEXT)
)
CUSTOMERS = Dataset("customer", _build_struct(c_custkey=LONG, c_mktsegment=TEXT))
DATASETS = (
    PAGEVIEWS,
    USER_CHANGES,
    USER_SNAPSHOT,
    WIRE_MESSAGES,
    WRITER_SCHEMAS,
    TEXT_LINES,
    DOCUMENTS,
    EVENTS,
    CUSTOMERS,
)

# Fields extracted from decoded messages, regardless of the writer schema version.
VIEW_FIELDS = _build_struct(userid=TEXT, pageid=TEXT, viewtime=LONG)
PROFILE_FIELDS = _build_struct(gender=TEXT, regionid=TEXT, registertime=LONG)
MESSAGE_FIELDS = StructType(VIEW_FIELDS.fields + PROFILE_FIELDS.fields)

COMPLETE_VIEW = _build_struct(nullable=False, userid=TEXT, pageid=TEXT, viewtime=LONG)
ENRICHED_VIEW = _build_struct(
    nullable=False, userid=TEXT, pageid=TEXT, viewtime=LONG, gender=TEXT
)
WINDOWED_PAGE_TOTALS = _build_struct(
    window_start=TIME,
    window_end=TIME,
    gender=TEXT,
    pageid=TEXT,
    views=LONG,
    totalviewtime=LONG,
    usercount=INT,
)
