"""Confluent wire format: a zero magic byte, a four-byte schema ID, then one binary Avro record."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from viewtide.functions import avro
from viewtide.functions.avro_schema import AvroType, parse_schema
from viewtide.operators.changelog import DELETE_FLAG_COLUMN
from viewtide.schemas import LOG_POSITION, PROFILE_FIELDS, VIEW_FIELDS

VIEWS_TOPIC = "pageviews"
USERS_TOPIC = "users"
RANKINGS_TOPIC = "top_pages"
MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5
SUBJECT_SUFFIX = "-value"
# Writer schemas are serialized with every task, so cap their number.
MAX_SCHEMAS = 10_000

logger = logging.getLogger(__name__)


class WriterSchema(NamedTuple):
    schema_id: bytes
    subject: str
    version: int
    record: AvroType


class MessageCodec:
    """Decodes and encodes messages using the schemas in a ``writer_schemas`` table.

    A schema that can't be parsed is treated as unknown, so it affects only the messages that use it.
    """

    def __init__(self, writer_schemas: DataFrame):
        rows = writer_schemas.take(MAX_SCHEMAS + 1)
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(
                f"more than {MAX_SCHEMAS} writer schemas; pass only the subjects in use"
            )
        self._schemas = []
        for row in rows:
            try:
                schema_id, record_type = bytes.fromhex(row.schema_ref), parse_schema(
                    row.schema_json
                )
            except ValueError as error:
                logger.warning(
                    "skipping schema %s of %s: %s", row.schema_ref, row.subject, error
                )
            else:
                self._schemas.append(
                    WriterSchema(
                        schema_id, row.subject, row.schema_version, record_type
                    )
                )

    def decode(
        self, messages: DataFrame, wanted: StructType = StructType()
    ) -> DataFrame:
        """Decode messages, adding ``schema_version``, the ``wanted`` fields, and a failure ``reason``.

        The reason is null for valid messages, including tombstones on the users topic. Malformed content
        never fails the job. Fields missing from the writer schema are null.
        """
        is_user = col("topic") == USERS_TOPIC
        reason = (
            when(
                is_user
                & (isnull("msg_key") | ~is_valid_utf8(col("msg_key").cast("string"))),
                "bad_key",
            )
            .when(isnull("msg_value") & ~is_user, "no_value")
            .otherwise(col("reason"))
        )
        fields = [col(field.name).cast(field.dataType) for field in wanted]
        decoded = self._decode(messages, partial(avro.decode_fields, wanted=wanted))
        return decoded.select(
            *messages.columns, reason.alias("reason"), "schema_version", *fields
        )

    def decode_leaves(self, messages: DataFrame) -> DataFrame:
        """Like ``decode``, but flatten records of any schema into ``leaves``. A tombstone yields one null leaf."""
        decoded = self._decode(messages, avro.decode_leaves)
        null_leaves = array(struct(*map(lit, ["", "null", None, None, None]))).cast(
            decoded.schema["leaves"].dataType
        )
        leaves = when(isnull("msg_value"), null_leaves).otherwise(col("leaves"))
        return decoded.select(
            *messages.columns, "reason", "schema_version", leaves.alias("leaves")
        )

    def record(self, topic: str, version: int) -> Column:
        """Decode ``msg_value`` to a nested record, or null if it is malformed or has a different schema ID."""
        schema = self._schema(topic, version)
        matches_schema = (
            substring("msg_value", 1, HEADER_BYTES) == MAGIC_BYTE + schema.schema_id
        )
        return avro.decode(when(matches_schema, _extract_payload()), schema.record)

    def encode(self, topic: str, version: int, columns: list[str]) -> Column:
        """Encode each row in wire format with the given schema version, or null if the row doesn't conform.

        Schema fields missing from ``columns`` are treated as null.
        """
        schema = self._schema(topic, version)
        values = [
            col(name) if name in columns else lit(None) for name in schema.record.names
        ]
        return concat(
            lit(MAGIC_BYTE + schema.schema_id),
            *map(avro.encode, schema.record.parts, values),
        )

    def _schema(self, topic: str, version: int) -> WriterSchema:
        for schema in self._schemas:
            if (schema.subject, schema.version) == (topic + SUBJECT_SUFFIX, version):
                return schema
        raise LookupError(f"no version {version} of the schema {topic}{SUBJECT_SUFFIX}")

    def _decode(self, messages: DataFrame, decoder: Callable[..., Column]) -> DataFrame:
        """Add the decoder's fields, ``schema_version``, and a failure ``reason`` for invalid non-null values."""
        value = col("msg_value")
        has_header = (length(value) >= HEADER_BYTES) & (
            substring(value, 1, 1) == MAGIC_BYTE
        )
        schema_ids = lit([schema.schema_id for schema in self._schemas]).cast(
            "array<binary>"
        )
        index = (
            array_position(schema_ids, substring(value, 2, HEADER_BYTES - 1)).cast(
                "int"
            )
            - 1
        )
        record = decoder(
            _extract_payload(),
            col("_choice"),
            [schema.record for schema in self._schemas],
        )
        # F.inline evaluates the decoder once; a projection would re-evaluate it for every downstream filter.
        decoded = messages.withColumn("_choice", when(has_header, index)).select(
            "*", inline(array(record))
        )

        def get_schema_attribute(values: list, data_type: str) -> Column:
            return get(lit(values).cast(f"array<{data_type}>"), "_choice")

        subject = get_schema_attribute(
            [schema.subject for schema in self._schemas], "string"
        )
        reason = (
            when(value.isNull(), None)
            .when(~has_header, "bad_header")
            .when(subject.isNull(), "unknown_schema")
            .when(subject != concat("topic", lit(SUBJECT_SUFFIX)), "wrong_subject")
            .when(~col("intact"), "bad_body")
        )
        version = get_schema_attribute(
            [schema.version for schema in self._schemas], "int"
        )
        return decoded.withColumns({"reason": reason, "schema_version": version})


def extract_views(decoded: DataFrame) -> DataFrame:
    """Return the valid page views from messages decoded with ``VIEW_FIELDS``."""
    views = decoded.filter((col("topic") == VIEWS_TOPIC) & isnull("reason"))
    return views.select(*LOG_POSITION, "ts", *VIEW_FIELDS.names, "schema_version")


def extract_user_changes(decoded: DataFrame) -> DataFrame:
    """Return the valid profile updates and deletes from messages decoded with ``PROFILE_FIELDS``."""
    changes = decoded.filter((col("topic") == USERS_TOPIC) & isnull("reason"))
    userid = col("msg_key").cast("string").alias("userid")
    return changes.select(
        userid,
        *LOG_POSITION,
        *PROFILE_FIELDS.names,
        isnull("msg_value").alias(DELETE_FLAG_COLUMN),
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their raw bytes and failure reason."""
    return decoded.filter(isnotnull("reason")).select(
        "topic", *LOG_POSITION, "reason", "msg_key", "msg_value"
    )


def _extract_payload() -> Column:
    return substring("msg_value", HEADER_BYTES + 1, length("msg_value"))
