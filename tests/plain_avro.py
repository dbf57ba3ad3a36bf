"""Byte-by-byte reference Avro encoder and decoder, used to verify the columnar implementations."""

import io
import json


def _schema(schema_ref, subject, version, **fields):
    record = {
        "type": "record",
        "name": "Record",
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }
    return {
        "schema_ref": schema_ref,
        "subject": subject,
        "schema_version": version,
        "schema_json": json.dumps(record),
    }


VIEW_V1 = _schema(
    "00000001", "pageviews-value", 1, viewtime="long", userid="string", pageid="string"
)
VIEW_V2 = _schema(
    "fe0000ab",
    "pageviews-value",
    2,
    build="int",
    pageid=["string", "null"],
    userid=["null", {"type": "string"}],
    viewtime=["null", "int", "long"],
    device=["null", "string"],
)
USER_V1 = _schema(
    "00000002", "users-value", 1, gender=["null", "string"], registertime="long"
)
RANKED_V1 = _schema(
    "00000003",
    "top_pages-value",
    1,
    gender="string",
    pageid="string",
    totalviewtime="long",
    usercount="int",
)
SCHEMAS = [VIEW_V1, VIEW_V2, USER_V1, RANKED_V1]


def number(value):
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def header(schema):
    return b"\x00" + bytes.fromhex(schema["schema_ref"])


def encode(schema, **values):
    body = b""
    for field in json.loads(schema["schema_json"])["fields"]:
        value = values.get(field["name"])
        if isinstance(field["type"], list):
            body += number(
                max(
                    i
                    for i, avro_type in enumerate(field["type"])
                    if (avro_type == "null") == (value is None)
                )
            )
        if isinstance(value, str):
            body += number(len(value.encode())) + value.encode()
        elif value is not None:
            body += number(value)
    return header(schema) + body


def _read(stream, avro_type):
    if isinstance(avro_type, dict):
        return _read(stream, avro_type["type"])
    if isinstance(avro_type, list):
        return _read(stream, dict(enumerate(avro_type))[_read(stream, "long")])
    if avro_type == "null":
        return None
    if avro_type == "string":
        length = _read(stream, "long")
        encoded = stream.read(length)
        if len(encoded) != length:
            raise ValueError("the string ends early")
        return encoded.decode()
    bits, zigzag = 32 if avro_type == "int" else 64, 0
    for shift in range(0, bits, 7):
        byte = stream.read(1)[0]
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80 and zigzag < 2**bits:
            return (zigzag >> 1) ^ -(zigzag & 1)
        if byte < 0x80:
            break
    raise ValueError("the number is too long")


def decode(message, schemas):
    """Decode a message and return ``(error_reason, fields)``.

    On success, ``error_reason`` is None and ``fields`` includes ``schema_version``.
    ``fields`` is None for invalid messages and for tombstones on the ``users`` topic.
    """
    key = message["msg_key"]
    value = message["msg_value"]
    is_users_topic = message["topic"] == "users"
    if is_users_topic and (key is None or key.decode(errors="ignore").encode() != key):
        return "bad_key", None
    if value is None:
        return (None if is_users_topic else "no_value"), None
    if len(value) < 5 or value[0]:
        return "bad_header", None
    schema = next((schema for schema in schemas if header(schema) == value[:5]), None)
    if schema is None:
        return "unknown_schema", None
    if schema["subject"] != message["topic"] + "-value":
        return "wrong_subject", None
    stream = io.BytesIO(value[5:])
    try:
        fields = {
            field["name"]: _read(stream, field["type"])
            for field in json.loads(schema["schema_json"])["fields"]
        }
    except (LookupError, ValueError):
        return "bad_body", None
    return None, {**fields, "schema_version": schema["schema_version"]}
