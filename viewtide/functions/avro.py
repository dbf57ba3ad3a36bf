"""Column expressions for Avro binary encoding and decoding.

Spark's ``from_avro`` and ``to_avro`` require an external module and take one schema per column, whereas
the schema version in a log can vary per message. Encoding uses built-in functions, and decoding
runs on Arrow batches. Trailing bytes after a record are ignored, and malformed input never fails a job.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    map_entries,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructType

from viewtide.functions.avro_reader import (
    INT_BYTES,
    LONG_BYTES,
    BatchReader,
    Leaves,
    scattered,
)
from viewtide.functions.avro_schema import AvroType

LEAF_TYPE = pa.struct(
    {
        "path": pa.string(),
        "value_type": pa.string(),
        "value_long": pa.int64(),
        "value_double": pa.float64(),
        "value_string": pa.string(),
    }
)
# The simple Avro types that can be widened to each Arrow type.
AVRO_KINDS_BY_ARROW_TYPE = {
    pa.int64(): ("boolean", "int", "long"),
    pa.float64(): ("float", "double"),
    pa.string(): ("string", "enum"),
}
# For each floating-point type: the Java class and method that return its bit pattern, and its byte width.
_FLOAT_BITS = {
    "float": ("java.lang.Float", "floatToIntBits", 4),
    "double": ("java.lang.Double", "doubleToLongBits", 8),
}


def encode(schema: AvroType, value: Column) -> Column:
    """Encode a value as Avro binary, or null on a schema mismatch. Unions use the first matching branch."""
    if schema.kind == "union":
        return coalesce(
            *[
                _encode_branch(schema, index, value)
                for index in range(len(schema.parts))
            ]
        )
    if schema.kind == "null":
        return when(value.isNull(), lit(b""))
    if schema.kind == "record":
        fields = [
            encode(field_schema, value[name])
            for name, field_schema in zip(schema.names, schema.parts)
        ]
        return when(value.isNotNull(), concat(lit(b""), *fields))
    if schema.kind == "array":
        # Hex strings can be joined in one pass. An invalid item becomes "?", so unhex nulls the whole array.
        items = unhex(
            array_join(
                transform(value, lambda item: F.hex(encode(schema.parts[0], item))),
                "",
                "?",
            )
        )
        terminator = when(F.size(value) > 0, lit(b"\x00")).otherwise(lit(b""))
        return concat(_encode_varint(F.size(value), INT_BYTES), items, terminator)
    if schema.kind == "map":
        entry_schema = AvroType(
            "record", [AvroType("string"), *schema.parts], ["key", "value"]
        )
        return encode(AvroType("array", [entry_schema]), map_entries(value))
    if schema.kind == "fixed":
        return when(
            octet_length(value) == schema.size, value.cast("string").cast("binary")
        )
    if schema.kind in ("string", "bytes"):
        raw_bytes = value.cast("string").cast("binary")
        return concat(_encode_varint(length(raw_bytes), INT_BYTES), raw_bytes)
    if schema.kind in ("int", "long"):
        return _encode_varint(
            value.try_cast(schema.kind),
            INT_BYTES if schema.kind == "int" else LONG_BYTES,
        )
    if schema.kind == "enum":
        return _encode_varint(
            nullif(array_position(lit(schema.names), value), lit(0)) - 1, INT_BYTES
        )
    if schema.kind == "boolean":
        return unhex(value.cast("int").cast("string"))
    return _encode_float(value.try_cast(schema.kind), *_FLOAT_BITS[schema.kind])


def _encode_branch(union: AvroType, index: int, value: Column) -> Column:
    """Encode one union branch. Return null if it would lose precision and a floating-point branch follows."""
    branch, *later_branches = union.parts[index:]
    encoded = concat(
        _encode_varint(lit(index), index.bit_length() // 7 + 1), encode(branch, value)
    )
    if branch.kind in ("int", "long", "float") and any(
        other.kind in _FLOAT_BITS for other in later_branches
    ):
        return when(
            value.try_cast(branch.kind).cast("double") == value.try_cast("double"),
            encoded,
        )
    return encoded


def _encode_float(
    value: Column, java_class: str, method: str, byte_width: int
) -> Column:
    bits = reflect(lit(java_class), lit(method), value).cast("long")
    little_endian_template = "".join(
        f"${8 - byte_index}" for byte_index in range(byte_width)
    )
    hex_digits = regexp_replace(
        lpad(F.hex(bits), 16, "0"), "(..)" * 8, little_endian_template
    )
    return when(value.isNotNull(), unhex(hex_digits))


def _encode_varint(value: Column, max_bytes: int) -> Column:
    value = value.cast("long")
    zigzag = shiftleft(value, 1).bitwiseXOR(shiftright(value, 63))
    byte_table = lit(bytes(range(256)))
    byte_cols = []
    for index in range(max_bytes):
        rest = shiftrightunsigned(zigzag, 7 * index)
        low = rest.bitwiseAND(0x7F)
        is_needed = (rest != 0).cast("int") if index else lit(1)
        byte_cols.append(
            substring(
                byte_table,
                (low + when(rest == low, 1).otherwise(0x81)).cast("int"),
                is_needed,
            )
        )
    return concat(*byte_cols)


def decode(body: Column, schema: AvroType) -> Column:
    """Decode each ``body`` into nested structs, arrays and maps. Malformed records decode to null."""

    @arrow_udf(from_arrow_type(schema.to_arrow()))
    def decode_avro(bodies: pa.Array) -> pa.Array:
        reader = BatchReader(bodies)
        row_indices = np.arange(len(bodies))
        return reader.values(schema, row_indices).take(
            pa.array(row_indices, mask=~reader.intact)
        )

    return decode_avro(body)


def decode_fields(
    body: Column, choice: Column, schemas: Sequence[AvroType], wanted: StructType
) -> Column:
    """Decode each ``body`` with ``schemas[choice]`` into a struct of ``intact`` and the ``wanted`` fields.

    Only top-level string and integer fields are supported. A field is null if it is missing from the
    schema or has an incompatible type. Field values are undefined when ``intact`` is false.
    """
    field_types = {
        field.name: pa.string() if field.dataType == StringType() else pa.int64()
        for field in wanted
    }
    result_type = pa.struct({"intact": pa.bool_(), **field_types})

    @arrow_udf(from_arrow_type(result_type))
    def decode_avro_fields(bodies: pa.Array, schema_indices: pa.Array) -> pa.Array:
        reader = BatchReader(bodies)
        arrays = {
            f"/{name}": pa.nulls(len(bodies), dtype)
            for name, dtype in field_types.items()
        }
        for rows, paths, kind, values in _read_leaves_by_schema(
            reader, schema_indices, schemas
        ):
            path = paths.as_py() if isinstance(paths, pa.Scalar) else None
            if path in arrays and kind in AVRO_KINDS_BY_ARROW_TYPE[arrays[path].type]:
                arrays[path] = pc.coalesce(
                    arrays[path],
                    scattered(values.cast(arrays[path].type), rows, len(bodies)),
                )
        return pa.StructArray.from_arrays(
            [reader.intact, *arrays.values()], fields=list(result_type)
        )

    return decode_avro_fields(body, choice)


def decode_leaves(body: Column, choice: Column, schemas: Sequence[AvroType]) -> Column:
    """Decode each ``body`` with ``schemas[choice]`` into a struct of ``intact`` and its flattened ``leaves``.

    Each leaf has a JSON Pointer ``path``, the writer's ``value_type``, and a value in ``value_long``,
    ``value_double`` or ``value_string``, with bytes hex-encoded. This lets records of any schema share one table.
    """
    result_type = pa.struct({"intact": pa.bool_(), "leaves": pa.list_(LEAF_TYPE)})

    @arrow_udf(from_arrow_type(result_type))
    def decode_avro_leaves(bodies: pa.Array, schema_indices: pa.Array) -> pa.Array:
        reader = BatchReader(bodies)
        leaf_batches = list(_read_leaves_by_schema(reader, schema_indices, schemas))
        row_indices = np.concatenate(
            [np.zeros(0, np.int64), *(leaves.rows for leaves in leaf_batches)]
        )
        sort_order = np.argsort(row_indices, kind="stable")
        structs = pa.concat_arrays(
            [pa.array([], LEAF_TYPE), *map(_to_struct_array, leaf_batches)]
        ).take(sort_order)
        offsets = np.searchsorted(
            row_indices[sort_order], np.arange(len(bodies) + 1)
        ).astype(np.int32)
        leaves_by_row = pa.ListArray.from_arrays(offsets, structs)
        return pa.StructArray.from_arrays(
            [reader.intact, leaves_by_row], fields=list(result_type)
        )

    return decode_avro_leaves(body, choice)


def _read_leaves_by_schema(
    reader: BatchReader, choices: pa.Array, schemas: Sequence[AvroType]
) -> Iterator[Leaves]:
    schema_indices = choices.fill_null(-1).to_numpy()
    reader.intact &= schema_indices >= 0
    for index in np.unique(schema_indices[schema_indices >= 0]):
        yield from reader.leaves(
            schemas[index], np.flatnonzero(schema_indices == index)
        )


def _to_struct_array(leaves: Leaves) -> pa.StructArray:
    size, storage_kind, values = len(leaves.rows), leaves.kind, leaves.values
    if values.type == pa.binary():
        storage_kind, values = "string", pa.array(
            [raw_bytes.hex() for raw_bytes in values.to_pylist()]
        )
    paths = (
        pa.repeat(leaves.paths, size)
        if isinstance(leaves.paths, pa.Scalar)
        else leaves.paths
    )
    columns = [
        values.cast(dtype) if storage_kind in kinds else pa.nulls(size, dtype)
        for dtype, kinds in AVRO_KINDS_BY_ARROW_TYPE.items()
    ]
    return pa.StructArray.from_arrays(
        [paths, pa.repeat(leaves.kind, size), *columns], fields=list(LEAF_TYPE)
    )
