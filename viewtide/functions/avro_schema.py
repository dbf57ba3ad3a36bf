"""Parse Avro schemas into type trees."""

import json
from dataclasses import dataclass, field

import pyarrow as pa

# Non-nested Avro types and their Arrow representations.
SIMPLE_TYPES = {
    "null": pa.bool_(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
    "enum": pa.string(),
    "fixed": pa.binary(),
}


@dataclass(eq=False)
class AvroType:
    """A node in an Avro schema tree.

    ``parts`` holds the child types: a record's fields, a union's branches, an array's items or a map's values.
    ``names`` holds a record's field names or an enum's symbols, and ``size`` is the byte length of a fixed type.
    """

    kind: str
    parts: list["AvroType"] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    size: int = 0

    def to_arrow(self) -> pa.DataType:
        """Return the equivalent Arrow type.

        A union maps to its only non-null branch, or otherwise to a struct with a ``memberN`` field for each one.
        """
        children = [
            child.to_arrow()
            for child in self.parts
            if self.kind != "union" or child.kind != "null"
        ]
        if self.kind == "record":
            return pa.struct(zip(self.names, children))
        if self.kind == "union":
            return (
                children[0]
                if len(children) == 1
                else pa.struct((f"member{i}", t) for i, t in enumerate(children))
            )
        if self.kind == "map":
            return pa.map_(pa.string(), *children)
        return pa.list_(*children) if self.kind == "array" else SIMPLE_TYPES[self.kind]


def parse_schema(schema_json: str) -> AvroType:
    """Parse a schema and resolve named types, including recursive records. Logical types use their underlying type."""
    try:
        return _parse(json.loads(schema_json), "", {})
    except (AttributeError, KeyError, TypeError) as error:
        raise ValueError(f"not an Avro schema: {schema_json[:200]}") from error


def _parse(
    schema: str | list | dict, namespace: str, registry: dict[str, AvroType]
) -> AvroType:
    if isinstance(schema, list):
        return AvroType(
            "union", [_parse(branch, namespace, registry) for branch in schema]
        )
    if isinstance(schema, str):
        return (
            AvroType(schema)
            if schema in SIMPLE_TYPES
            else registry.get(f"{namespace}.{schema}") or registry[schema]
        )
    kind = schema["type"]
    if kind in ("array", "map"):
        return AvroType(
            kind,
            [
                _parse(
                    schema["items" if kind == "array" else "values"],
                    namespace,
                    registry,
                )
            ],
        )
    if kind not in ("record", "enum", "fixed"):
        return _parse(kind, namespace, registry)
    name = (
        schema["name"]
        if "." in schema["name"]
        else f"{schema.get('namespace', namespace) or ''}.{schema['name']}"
    )
    named_type = registry[name.lstrip(".")] = AvroType(
        kind, [], list(schema.get("symbols", [])), schema.get("size", 0)
    )
    for field_spec in schema["fields"] if kind == "record" else []:
        named_type.names.append(field_spec["name"])
        named_type.parts.append(
            _parse(field_spec["type"], name.rpartition(".")[0], registry)
        )
    return named_type
