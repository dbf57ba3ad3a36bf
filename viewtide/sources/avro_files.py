"""Read and write Avro container files with an explicit record schema."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtide.operators.records import cast_to_schema
from viewtide.sources.tables import Table

# The short name "avro" requires the external spark-avro module; the class name works with or without it.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_TYPES = {"string": "string", "long": "long", "integer": "int"}


def build_avro_options(record_name: str, schema: StructType) -> dict[str, str]:
    """Build Avro read/write options for a flat schema. Only nullable fields accept null."""
    fields = []
    for field in schema:
        avro_type = AVRO_TYPES[field.dataType.typeName()]
        fields.append(
            {
                "name": field.name,
                "type": ["null", avro_type] if field.nullable else avro_type,
            }
        )
    return {
        "avroSchema": json.dumps(
            {
                "type": "record",
                "name": record_name,
                "namespace": "viewtide",
                "fields": fields,
            }
        )
    }


def stream_avro(
    spark: SparkSession, path: str, record_name: str, schema: StructType
) -> DataFrame:
    """Read a directory of Avro files as a stream, using the given record schema."""
    return (
        spark.readStream.format(AVRO_FORMAT)
        .schema(schema)
        .options(**build_avro_options(record_name, schema))
        .load(path)
    )


class AvroTable(Table):
    """An Avro-backed table with a fixed record schema. Writes fail if any row violates the schema."""

    def __init__(
        self, spark: SparkSession, path: str, record_name: str, schema: StructType
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._options = build_avro_options(record_name, schema)

    def _save(self, rows: DataFrame, folder: str) -> None:
        cast_to_schema(rows, self._schema).write.format(AVRO_FORMAT).options(
            **self._options
        ).mode("append").save(folder)

    def _load(self, directories: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.format(AVRO_FORMAT)
            .options(**self._options)
            .load(directories)
        )
