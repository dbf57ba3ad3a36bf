"""Small test corpora and pure-Python reference implementations for checking the operators.

All texts are synthetic.
"""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "ONE",
    "İK é\N{NO-BREAK SPACE}É 字\x00字 🙂",
]
EDGE_CASE_TEXTS += ["x" * 5_000, "a b " * 20_000]
# Names that collide with the operators' own columns, plus one that needs escaping.
CONFLICTING_COLUMNS = "row size count words spans items label score cell tile page site shard whole n_tokens a.`b".split()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


def create_dataframe(spark, rows, schema):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(3)


def documents(spark, texts):
    return create_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}


def _lowered(text):
    return (text or "").encode().lower().decode()


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowered(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _lowered(text))


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
