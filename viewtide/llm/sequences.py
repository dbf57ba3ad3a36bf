"""Build training token sequences from the bin assignments produced by packing."""

from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    flatten,
    format_string,
    posexplode,
    raise_error,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from viewtide.llm.batches import decoded, iter_text_chunks
from viewtide.operators.lookup import salted_lookup
from viewtide.sources.workspace import materialize

_PIECE_KEYS = ["doc_id", "cluster", "piece"]


def exact_duplicate_cluster_id() -> Column:
    """Return a cluster id shared by all rows with identical ``text``."""
    return F.hex(xxhash64("text"))


def build_sequences(
    pieces: DataFrame,
    docs: DataFrame,
    cluster: Column,
    tokenizer_file: str,
    capacity: int = 2048,
) -> DataFrame:
    """Return one row per ``bin_id`` in ``pieces``, with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``.

    ``docs``, ``cluster``, the tokenizer and ``capacity`` must match those used for packing; the job fails if a
    piece's text is missing or its token count differs. Padding and separators are left to the trainer.

    Null and empty texts are excluded, and empty input gives empty output. Rows with the same id, including
    null, are distinguished by cluster, and a duplicate row fills each of its assigned positions. Other columns
    are ignored. Texts are split before the shuffle, so no shuffled row exceeds ``capacity`` tokens.
    """
    tokens = docs.select(
        col("doc_id").cast("long"),
        cluster.cast("string").alias("cluster"),
        posexplode(_tokenize_into_pieces(docs, tokenizer_file, capacity)).alias(
            "piece", "tokens"
        ),
    )
    assignments = materialize(
        pieces.filter(col("bin_id").isNotNull()).select(
            *_PIECE_KEYS, "n_tokens", "bin_id", "bin_offset"
        )
    )
    joined = salted_lookup(
        assignments,
        tokens.groupBy(_PIECE_KEYS).agg(F.max("tokens").alias("tokens")),
        _PIECE_KEYS,
        "bin_id",
    )

    error_message = format_string(
        "piece %s of document %s isn't the one that was packed", "piece", "doc_id"
    )
    validated_tokens = when(
        array_size("tokens") == col("n_tokens"), col("tokens")
    ).otherwise(raise_error(error_message))
    parts = array_sort(
        collect_list(struct("bin_offset", "doc_id", validated_tokens.alias("tokens")))
    )
    bins = joined.groupBy("bin_id").agg(parts.alias("parts"))
    return bins.select(
        "bin_id",
        flatten("parts.tokens").alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.bin_offset").alias("offsets"),
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int
) -> Column:
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    @arrow_udf("array<array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(broadcast_config.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for chunk in iter_text_chunks(batches):
            encoded = (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded(chunk)
            )
            yield pa.array(
                [list(batched(ids, capacity)) for ids in encoded],
                pa.list_(pa.list_(pa.int32())),
            )

    return encode("text")
