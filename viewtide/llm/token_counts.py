"""Count tokens and truncate texts to a token budget, using a table of token counts for every prefix.

Counting runs within each input partition, without a shuffle. A prefix's count is the result of tokenizing
that prefix alone. Counts are not monotonic: they can drop when extra characters complete a longer token.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    get,
    least,
    left,
    size,
    transform,
    when,
)

from viewtide.llm.batches import decoded, list_array, struct_array, iter_text_chunks
from viewtide.llm.frames import with_struct_fields
from viewtide.llm.prefix_counter import PrefixCounter, load_vocabulary

# Building the prefix tables takes about 70 bytes of memory per byte of text.
_CHUNK_BYTES = 1 << 19


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 2048) -> DataFrame:
    """Add ``n_tokens`` for each full ``text``, and ``fitting_chars``, the length of its longest prefix within ``budget``.

    No special tokens are added, and one already in the text counts as one token. Prefixes are taken from the
    NFC-normalized text, matching the tokenizer. A null text is treated as empty, and a blank text
    has no tokens. All rows are preserved, and existing columns with the output names are overwritten.
    """
    if budget < 0:
        raise ValueError("a budget can't be negative")

    def summarize_tables(_: list[str], tables: list[np.ndarray]) -> pa.Array:
        return struct_array(
            n_tokens=np.array([table[-1] for table in tables], np.int64),
            fitting_chars=np.array(
                [len(table) - 1 - np.argmax(table[::-1] <= budget) for table in tables]
            ),
        )

    return _with_prefix_table_fields(
        docs, tokenizer_file, summarize_tables, "n_tokens long, fitting_chars long"
    )


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the prefix tables for storage: ``prefix_tokens[i]`` is the token count of the first ``i`` characters.

    ``text`` is NFC-normalized, and nulls become empty strings. ``prefix_token_count`` and
    ``truncate_to_budget`` can then be evaluated in the JVM for any length or budget.
    """

    def tables_to_arrow(texts: list[str], tables: list[np.ndarray]) -> pa.Array:
        counts = list_array(
            np.array([len(table) for table in tables]), np.concatenate(tables)
        )
        return struct_array(text=pa.array(texts, pa.string()), prefix_tokens=counts)

    return _with_prefix_table_fields(
        docs, tokenizer_file, tables_to_arrow, "text string, prefix_tokens array<int>"
    )


def prefix_token_count(num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the full text if it is shorter."""
    return get("prefix_tokens", least(num_chars, size("prefix_tokens") - 1))


def truncate_to_budget(budget: Column) -> Column:
    """Return the longest prefix of the text with at most ``budget`` tokens."""
    valid_lengths = transform(
        "prefix_tokens",
        lambda num_tokens, num_chars: when(num_tokens <= budget, num_chars),
    )
    return left("text", array_max(valid_lengths))


def _with_prefix_table_fields(
    docs: DataFrame,
    tokenizer_file: str,
    build_struct: Callable[..., pa.Array],
    schema: str,
) -> DataFrame:
    vocabulary = load_vocabulary(tokenizer_file)

    @arrow_udf(schema)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(vocabulary)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield build_struct(*map(list, zip(*counter.tables(decoded(chunk)))))

    # Mark the UDF nondeterministic so Spark doesn't evaluate it once for a downstream filter and again for the columns.
    return with_struct_fields(docs, count.asNondeterministic()("text"))
