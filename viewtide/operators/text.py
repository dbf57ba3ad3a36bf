"""Word counts and aggregations for delimited strings of ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    repeat,
    sort_array,
    struct,
    when,
)

from viewtide.functions.text import ID_SEPARATOR, WORD_PATTERN, split_non_empty, words
from viewtide.operators.ordered import CHUNK, IS_CUT, OrderedGroups
from viewtide.operators.windows import WindowBlocks, Windows


def count_words(df: DataFrame, column: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return each ``word`` and its ``count`` for a table, or running counts for a stream."""
    return (
        df.select(explode(words(column, pattern)).alias("word")).groupBy("word").count()
    )


def concat_window_values(
    spanned: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    separator: str = ID_SEPARATOR,
    in_parts: bool = False,
) -> DataFrame:
    """Per window and ``keys``, concatenate a column's non-null values in order as ``joined`` and count the ``rows``.

    Large groups are sorted and concatenated in chunks, so the final task only combines the partial strings.
    The result can't exceed Spark's 2 GiB limit; ``in_parts`` returns it as several rows instead, to be
    read in ``part`` order. ``spanned`` is read several times.
    """
    blocks = WindowBlocks(windows)
    rows = blocks.enter(spanned).select(
        "_strip", "_used", *keys, struct(*order).alias("_order"), column
    )
    chunked = OrderedGroups(rows, ["_strip", *keys], ["_order"]).chunked()
    small_groups = chunked.filter(~col(IS_CUT)).withColumn("_copies", lit(1))
    large_groups = (
        chunked.filter(IS_CUT)
        .groupBy(*chunked.columns)
        .agg(count("*").cast("int").alias("_copies"))
    )
    complete, parts = (
        _concat_chunk_values(df, blocks, keys, column, separator)
        for df in (small_groups, large_groups)
    )
    if in_parts:
        return complete.union(parts)
    concatenated = array_join(
        sort_array(collect_list(struct("part", "joined")))["joined"], separator
    )
    parts = parts.groupBy("window_start", *keys).agg(
        when(count("joined") > 0, concatenated), F.sum("rows")
    )
    return complete.drop("part").union(parts)


def _concat_chunk_values(
    chunked: DataFrame,
    blocks: WindowBlocks,
    keys: Sequence[str],
    column: str,
    separator: str,
) -> DataFrame:
    """Sort each chunk once, then concatenate its values for each window."""
    chunk_keys = ["_strip", *keys, CHUNK]
    text = concat(repeat(concat(column, lit(separator)), col("_copies") - 1), column)
    entry = when(isnotnull(column), struct("_order", "_used", text.alias("text")))
    # Repartition first, since a map-side collect_list would not reduce the shuffle size.
    chunks = (
        chunked.repartition(*chunk_keys)
        .groupBy(*chunk_keys)
        .agg(
            bit_or("_used").alias("_used"),
            bit_or(entry["_used"]).alias("_filled"),
            sort_array(collect_list(entry)).alias("_entries"),
            *[
                expr(f"sum({copies}) AS {slot_col}")
                for slot_col, copies in blocks.spread("_copies").items()
            ],
        )
    )
    texts = F.filter("_entries", lambda x: bit_get(x["_used"], "_slot") == 1)["text"]
    return blocks.leave(chunks).select(
        "window_start",
        *keys,
        col(CHUNK).alias("part"),
        when(bit_get("_filled", "_slot") == 1, array_join(texts, separator)).alias(
            "joined"
        ),
        blocks.pick("_copies").alias("rows"),
    )


def count_delimited_tokens(
    df: DataFrame, keys: Sequence[str], column: str, separator: str = ID_SEPARATOR
) -> DataFrame:
    """Count the tokens of a delimited column per group, along with its ``distinct_values`` before splitting.

    ``pieces`` counts the non-empty tokens and ``distinct_pieces`` the distinct ones. Splitting each
    row gives the same tokens as splitting the group's concatenated values, so the concatenated
    string is never built.
    """
    value_counts = df.groupBy(*keys, column).agg(count("*").alias("_repeats"))
    tokens = value_counts.select(
        "*", posexplode_outer(split_non_empty(column, separator)).alias("_at", "_piece")
    )
    is_first_of_value = isnotnull(column) & (coalesce("_at", lit(0)) == 0)
    return tokens.groupBy(*keys).agg(
        F.sum(when(isnull("_piece"), 0).otherwise(col("_repeats")))
        .cast("int")
        .alias("pieces"),
        count_distinct("_piece").cast("int").alias("distinct_pieces"),
        count_if(is_first_of_value).cast("int").alias("distinct_values"),
    )
