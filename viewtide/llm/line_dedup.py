"""Remove boilerplate lines, such as menus, notices and signatures, that recur on many of a site's pages."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtide.llm.frames import join_lookup, unique_column_name
from viewtide.sources.workspace import materialize

_WHITESPACE = " \t\r\v\f"


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or leading ``www.``, or null if it has no host."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return nullif(host, lit(""))


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    ratio: float = 0.05,
    min_pages: int = 4,
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the pages with the same ``host``.

    A line must also appear on at least ``min_pages`` pages; otherwise every line of a small site would be
    boilerplate. Texts are split on line feeds, and lines are trimmed and compared by 64-bit hash. A line
    counts once per page. Blank lines and lines exactly at the ratio are kept. Adds ``n_lines``
    and ``n_dropped``, overwriting any existing columns with those names.

    Every row counts as a page, so an article duplicated often enough on a site is removed from all its
    copies. Set ``copies_once`` to prevent this by counting a site's pages with identical lines only once.

    All rows are preserved, including duplicates and rows that lose every line. Rows with a null host form
    one site. A null text stays null and has no lines. ``doc_id`` is only used to distribute work and may be
    null. Counting uses hashes only, and each text is shuffled at most once, to join the line numbers to drop.
    """
    lines = split("text", "\n")
    site_key = xxhash64(host.isNull(), host)
    page_key = struct("doc_id", xxhash64(site_key, "text").alias("content"))
    line_hashes = transform(lines, _line_hash).alias("lines")
    pages = materialize(
        docs.select(page_key.alias("page"), site_key.alias("site"), line_hashes)
    )

    exploded = pages.select(
        "page", "site", posexplode("lines").alias("number", "line")
    ).dropna(subset="line")
    exploded = exploded.select(
        "page", "number", struct("site", "line").alias("site_line")
    )
    to_count = pages.select("site", "lines").distinct() if copies_once else pages
    flagged = join_lookup(
        exploded,
        materialize(_find_boilerplate_lines(to_count, ratio, min_pages)),
        "site_line",
        "page",
    )
    boilerplate = materialize(flagged.filter("is_boilerplate").select("page", "number"))

    join_key = unique_column_name()
    indices_col = unique_column_name()
    by_page = boilerplate.groupBy(col("page").alias(join_key)).agg(
        collect_set("number").alias(indices_col)
    )
    joined = join_lookup(
        docs.withColumn(join_key, page_key),
        by_page,
        join_key,
        "doc_id",
        boilerplate.count(),
    )
    output_columns = {
        "text": when(col(indices_col).isNull(), col("text")).otherwise(
            _without(lines, col(indices_col))
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_dropped": coalesce(array_size(indices_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(join_key, indices_col)


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(_WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``site_line`` above its site's frequency threshold. Both counts are pre-aggregated map-side."""
    totals = materialize(pages.groupBy("site").agg(count("*").alias("total")))
    page_lines = pages.select(
        "site", explode(array_distinct("lines")).alias("line")
    ).dropna()
    counts = materialize(
        page_lines.groupBy("site", "line").count().filter(col("count") >= min_pages)
    )
    numer, denom = Fraction(ratio).limit_denominator(1_000_000).as_integer_ratio()
    frequent = join_lookup(counts, totals, "site", "line").filter(
        col("count") * denom > col("total") * numer
    )
    return frequent.select(
        struct("site", "line").alias("site_line"), lit(True).alias("is_boilerplate")
    )


def _without(lines: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        keep_indices = array_except(
            sequence(lit(0), size(line_array) - 1), drop_indices
        )
        return array_join(transform(keep_indices, lambda i: line_array[i]), "\n")

    # Bind the lines to a lambda argument so the split is evaluated once, not once per retained line.
    return transform(array(lines), join_remaining_lines)[0]
