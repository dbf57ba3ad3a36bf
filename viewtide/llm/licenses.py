"""Detect licenses with an exact set-similarity join between text blocks and templates, entirely in the JVM.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), adapted to containment. They only prune pairs that cannot reach the threshold.
"""

import json
import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_sort,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from viewtide.llm.license_templates import TEMPLATES, LicenseTemplate
from viewtide.sources.workspace import materialize

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_INDEX_BYTES = 16 << 20
# Template text still fits within a single block even if insertions lengthen it by this factor.
STRETCH = 1.25
_INDEX_SCHEMA = """array<struct<
    token: string, template_place: int, template: int, label: string, needed: int,
    template_tokens: array<string>, wording: array<string>
>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` in ``text`` for each row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Blocks are sliding
    word windows with 50% overlap, so line breaks have no effect. Each match has its zero-based start
    offset ``word``, the ``template`` index, its ``label`` and the ``containment``. Verbatim templates
    match once per occurrence; other templates match once per block, at the block's first word.

    Null and empty texts have no words and no matches. Duplicate rows and rows with null ids are preserved,
    and other columns are ignored. Ties in word frequency are broken alphabetically.
    """
    template_words = [_tokenize_template(template) for template in templates]
    vocabulary = sorted({word for words in template_words for word in words})
    # Out-of-vocabulary words cannot add to an overlap, so replace them with nulls that preserve positions.
    known_words = transform(
        split_words(col("text")), lambda word: when(word.isin(vocabulary), word)
    )
    texts = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            known_words.alias("words"),
        )
    )

    token_order = _sort_by_document_frequency(texts, vocabulary)
    index = _build_prefix_index(templates, template_words, token_order)
    stride = math.ceil(STRETCH * max(map(len, template_words)))
    candidates = texts.filter(
        arrays_overlap(
            "words", _array_literal(sorted({entry["token"] for entry in index}))
        )
    )
    pairs = _containment_join(
        _blocks(candidates, stride, token_order),
        _create_index_table(docs.sparkSession, index),
    )

    match = struct("word", "template", "label", "containment")
    matches_by_row = (
        _places(pairs, stride)
        .groupBy("row")
        .agg(array_sort(collect_list(match)).alias("matches"))
    )
    word_counts = texts.select(
        "row", "doc_id", size("words").cast("long").alias("n_words")
    )
    matches = coalesce("matches", array()).alias("matches")
    return word_counts.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", matches
    )


def split_words(text: Column) -> Column:
    lowered = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowered, SEPARATOR_PATTERN), "")


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    words = [
        word
        for word in re.split(SEPARATOR_PATTERN, template.text.encode().lower().decode())
        if word
    ]
    if not words or not 0 < template.containment <= 1:
        raise ValueError(
            f"a template needs words and a containment above 0, up to 1: {template}"
        )
    return words


def _sort_by_document_frequency(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by ascending document frequency across the corpus."""
    doc_words = texts.select(explode(array_distinct("words")).alias("word"))
    frequency = dict(doc_words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate],
    template_words: list[list[str]],
    token_order: list[str],
) -> list[dict]:
    """Index each template's rarest words, using a prefix long enough that any match must contain one of them."""
    rank = {word: pos for pos, word in enumerate(token_order)}
    entries = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        tokens = sorted(set(words), key=rank.get)
        min_overlap = math.ceil(Fraction(str(template.containment)) * len(tokens))
        metadata = {
            "template": template_id,
            "label": template.label,
            "needed": min_overlap,
            "template_tokens": tokens,
        }
        metadata["wording"] = words if template.verbatim else None
        prefix = tokens[: len(tokens) - min_overlap + 1]
        entries += [
            {"token": token, "template_place": pos, **metadata}
            for pos, token in enumerate(prefix)
        ]
    return entries


def _create_index_table(spark: SparkSession, index: list[dict]) -> DataFrame:
    index_json = json.dumps(index)
    table = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(index_json), _INDEX_SCHEMA))
    )
    return broadcast(table) if len(index_json) <= MAX_BROADCAST_INDEX_BYTES else table


def _blocks(texts: DataFrame, stride: int, token_order: list[str]) -> DataFrame:
    """Split texts into half-overlapping windows of ``2 * stride`` words, with distinct ``tokens`` in global order."""
    starts = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(stride))
    blocks = transform(
        starts,
        lambda start: struct(
            start.alias("start"), F.slice("words", start + 1, 2 * stride).alias("block")
        ),
    )
    # array_intersect preserves the order of its first argument.
    return texts.select("row", inline(blocks)).withColumn(
        "tokens", array_intersect(_array_literal(token_order), "block")
    )


def _containment_join(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per (block, template) pair that meets the containment threshold."""
    probes = blocks.select("*", posexplode("tokens").alias("place", "token"))
    is_long_enough = size("tokens") >= col("needed")
    max_overlap = least(
        size("tokens") - col("place"), size("template_tokens") - col("template_place")
    )
    candidates = probes.join(index, "token").filter(
        is_long_enough & (max_overlap >= col("needed"))
    )
    overlap = array_intersect("template_tokens", "tokens")
    # Keep each pair only at its rarest shared token, which deduplicates pairs without a shuffle.
    verified = candidates.filter(
        (get(overlap, 0) == col("token")) & (size(overlap) >= col("needed"))
    )
    return verified.withColumn("containment", size(overlap) / size("template_tokens"))


def _places(pairs: DataFrame, stride: int) -> DataFrame:
    """Compute match offsets. Verbatim templates must match exactly, starting in the first half of the block."""
    verbatim_offsets = F.filter(
        sequence(lit(0), lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, size("wording")) == col("wording"),
    )
    offsets = when(col("wording").isNull(), array(lit(0))).otherwise(verbatim_offsets)
    matches = pairs.withColumn("offset", explode(offsets))
    return matches.withColumn("word", (col("start") + col("offset")).cast("long"))


def _array_literal(words: list[str]) -> Column:
    return split(lit(" ".join(words)), " ")
