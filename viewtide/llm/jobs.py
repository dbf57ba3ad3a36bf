"""The corpus operators applied to whole tables. Each job is a function of a session and the data folder."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from viewtide.llm.decontamination import find_contamination
from viewtide.llm.embedding_dedup import group_similar_vectors
from viewtide.llm.html_extraction import extract_main_text, fit_block_classifier
from viewtide.llm.inputs import in_fold, read_table, resolve_tokenizer_path
from viewtide.llm.jaccard_join import JaccardJoin
from viewtide.llm.license_templates import BASE_PHRASES, TEMPLATES
from viewtide.llm.licenses import scan_licenses
from viewtide.llm.line_dedup import drop_boilerplate_lines
from viewtide.llm.lm_scoring import Training, score_with_language_model
from viewtide.llm.quality import score_quality
from viewtide.llm.sequences import exact_duplicate_cluster_id, build_sequences
from viewtide.llm.stages import (
    QUALITY_HOLDOUT_FOLD,
    pack_separating_duplicates,
    train_quality_classifier,
)
from viewtide.llm.token_counts import count_tokens
from viewtide.sources.workspace import run_with_cleanup

JOBS: dict[str, Callable[..., DataFrame]] = {}


def _job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Offer a function on the command line, and free its intermediate files when it returns."""

    @wraps(function)
    def run(*arguments, **options) -> DataFrame:
        return run_with_cleanup(partial(function, *arguments, **options))

    JOBS[function.__name__] = run
    return run


@_job
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the names of the four common families.
    ``labels`` covers all templates, and ``score`` is the best match's containment, or 0.
    """

    def labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base = F.filter(
        matches,
        lambda match: match["template"].isin(
            [TEMPLATES.index(one) for one in BASE_PHRASES]
        ),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["word"]).alias("first_word"),
        array_max(base["word"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(matches).alias("labels"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
    )


@_job
def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """How much of each document repeats benchmark items, which items, and the spans to remove."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("spans").cast("long").alias("n_spans"),
    )


@_job
def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 5000
) -> DataFrame:
    """Each document's quality, as its nearest labelled neighbours vote. Held-out labels are never read."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, train_quality_classifier(spark, docs, data_dir, max_examples)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT_FOLD).alias("held_out"), "score", "predicted"
    )


@_job
def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Groups of embeddings that point nearly the same way, and the one of each group to keep."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), threshold)


@_job
def page_texts(
    spark: SparkSession, data_dir: str, max_training_pages: int = 2000
) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_block_classifier(pages, max_training_pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


@_job
def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Each document's bytes and tokens, whether it exceeds a limit, and how many of its characters fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, resolve_tokenizer_path(tokenizer), limit).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "fitting_chars",
    )


@_job
def language_model_scores(
    spark: SparkSession, data_dir: str, states: int = 16, iterations: int = 6
) -> DataFrame:
    """How likely each document is under a hidden Markov model of six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_with_language_model(docs, in_fold(2, 7), Training(states, iterations))


@_job
def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Each document's group of exact and near copies, by the Jaccard similarity of word shingles."""
    return JaccardJoin(threshold, width).groups(
        read_table(spark, data_dir, "documents")
    )


@_job
def link_counts(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """How many exact and near copies each document with words has, counting direct links only."""
    return (
        JaccardJoin(threshold, width)
        .similar_texts(read_table(spark, data_dir, "documents"))
        .link_counts()
    )


@_job
def boilerplate_free_texts(
    spark: SparkSession,
    data_dir: str,
    ratio: float = 0.05,
    min_pages: int = 4,
    copies_once: bool = False,
) -> DataFrame:
    """Each document without the lines that recur across its source, and how many it lost."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = drop_boilerplate_lines(docs, col("source"), ratio, min_pages, copies_once)
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


@_job
def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 2048,
    per_source: int = 1,
) -> DataFrame:
    """Where each document's tokens go in training sequences that mix sources and keep exact and near copies apart."""
    docs = read_table(spark, data_dir, "documents")
    return pack_separating_duplicates(
        spark, docs, tokenizer, capacity, per_source
    ).drop("content")


@_job
def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 2048,
    per_source: int = 1,
) -> DataFrame:
    """The packed sequences themselves: their token ids, and where each document's piece begins."""
    docs = read_table(spark, data_dir, "documents")
    # Near copies may share an id, so a piece's tokens are found by its exact text rather than by its group.
    pieces = pack_separating_duplicates(
        spark, docs, tokenizer, capacity, per_source
    ).withColumn("cluster", col("content"))
    return build_sequences(
        pieces,
        docs,
        exact_duplicate_cluster_id(),
        resolve_tokenizer_path(tokenizer),
        capacity,
    )
