"""Pipeline stages that turn raw documents into packed training sequences, and a runner that chains them.

A stage is a function of a session, the documents and the data directory. All stages except packing return
their input columns, with ``n_chars`` recomputed where the text changed. Each operator documents how it handles
nulls, ties, duplicate rows and empty tables; extra columns pass through regardless of their names.
Stages that run Python UDFs apply any ``STAGE_SETTINGS`` not already set on the session.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from viewtide.llm.decontamination import find_contamination
from viewtide.llm.frames import join_lookup
from viewtide.llm.inputs import in_fold, read_table, resolve_tokenizer_path
from viewtide.llm.jaccard_join import JaccardJoin
from viewtide.llm.line_dedup import drop_boilerplate_lines
from viewtide.llm.packing import pack_documents
from viewtide.llm.quality import NeighbourModel, fit_quality_model, score_quality
from viewtide.llm.sequences import exact_duplicate_cluster_id
from viewtide.llm.token_counts import count_tokens
from viewtide.session import get_unset_settings
from viewtide.sources import files
from viewtide.sources.workspace import materialize, run_with_cleanup, create_scratch_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# One of three label folds is held out to evaluate the quality classifier.
QUALITY_HOLDOUT_FOLD = (1, 3)
# Tasks process a few megabytes of text at a time, so larger Arrow batches only waste JVM and Python memory.
STAGE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run named stages in order on the ``documents`` table in ``data_dir``, and return the final output.

    Each stage's output is written as Parquet to a new numbered directory under ``output_dir``, where the next
    stage reads it. Without ``output_dir``, outputs are kept only for the lifetime of the application.

    An existing stage directory is an error, unless ``resume`` indicates that it is from a run on the same
    input. The run then resumes after the last completed stage. Partial output is neither read nor
    deleted: the retry writes to a directory with the suffix ``.2``, and so on.
    """
    base_dir = str(output_dir).rstrip("/") if output_dir else create_scratch_dir(spark)
    paths = [
        f"{base_dir}/{number}-{name}" for number, (name, _) in enumerate(stages, 1)
    ]
    if not resume and any(files.exists(spark, path) for path in paths):
        raise FileExistsError(
            f"{base_dir} holds results of these stages; resume that run or name a new folder"
        )
    paths = [_resolve_attempt_path(spark, path) for path in paths]
    last_completed = max(
        (number for number, path in enumerate(paths, 1) if _is_finished(spark, path)),
        default=0,
    )

    def run_and_write(stage: Stage, docs: DataFrame, path: str) -> DataFrame:
        result = stage(spark, docs, data_dir)
        result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    docs = (
        spark.read.parquet(paths[last_completed - 1])
        if last_completed
        else read_table(spark, data_dir, "documents")
    )
    for (_, stage), path in zip(stages[last_completed:], paths[last_completed:]):
        docs = run_with_cleanup(partial(run_and_write, stage, docs, path))
    return docs


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str, max_examples: int = 5000
) -> NeighbourModel:
    """Train the quality classifier on documents with ``labels`` outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return fit_quality_model(docs, labels, max_examples=max_examples)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    _apply_default_settings(spark)
    scored = score_quality(
        _wrap_rows(docs), train_quality_classifier(spark, docs, data_dir)
    )
    return _unwrap_rows(scored.filter(col("predicted") == 1), col("text"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that recur across a ``source``, and drop documents that contain only such lines.

    Exact duplicates count as one page, so their text reaches deduplication however many there are.
    """
    cleaned = drop_boilerplate_lines(
        _wrap_rows(docs), col("whole.source"), copies_once=True
    )
    return _unwrap_rows(
        cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S")), col("text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each group of exact and near duplicates."""
    _apply_default_settings(spark)
    return JaccardJoin().deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by the ``benchmark``, and remove benchmark passages from the rest."""
    _apply_default_settings(spark)
    annotated = find_contamination(
        _wrap_rows(docs), read_table(spark, data_dir, "benchmark")
    )
    return _unwrap_rows(annotated.filter(~col("contaminated")), col("clean_text"))


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 2048,
    per_source: int = 1,
) -> DataFrame:
    """Count tokens and pack sequences with at most ``per_source`` pieces per source and one per exact-duplicate group.

    Assumes near duplicates have already been dropped. Otherwise, use ``pack_separating_duplicates``.
    """
    _apply_default_settings(spark)
    docs_with_counts = count_tokens(
        docs.select("doc_id", "source", "text"), resolve_tokenizer_path(tokenizer)
    )
    return pack_documents(
        docs_with_counts,
        col("source"),
        exact_duplicate_cluster_id(),
        capacity,
        per_source=per_source,
    )


def pack_separating_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    per_source: int = 1,
) -> DataFrame:
    """Like ``pack_sequences``, but a sequence has at most one piece from each group of exact and near duplicates.

    A piece's ``cluster`` is the smallest id in its group; a row with a null id uses a large surrogate id hashed
    from its text. The added ``content`` column holds ``exact_duplicate_cluster_id``, the join key back to the text.
    """
    _apply_default_settings(spark)
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + (1 << 62)
    docs = docs.select(
        "doc_id",
        "source",
        "text",
        coalesce(col("doc_id").cast("long"), surrogate_id).alias("member"),
    )
    groups = run_with_cleanup(
        partial(_find_duplicates, docs.select(col("member").alias("doc_id"), "text"))
    )
    docs_with_counts = count_tokens(
        docs.withColumn("content", exact_duplicate_cluster_id()),
        resolve_tokenizer_path(tokenizer),
    )
    doc_sizes = materialize(
        docs_with_counts.select("doc_id", "source", "member", "content", "n_tokens")
    )
    grouped = join_lookup(
        doc_sizes, groups.withColumnRenamed("doc_id", "member"), "member", "content"
    )
    cluster = coalesce("component_id", "member")
    return pack_documents(
        grouped,
        col("source"),
        cluster,
        capacity,
        per_source=per_source,
        tags=["content"],
    )


def _find_duplicates(docs: DataFrame) -> DataFrame:
    """Map each distinct ``doc_id`` to the smallest id in its duplicate group (``component_id``), omitting self-matches."""
    groups = JaccardJoin().groups(docs).filter(col("component_id") != col("doc_id"))
    return materialize(groups.select("doc_id", "component_id").distinct())


def _resolve_attempt_path(spark: SparkSession, path: str) -> str:
    """Return the directory of a stage's completed attempt, or of its next attempt if none completed."""
    attempt_paths = (
        path if attempt == 1 else f"{path}.{attempt}" for attempt in count(1)
    )
    return next(
        candidate
        for candidate in attempt_paths
        if _is_finished(spark, candidate) or not files.exists(spark, candidate)
    )


def _is_finished(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def _apply_default_settings(spark: SparkSession) -> None:
    for key, value in get_unset_settings(spark, STAGE_SETTINGS).items():
        spark.conf.set(key, value)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``whole`` struct to avoid name collisions with columns that operators add."""
    row_struct = struct("*").withField("text", lit("")).alias("whole")
    return docs.select(
        row_struct, "doc_id", "text", octet_length("text").alias("old_bytes")
    )


def _unwrap_rows(wrapped: DataFrame, text: Column) -> DataFrame:
    row_struct = col("whole").withField("text", text)
    row_schema = wrapped.schema["whole"].dataType
    if "n_chars" in row_schema.names:
        new_length = when(
            octet_length(text) != col("old_bytes"),
            length(text).cast(row_schema["n_chars"].dataType),
        )
        row_struct = row_struct.withField(
            "n_chars", coalesce(new_length, col("whole.n_chars"))
        )
    return wrapped.select(row_struct.alias("whole")).select("whole.*")
