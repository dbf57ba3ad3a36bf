"""Word counts over stored documents and over a stream of text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, explode, lit

from viewtide.functions.text import WORD_PATTERN, words
from viewtide.operators.ranking import DEPTH, TopKPruner, top_k
from viewtide.operators.records import flatten
from viewtide.operators.text import count_words
from viewtide.operators.windows import HOPPING_WINDOWS, Windows, aggregate_by_window
from viewtide.plans._job import job
from viewtide.schemas import DOCUMENTS, LOG_POSITION, TEXT_LINES
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.streaming.closing import WindowCloseBuffer
from viewtide.streaming.runs import StreamRun
from viewtide.streaming.upserts import upsert_aggregates


@job
def tokenize_words(
    spark: SparkSession, data_dir: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Deduplicate text lines and tokenize them into one row per lowercase word, with its position."""
    lines = (
        read_dataset(spark, data_dir, TEXT_LINES)
        .select(*LOG_POSITION, "line_text")
        .distinct()
    )
    return flatten(
        lines.select(*LOG_POSITION, words("line_text", pattern).alias("words")),
        "words",
        "word",
    )


@job
def word_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Count occurrences of each word in the stored documents."""
    counts = count_words(read_dataset(spark, data_dir, DOCUMENTS), "text", pattern)
    return OutputDirectory(spark, output_dir).publish("word_counts", counts)


@job
def word_count_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Maintain running word counts over the text stream and publish the counts that change."""
    run = run or StreamRun(spark)
    for lines in run.feed(data_dir, TEXT_LINES, "ts"):
        counts = upsert_aggregates(
            count_words(lines, "line_text", pattern), run, "word_counts", ["word"]
        )
    return counts.read()


@job
def top_words_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Publish the most frequent words in each window of the text stream when the window closes."""
    run = run or StreamRun(spark)

    def explode_words(lines: DataFrame) -> DataFrame:
        return lines.select("ts", explode(words("line_text", pattern)).alias("word"))

    def get_top_words(closed_window_words: DataFrame) -> DataFrame:
        pruner = TopKPruner([], "word", "count", depth)
        counts = aggregate_by_window(
            closed_window_words, windows, ["word"], {"count": lit(1)}, prune=pruner
        )
        return windows.with_end(
            top_k(counts, ["window_start"], [desc("count"), asc("word")], depth)
        )

    lines = run.stream(data_dir, TEXT_LINES).select("ts", "line_text")
    return WindowCloseBuffer(run, windows).publish(
        lines, "top_words", get_top_words, keep=explode_words
    )
