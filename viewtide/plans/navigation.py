"""Jobs that build and analyse the page transition graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from viewtide.operators.graph import (
    DAMPING,
    find_connected_components,
    compute_bfs_depths,
    importance,
)
from viewtide.operators.visits import (
    SESSION_GAP,
    identified,
    moves,
    with_transition_share,
)
from viewtide.plans._job import job
from viewtide.schemas import LOG_POSITION, PAGEVIEWS
from viewtide.sources.logs import read_dataset
from viewtide.sources.workspace import materialize


@job
def page_moves(spark: SparkSession, data_dir: str, gap: int = SESSION_GAP) -> DataFrame:
    """Return each page transition's count, distinct users and share of the source page's outgoing transitions."""
    transition_counts = (
        moves(read_dataset(spark, data_dir, PAGEVIEWS), gap)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("userid").alias("usercount"))
    )
    return with_transition_share(materialize(transition_counts)).drop("moves_out")


@job
def page_importance(
    spark: SparkSession, data_dir: str, gap: int = SESSION_GAP, damping: float = DAMPING
) -> DataFrame:
    """Compute each page's PageRank, weighting edges by the observed transitions."""
    views = read_dataset(spark, data_dir, PAGEVIEWS)
    return importance(
        materialize(_pages(views)),
        materialize(with_transition_share(_edges(views, gap))),
        damping,
    )


@job
def page_groups(
    spark: SparkSession,
    data_dir: str,
    gap: int = SESSION_GAP,
    min_moves: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Find connected components of pages linked by frequent transitions, such as the episodes of a series."""
    views = read_dataset(spark, data_dir, PAGEVIEWS)
    frequent_edges = with_transition_share(_edges(views, gap)).filter(
        (col("moves") >= min_moves) & (col("share") >= min_share)
    )
    return find_connected_components(_pages(views), frequent_edges)


@job
def page_depth(spark: SparkSession, data_dir: str, gap: int = SESSION_GAP) -> DataFrame:
    """Return each page's depth and predecessor in a breadth-first search from the most viewed page."""
    views = read_dataset(spark, data_dir, PAGEVIEWS)
    pages = materialize(
        identified(views)
        .groupBy("pageid")
        .agg(count_distinct(*LOG_POSITION).alias("views"))
    )
    return compute_bfs_depths(
        pages, _edges(views, gap), roots=pages.orderBy(desc("views"), "pageid").limit(1)
    )


def _pages(views: DataFrame) -> DataFrame:
    return identified(views).select("pageid").distinct()


def _edges(views: DataFrame, gap: int) -> DataFrame:
    return materialize(
        moves(views, gap).groupBy("from_page", "to_page").agg(count("*").alias("moves"))
    )
