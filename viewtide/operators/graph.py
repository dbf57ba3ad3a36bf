"""Graph algorithms over the site, with pages as nodes and page transitions as edges.

Every algorithm repeats joins and aggregations until convergence, with no iteration limit.
Intermediate results are checkpointed to shared storage, which truncates lineage and survives
executor loss. ``pages`` and ``edges`` are read on every iteration and should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from viewtide.operators.lookup import HotKeys, lookup, salted_lookup
from viewtide.sources.tables import OutputDirectory

DAMPING = 0.85
# Number of PageRank iterations between checkpoints.
STEPS_PER_PASS = 6


def importance(
    pages: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute PageRank over ``from_page``, ``to_page`` and ``share``, with each value accurate to ``tolerance``.

    Dangling nodes distribute their score uniformly, like teleportation, so the result is proportional to
    the solution of ``score = 1 + damping * received``. If an iteration changes no score by more
    than e, every score is within a relative error e of that solution.
    """
    checkpoint = OutputDirectory(pages.sparkSession).table("scores")
    links = edges.select(
        col("from_page").alias("pageid"),
        "to_page",
        (col("share") * damping).alias("share"),
    )
    base = pages.select("pageid", lit(1.0).alias("score"))
    hot_keys = HotKeys(links, ["pageid"], "to_page")

    def propagate(scores: DataFrame) -> DataFrame:
        return base.union(
            hot_keys.lookup(links, scores, "inner").select(
                "to_page", col("score") * col("share")
            )
        )

    scores = base
    while True:
        for _ in range(STEPS_PER_PASS - 1):
            scores = (
                propagate(scores).groupBy("pageid").agg(F.sum("score").alias("score"))
            )
        combined = propagate(scores).unionByName(
            scores.withColumnRenamed("score", "previous"), allowMissingColumns=True
        )
        stored = checkpoint.replace(
            combined.groupBy("pageid").agg(
                *[F.sum(name).alias(name) for name in ("score", "previous")]
            )
        )
        delta = col("score") - col("previous")
        metrics = count("*"), F.sum("score"), F.sum(delta), F.max(F.abs(delta))
        num_pages, total_score, total_delta, max_delta = stored.agg(*metrics).first()
        # Normalizing by the total can double the relative error.
        if not num_pages or max_delta <= tolerance / (2 + tolerance):
            return stored.select(
                "pageid", (col("score") / total_score).alias("importance")
            )
        # The total score converges most slowly, so rescale it to its estimated steady state.
        scale = (
            num_pages / (num_pages - total_delta) if total_delta < num_pages else 1.0
        )
        scores = stored.select(
            "pageid", (1 + scale * (col("score") - 1)).alias("score")
        )


def find_connected_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each page with ``group_page``, the minimum page ID in its weakly connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each round halves the length of a chain, and the neighbours of a
    high-degree node are only ever aggregated with ``min``.
    """
    checkpoint = OutputDirectory(pages.sparkSession).table("links")
    endpoint_cols = ("from_page", "to_page")
    links = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    links = checkpoint.replace(links.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(links):
        links = checkpoint.replace(
            _small_star(_large_star(links), HotKeys(links, ["high"], "low"))
        )
    labelled = lookup(pages, links.toDF("pageid", "low"), ["pageid"])
    labelled = labelled.select("pageid", coalesce("low", "pageid").alias("group_page"))
    component_sizes = links.groupBy(col("low").alias("group_page")).agg(
        (count("*") + 1).alias("group_size")
    )
    return lookup(labelled, component_sizes, ["group_page"]).fillna({"group_size": 1})


def _min_neighbours(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(key, "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that page's minimum neighbour, if it has a lower one."""
    joined = salted_lookup(links, _min_neighbours(links, "low"), "low", "high")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each page and all its lower neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = hot_keys.lookup(links, _min_neighbours(links, "high"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every page linked to a lower page has no other link."""
    endpoints = links.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("page", "is_high")
    )
    violation_flags = endpoints.groupBy("page").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("crowded")
    )
    return violation_flags.filter("crowded").isEmpty()


def compute_bfs_depths(
    pages: DataFrame, edges: DataFrame, roots: DataFrame
) -> DataFrame:
    """Find each page's ``depth`` from the roots and its minimum predecessor ``via_page`` by breadth-first search.

    Each level is written once, and links are pruned as soon as their target page has been visited.
    Both columns are null for unreachable pages.
    """
    scratch_dir = OutputDirectory(pages.sparkSession)
    visited = scratch_dir.table("reached")
    remaining_links = scratch_dir.table("open_links")
    links = edges.select(
        col("from_page").alias("via_page"), col("to_page").alias("pageid")
    )
    level = roots.select("pageid", lit(None).cast("string").alias("via_page"))
    depth = 0
    while True:
        visited.append(
            level.select("pageid", lit(depth).alias("depth"), "via_page"), depth
        )
        frontier = visited.read_version(depth).select("pageid")
        if frontier.isEmpty():
            return lookup(pages.select("pageid"), visited.read(), ["pageid"])
        links = remaining_links.replace(
            salted_lookup(links, frontier, "pageid", "via_page", how="left_anti")
        )
        outgoing = salted_lookup(
            links, frontier.toDF("via_page"), "via_page", "pageid", how="left_semi"
        )
        level = outgoing.groupBy("pageid").agg(F.min("via_page").alias("via_page"))
        depth += 1
