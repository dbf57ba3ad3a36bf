"""Recommend pages based on what other users viewed next.

The model is a set of ranked candidate lists. Each page has a list of the pages that users first viewed
right after it, and a global popularity list, under a null ``after_page``, ranks all pages by user count.
A user gets the list for their latest first-viewed page, then the global list, excluding pages already seen.

All joins here are sort-merge joins. The tables compress so well that Spark, which estimates size from
the files, would otherwise collect millions of rows to the driver to broadcast them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    when,
)

from viewtide.operators.lookup import HotKeys, lookup
from viewtide.operators.ordered import OrderedGroups, prefix_last, prefix_sum
from viewtide.operators.ranking import top_k, with_rank
from viewtide.operators.sizes import compute_task_count
from viewtide.operators.visits import identified
from viewtide.sources.workspace import materialize


def get_first_views(views: DataFrame) -> DataFrame:
    """Return each user's pages with their 1-based ``position`` in first-view order and the previous page."""
    first_views = materialize(
        identified(views).groupBy("userid", "pageid").agg(F.min("ts").alias("ts"))
    )
    ordered = OrderedGroups(first_views, ["userid"], ["ts", "pageid"]).preceding(
        {"earlier": prefix_sum(lit(1)), "after_page": prefix_last(col("pageid"))}
    )
    return ordered.select(
        "userid",
        "pageid",
        "after_page",
        (coalesce("earlier", lit(0)) + 1).alias("position"),
    )


def hold_out_latest(
    first_views: DataFrame, min_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows and the ``held_out`` latest page of each user with at least ``min_pages`` pages."""
    latest = first_views.groupBy("userid").agg(
        max_by("pageid", "position").alias("held_out"), count("*").alias("pages")
    )
    held_out = materialize(latest.filter(col("pages") >= min_pages).drop("pages")).hint(
        "merge"
    )
    training = lookup(first_views, held_out, ["userid"]).filter(
        ~col("pageid").eqNullSafe(col("held_out"))
    )
    return materialize(training.drop("held_out")), held_out


def fit_candidate_lists(first_views: DataFrame) -> DataFrame:
    """Build the model: one row per ``after_page`` and ``pageid``, with its count of ``users`` and rank (``place``)."""
    global_entries = first_views.select(
        lit(None).cast("string").alias("after_page"), "pageid"
    )
    entries = global_entries.union(
        first_views.filter(isnotnull("after_page")).select("after_page", "pageid")
    )
    counts = materialize(
        entries.groupBy("after_page", "pageid").agg(count("*").alias("users"))
    )
    ranked = with_rank(
        counts.withColumn("fewer_users", -col("users")),
        ["after_page"],
        ["fewer_users", "pageid"],
    )
    return ranked.select(*counts.columns, col("rank").alias("place"))


def recommend(first_views: DataFrame, candidate_lists: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unseen pages with their ``rank``.

    For a user who has seen n pages, these lie within the top n + k ranks of a list. Only those ranks
    are looked up, one extra per seen page, so the result is exact and the cost is linear in the input. Every
    user looks up the top ranks of the global list, so those hot keys are salted.
    """
    users = first_views.groupBy("userid").agg(
        max_by("pageid", "position").alias("latest"), count("*").alias("pages")
    )
    lookup_keys = (
        materialize(users)
        .repartition(compute_task_count(first_views), "userid")
        .select(
            "userid",
            "latest",
            explode(sequence(lit(1), col("pages") + k)).alias("place"),
        )
        .select(
            "userid", "place", explode(array("latest", lit(None))).alias("after_page")
        )
    )
    unseen = (
        HotKeys(lookup_keys, ["after_page", "place"], "userid")
        .lookup(lookup_keys, candidate_lists.hint("merge"), "inner")
        .select(
            "userid",
            "pageid",
            when(isnotnull("after_page"), col("place")).alias("next_place"),
            "place",
        )
        .unionByName(first_views.select("userid", "pageid"), allowMissingColumns=True)
        .groupBy("userid", "pageid")
        .agg(
            F.min("next_place").alias("next_place"),
            F.min("place").alias("place"),
            bool_or(isnull("place")).alias("seen"),
        )
        .filter(~col("seen"))
    )
    top_pages = top_k(
        unseen, ["userid"], [asc_nulls_last("next_place"), asc("place")], k
    )
    return top_pages.select("userid", "rank", "pageid")
