"""Attribute sign-ups to the pages that users viewed before signing up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from viewtide.operators.lookup import salted_lookup
from viewtide.operators.visits import identified
from viewtide.schemas import LOG_POSITION
from viewtide.sources.workspace import materialize


def get_signup_times(changes: DataFrame) -> DataFrame:
    """Return each user's ``signed_up`` time: the earliest time at which they saved a profile."""
    return (
        changes.filter(isnotnull("profile"))
        .groupBy("userid")
        .agg(F.min("ts").alias("signed_up"))
    )


def attribute_signups(views: DataFrame, signups: DataFrame) -> DataFrame:
    """Compute each page's attributed sign-ups, first-touch and last-touch counts, and linear ``credit``.

    Each user has one credit, split evenly over their pre-signup views. Redelivered views are deduplicated.
    """
    views = identified(views).select("userid", "pageid", "ts", *LOG_POSITION)
    prior_views = salted_lookup(views, signups, "userid", "ts", how="inner").filter(
        col("ts") < col("signed_up")
    )
    sort_key = struct("ts", *LOG_POSITION)
    touchpoints = materialize(
        prior_views.distinct()
        .groupBy("userid", "pageid")
        .agg(
            count("*").alias("views"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    user_totals = touchpoints.groupBy("userid").agg(
        F.sum("views").alias("all_views"),
        F.min("first").alias("very_first"),
        F.max("last").alias("very_last"),
    )
    return (
        salted_lookup(touchpoints, user_totals, "userid", "pageid")
        .groupBy("pageid")
        .agg(
            count("*").alias("signups"),
            count_if(col("first") == col("very_first")).alias("first_touch"),
            count_if(col("last") == col("very_last")).alias("last_touch"),
            F.sum(col("views") / col("all_views")).alias("credit"),
        )
    )
