"""Enrich views with user profiles, either current or as of the time of the view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, unix_micros, when

from viewtide.operators.changelog import (
    DELETE_FLAG_COLUMN,
    latest_by_key,
    project_values,
    to_table,
)
from viewtide.operators.lookup import lookup, salted_lookup
from viewtide.operators.ordered import OrderedGroups, prefix_last


def get_current_profiles(
    changes: DataFrame, fields: Sequence[str] = ("gender",)
) -> DataFrame:
    """Return ``userid`` and the latest profile ``fields`` for every non-deleted user."""
    projected = project_values(
        changes.select("userid", "log_offset", "profile"), fields
    )
    return to_table(projected, ["userid"], ["log_offset"]).drop("log_offset")


def with_profile(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join a table or stream to ``users``, which has one row per user. A null userid never matches."""
    return lookup(df, users.filter(isnotnull("userid")), ["userid"])


def enrich_views(
    views: DataFrame, users: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Like ``with_profile``, for stored views or a micro-batch, salting hot and null user ids to handle skew.

    If ``views`` is expensive to compute, pass the source ``log`` it is derived from.
    """
    return salted_lookup(views, users.filter(isnotnull("userid")), "userid", "ts", log)


def with_profile_asof(
    views: DataFrame, changes: DataFrame, fields: Sequence[str] = ("gender",)
) -> DataFrame:
    """As-of join each view to the user's latest change at or before it, by ``ts`` and ``log_offset``.

    Adds ``fields``, ``is_delete`` and ``change_offset``, all null if there is no such change. Views
    and changes are unioned into one timeline per user, so the cost is a single sort regardless of
    how many of each a user has.
    """
    change = struct(
        *fields, DELETE_FLAG_COLUMN, col("log_offset").alias("change_offset")
    )
    updates = project_values(changes.filter(isnotnull("userid")), fields).select(
        "userid",
        "ts",
        lit(False).alias("_is_view"),
        col("log_offset").alias("_sequence"),
        change.alias("_change"),
    )
    timeline = views.withColumn("_is_view", lit(True)).unionByName(
        updates, allowMissingColumns=True
    )
    return (
        OrderedGroups(timeline, ["userid"], ["ts", "_is_view", "_sequence"])
        .preceding({"_current": prefix_last(col("_change"))})
        .filter("_is_view")
        .select(*views.columns, "_current.*")
    )


def deduplicate_snapshot(snapshot: DataFrame) -> DataFrame:
    """Deduplicate a snapshot that may have conflicting rows to one ``userid`` and ``gender`` per user.

    Keeps the latest row, breaking ties by gender in code-point order. Nulls sort last in both.
    """
    negated_timestamp = -unix_micros("updated_at")
    sort_key = struct(
        isnull(negated_timestamp), negated_timestamp, isnull("gender"), "gender"
    )
    return snapshot.groupBy("userid").agg(F.min(sort_key)["gender"].alias("gender"))


def merge_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each user's latest upsert or delete into a gender table, labeling the result rows with ``outcome``."""
    projected = project_values(
        changes.select("userid", "log_offset", "profile"), ["gender"]
    )
    latest = latest_by_key(projected, ["userid"], ["log_offset"])
    base = users.select(
        "userid", col("gender").alias("base_gender"), lit(True).alias("in_base")
    )
    has_change = isnotnull(DELETE_FLAG_COLUMN)
    gender = when(has_change, col("gender")).otherwise(col("base_gender"))
    outcome = (
        when(isnull("in_base"), "inserted")
        .when(gender.eqNullSafe(col("base_gender")), "kept")
        .otherwise("updated")
    )
    merged = base.join(latest, "userid", "full").filter(
        ~col(DELETE_FLAG_COLUMN).eqNullSafe(True)
    )
    return merged.select("userid", gender.alias("gender"), outcome.alias("outcome"))
