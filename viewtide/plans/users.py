"""Jobs that process the profile changelog and maintain the user tables derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros

from viewtide.functions.time import DAY, add_seconds, instant, with_utc_ntz_timestamps
from viewtide.operators.changelog import (
    DELETE_FLAG_COLUMN,
    latest_by_key,
    project_values,
    to_table,
    build_validity_intervals,
)
from viewtide.operators.profiles import (
    get_current_profiles,
    merge_changes,
    deduplicate_snapshot,
)
from viewtide.operators.records import flatten
from viewtide.plans._job import job
from viewtide.schemas import PROFILE_FIELDS, USER_CHANGES, USER_SNAPSHOT
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.streaming.runs import StreamRun
from viewtide.streaming.upserts import upsert_latest, maintain_member_counts


@job
def changelog_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the current user table from each user's latest record in the profile changelog."""
    changes = project_values(
        read_dataset(spark, data_dir, USER_CHANGES), PROFILE_FIELDS.names
    )
    return OutputDirectory(spark, output_dir).publish(
        "users", to_table(changes, ["userid"], ["log_offset"])
    )


@job
def project_table_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the profile changelog to gender only, preserving all keys and tombstones."""
    return with_utc_ntz_timestamps(
        project_values(read_dataset(spark, data_dir, USER_CHANGES), ["gender"])
    )


@job
def flatten_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each current profile into one row per interest, with its position in the user's list."""
    profiles = get_current_profiles(
        read_dataset(spark, data_dir, USER_CHANGES), ["interests"]
    )
    return flatten(profiles, "interests", "interest")


@job
def gender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's gender history as validity intervals (SCD Type 2) for point-in-time lookups."""
    changes = project_values(read_dataset(spark, data_dir, USER_CHANGES), ["gender"])
    return with_utc_ntz_timestamps(
        build_validity_intervals(changes, "userid", ["gender"])
    )


@job
def user_changelog_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delete_retention: int = DAY,
) -> DataFrame:
    """Compact the changelog to the latest record per user, storing full profiles.

    Tombstones are retained for ``delete_retention`` seconds so that lagging consumers still see them.
    """
    changes = read_dataset(spark, data_dir, USER_CHANGES)
    max_ts = instant(changes.agg(F.max(unix_micros("ts"))).first()[0])
    is_retained = isnotnull("profile") | (
        col("ts") >= add_seconds(max_ts, -delete_retention)
    )
    compacted = latest_by_key(changes, ["userid"], ["log_offset"]).filter(is_retained)
    published_changes = OutputDirectory(spark, output_dir).publish(
        "user_changes", compacted
    )
    return project_values(published_changes, ["gender"]).select(
        "userid", "log_offset", "ts", DELETE_FLAG_COLUMN, "gender"
    )


@job
def user_snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the profile changelog into a stored gender table, applying inserts, updates and deletes.

    If the table doesn't exist, it is initialized from the older snapshot; snapshot rows with a null
    userid are quarantined. ``outcome`` records this merge's effect on each remaining user.
    """
    outputs = OutputDirectory(spark, output_dir)
    users = outputs.table("users")
    if not users.exists():
        snapshot = read_dataset(spark, data_dir, USER_SNAPSHOT)
        outputs.publish("quarantine", snapshot.filter(isnull("userid")))
        users.replace(deduplicate_snapshot(snapshot.filter(isnotnull("userid"))))
    return users.publish(
        merge_changes(users.read(), read_dataset(spark, data_dir, USER_CHANGES))
    )


@job
def user_table_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Upsert each user's latest gender from the changelog stream into a stored table."""
    run = run or StreamRun(spark)
    for changes in run.feed(data_dir, USER_CHANGES, "ts"):
        users = upsert_latest(
            project_values(changes.drop("ts"), ["gender"]),
            run,
            "users",
            ["userid"],
            ["log_offset"],
        )
    return users.read().select("userid", "gender", "log_offset")


@job
def gender_counts_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain a running user count per gender, retracting a user's previous gender on each update or delete."""
    run = run or StreamRun(spark)
    for changes in run.feed(data_dir, USER_CHANGES, "ts"):
        gender_changes = project_values(changes.drop("ts"), ["gender"])
        counts = maintain_member_counts(
            gender_changes, run, "userid", ["log_offset"], "gender"
        )
    return counts.read()
