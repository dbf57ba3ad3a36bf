"""Sessionization and page-to-page transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from viewtide.functions.time import MINUTE, add_seconds, period_index
from viewtide.operators.lookup import lookup, salted_lookup
from viewtide.operators.ordered import OrderedGroups, prefix_last
from viewtide.schemas import LOG_POSITION

# A session ends when the user is inactive for longer than this.
SESSION_GAP = 30 * MINUTE


def identified(views: DataFrame) -> DataFrame:
    """Filter to views with a non-null ``userid`` and ``pageid``."""
    return views.filter(isnotnull("userid") & isnotnull("pageid"))


def moves(views: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return ``userid``, ``from_page`` and ``to_page`` for each transition to a different page within a session."""
    events = identified(views).select("userid", "ts", *LOG_POSITION, "pageid")
    with_previous = OrderedGroups(events, ["userid"], ["ts", *LOG_POSITION]).preceding(
        {"previous": prefix_last(struct("ts", "pageid"))}, drop_copies=True
    )
    is_transition = (col("previous.pageid") != col("pageid")) & (
        col("ts") <= add_seconds("previous.ts", gap)
    )
    return with_previous.filter(is_transition).select(
        "userid",
        col("previous.pageid").alias("from_page"),
        col("pageid").alias("to_page"),
    )


def with_transition_share(transition_counts: DataFrame) -> DataFrame:
    """Add ``moves_out``, the total transitions out of each ``from_page``, and each row's ``share`` of that total."""
    totals = transition_counts.groupBy("from_page").agg(
        F.sum("moves").alias("moves_out")
    )
    return lookup(transition_counts, totals, ["from_page"]).withColumn(
        "share", col("moves") / col("moves_out")
    )


def to_session_pages(views: DataFrame) -> DataFrame:
    """Convert each view with a non-null ``userid`` to a single-view session, as input for ``merge_sessions``."""
    return views.filter(isnotnull("userid")).select(
        "userid",
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        "pageid",
        lit(1).cast("long").alias("views"),
        col("viewtime").alias("totalviewtime"),
    )


def merge_sessions(session_pages: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each user's sessions that are at most ``gap`` seconds apart, returning one row per session and page.

    Rows that start in the same ``gap``-second time bucket always belong to one session, so finding
    session boundaries takes only one row per user and bucket, even for very active users.
    """
    bucketed = session_pages.withColumn("slot", period_index("first_ts", gap))
    bucket_bounds = bucketed.groupBy("userid", "slot").agg(
        F.min("first_ts").alias("opens"), F.max("last_ts").alias("ends")
    )
    user_window = Window.partitionBy("userid").orderBy("slot")
    previous_end = F.max("ends").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (col("opens") <= add_seconds(previous_end, gap)).eqNullSafe(True)
    session_bounds = (
        bucket_bounds.withColumn("opens", when(~is_same_session, col("opens")))
        .withColumn("first_ts", F.max("opens").over(user_window))
        .withColumn(
            "last_ts", F.max("ends").over(Window.partitionBy("userid", "first_ts"))
        )
        .drop("opens", "ends")
    )
    return (
        salted_lookup(
            bucketed.drop("first_ts", "last_ts"),
            session_bounds,
            ["userid", "slot"],
            "pageid",
        )
        .groupBy("userid", "first_ts", "last_ts", "pageid")
        .agg(
            F.sum("views").alias("views"), F.sum("totalviewtime").alias("totalviewtime")
        )
    )


def summarize_sessions(session_pages: DataFrame) -> DataFrame:
    """Return one row per session with its view count, distinct page count and total view time."""
    return session_pages.groupBy("userid", "first_ts", "last_ts").agg(
        F.sum("views").alias("views"),
        count("pageid").cast("int").alias("pagecount"),
        F.sum("totalviewtime").alias("totalviewtime"),
    )
