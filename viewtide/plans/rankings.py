"""Batch top-pages jobs: backfills, late-data corrections, and rankings by other segments and time ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from viewtide.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    instant,
    truncate_timestamp,
    with_utc_ntz_timestamps,
)
from viewtide.operators.changelog import diff_tables
from viewtide.operators.lateness import (
    assign_open_windows,
    windows_missed,
    with_stream_time,
)
from viewtide.operators.lookup import lookup
from viewtide.operators.profiles import (
    get_current_profiles,
    enrich_views,
    with_profile_asof,
)
from viewtide.operators.ranking import (
    DEPTH,
    TopKPruner,
    view_time_order,
    page_totals,
    rank_by_view_time,
    rank_on_time_and_complete,
    rank_pages,
    rerank,
    top_k,
    get_affected_windows,
    with_user_counts,
)
from viewtide.operators.windows import HOPPING_WINDOWS, Windows, clip_spans
from viewtide.plans._inputs import (
    VIEW_COLUMNS,
    read_user_genders,
    read_views_with_gender,
)
from viewtide.plans._job import job, scale_partitions_by
from viewtide.schemas import CUSTOMERS, EVENTS, LOG_POSITION, PAGEVIEWS, USER_CHANGES
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import KeyedTable, OutputDirectory, by_hour
from viewtide.sources.workspace import materialize
from viewtide.streaming.upserts import replace_rankings

RANK_KEY = ("window_start", "gender", "rank")
TRAILING_HOURS = Windows(HOUR, MINUTE)
TRAILING_DAYS = Windows(DAY, 4 * HOUR)


@job
@scale_partitions_by(PAGEVIEWS)
def top_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish the top pages by view time per window and gender, with distinct user counts.

    Views are attributed to the user's current gender; an unknown gender or page forms its own group.
    """
    rankings = rank_pages(
        windows.span(read_views_with_gender(spark, data_dir)), windows, depth
    )
    return OutputDirectory(spark, output_dir).publish(
        "top_pages", windows.with_end(rankings)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def top_pages_log_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Rebuild the rankings by replaying the log with streaming semantics.

    Each view uses the gender as of its event time and is excluded from windows its partition had already closed.
    Redelivered records are deduplicated.
    """
    views = read_dataset(spark, data_dir, PAGEVIEWS).select(
        *LOG_POSITION, *VIEW_COLUMNS
    )
    on_time_views = assign_open_windows(
        with_stream_time(views, drop_copies=True), windows
    )
    on_time_views = materialize(on_time_views.drop(*LOG_POSITION, "stream_time"))
    rankings = rank_pages(
        with_profile_asof(on_time_views, read_dataset(spark, data_dir, USER_CHANGES)),
        windows,
        depth,
    )
    return OutputDirectory(spark, output_dir).publish(
        "top_pages", windows.with_end(rankings)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def top_pages_late_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish the inserts and updates that correct published rankings for late views.

    Only rankings that missed a view are recomputed, both with and without the late views.
    """
    views = read_dataset(spark, data_dir, PAGEVIEWS).select(
        *LOG_POSITION, *VIEW_COLUMNS
    )
    enriched_views = with_stream_time(views).drop(*LOG_POSITION)
    enriched_views = materialize(
        enrich_views(enriched_views, read_user_genders(spark, data_dir), log=views)
    )
    late_views = windows.span(enriched_views.filter(windows_missed(windows) > 0))
    missed_spans = clip_spans(late_views, last=windows.first_open("stream_time") - 1)
    affected_windows = materialize(
        get_affected_windows(missed_spans, windows, ["gender"])
    )

    def diff_rankings(view_spans: DataFrame, windows: Windows, depth: int) -> DataFrame:
        return diff_tables(
            *rank_on_time_and_complete(view_spans, windows, depth), RANK_KEY
        )

    corrections = rerank(
        windows.span(enriched_views), affected_windows, windows, depth, diff_rankings
    )
    return OutputDirectory(spark, output_dir).publish(
        "corrections", windows.with_end(corrections)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def top_pages_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
    lookback: int = HOUR,
) -> DataFrame:
    """Incrementally refresh a stored ranking table with newly arrived views.

    A view is new if it arrived within ``lookback`` seconds of the latest arrival, or at any time since the
    previous refresh. If the table doesn't exist, it is initialized from the older views. Only windows
    containing a new view are reranked; their rows are flagged as ``refreshed`` in the result.
    """
    table = KeyedTable(
        OutputDirectory(spark, output_dir).table("rankings", by_hour("window_start")),
        RANK_KEY,
    )
    view_log = read_dataset(spark, data_dir, PAGEVIEWS)
    arrival_micros = unix_micros("arrived_at")
    max_arrival_micros = view_log.agg(F.max(arrival_micros)).first()[0] or 0
    cutoff_micros = max_arrival_micros - lookback * MICROS_PER_SECOND + 1
    if table.exists():
        cutoff_micros = min(cutoff_micros, table.changelog.note("merged_before"))
    is_new = col("arrived_at") >= instant(cutoff_micros)
    views = windows.span(
        enrich_views(
            view_log,
            materialize(read_user_genders(spark, data_dir)),
            log=view_log.filter(is_new),
        )
    )
    if not table.exists():
        table.upsert(
            rank_pages(views.filter(~is_new), windows, depth),
            merged_before=cutoff_micros,
        )

    affected_windows = materialize(
        get_affected_windows(windows.span(view_log.filter(is_new)), windows)
    )
    replace_rankings(
        table,
        affected_windows,
        rerank(views, affected_windows, windows, depth),
        merged_before=max_arrival_micros,
    )
    flagged_rankings = lookup(
        table.read(),
        affected_windows.withColumn("refreshed", lit(True)),
        ["window_start"],
    )
    return materialize(
        with_utc_ntz_timestamps(
            windows.with_end(flagged_rankings.fillna({"refreshed": False}))
        )
    )


@job
def top_pages_trailing_hour(
    spark: SparkSession, data_dir: str, depth: int = DEPTH
) -> DataFrame:
    """Return the top pages per gender in one-hour windows sliding every minute, with exact distinct user counts."""
    views = TRAILING_HOURS.span(read_views_with_gender(spark, data_dir))
    ranked = materialize(rank_by_view_time(views, TRAILING_HOURS, depth))
    return with_utc_ntz_timestamps(
        TRAILING_HOURS.with_end(with_user_counts(ranked, views, TRAILING_HOURS))
    )


@job
def top_pages_daily_events(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = TRAILING_DAYS,
    depth: int = DEPTH,
) -> DataFrame:
    """Rank pages from a generic event log, using the customer's market segment in place of gender.

    The page ID comes from the integer ``k`` in the event's JSON properties, and the view time is the event's
    value multiplied by 100 and rounded. Each is null if its source is missing or invalid.
    """
    properties = from_json("props", "k BIGINT", {"allowSingleQuotes": "false"})
    scaled_value = F.round(col("value") * 100)
    views = (
        read_dataset(spark, data_dir, EVENTS)
        .filter(isnotnull("ts"))
        .select(
            "ts",
            col("user_id").alias("userid"),
            concat(lit("Page_"), properties["k"]).alias("pageid"),
            when(scaled_value < 2.0**63, scaled_value.try_cast("long")).alias(
                "viewtime"
            ),
        )
    )
    users = read_dataset(spark, data_dir, CUSTOMERS).toDF("userid", "gender")
    return with_utc_ntz_timestamps(
        windows.with_end(
            rank_pages(windows.span(enrich_views(views, users)), windows, depth)
        )
    )


@job
def top_pages_by_reach(
    spark: SparkSession,
    data_dir: str,
    windows: Windows = HOPPING_WINDOWS,
    depth: int = DEPTH,
) -> DataFrame:
    """Return the top pages by distinct user count per window and region, breaking ties by view time."""
    regions = get_current_profiles(
        read_dataset(spark, data_dir, USER_CHANGES), ["regionid"]
    )
    views = windows.span(
        enrich_views(read_dataset(spark, data_dir, PAGEVIEWS), regions)
    )
    totals = page_totals(
        views,
        windows,
        "regionid",
        TopKPruner(["regionid"], "pageid", "usercount", depth),
    )
    totals = totals.select(
        "window_start", "regionid", "pageid", "usercount", "totalviewtime"
    )
    rankings = top_k(
        totals,
        ["window_start", "regionid"],
        [desc("usercount"), *view_time_order()],
        depth,
    )
    return with_utc_ntz_timestamps(windows.with_end(rankings))


@job
def top_pages_by_interest(
    spark: SparkSession, data_dir: str, period: int = MINUTE, depth: int = DEPTH
) -> DataFrame:
    """Return the top pages per minute and declared user interest.

    Views are pre-aggregated by user, page and minute before interests are exploded.
    """
    profiles = get_current_profiles(
        read_dataset(spark, data_dir, USER_CHANGES), ["interests"]
    )
    profiles = profiles.withColumn(
        "interests", array_distinct(array_compact("interests"))
    )
    user_page_totals = (
        read_dataset(spark, data_dir, PAGEVIEWS)
        .filter(isnotnull("userid"))
        .groupBy(
            truncate_timestamp("ts", period).alias("window_start"), "pageid", "userid"
        )
        .agg(F.sum("viewtime").alias("viewtime"))
    )
    totals = (
        lookup(user_page_totals, profiles, ["userid"], "inner")
        .withColumn("interest", explode("interests"))
        .groupBy("window_start", "interest", "pageid")
        .agg(
            F.sum("viewtime").alias("totalviewtime"),
            count("*").cast("int").alias("usercount"),
        )
    )
    return with_utc_ntz_timestamps(
        top_k(totals, ["window_start", "interest"], view_time_order(), depth)
    )


@job
def top_k_per_group(
    spark: SparkSession, data_dir: str, depth: int = DEPTH
) -> DataFrame:
    """Return the top pages per gender over the entire log, without windowing."""
    totals = (
        read_views_with_gender(spark, data_dir)
        .groupBy("gender", "pageid")
        .agg(
            F.sum("viewtime").alias("totalviewtime"),
            count_distinct("userid").alias("usercount"),
        )
    )
    return top_k(totals, ["gender"], view_time_order(), depth)
