"""Streaming activity jobs: sessions, heavy-user alerts, trending pages, traffic spikes and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtide.functions.time import (
    HOUR,
    MINUTE,
    truncate_timestamp,
    with_utc_ntz_timestamps,
)
from viewtide.operators.ranking import DEPTH
from viewtide.operators.trends import (
    DECAY_FACTOR,
    rank_by_audience_growth,
    build_period_pair_windows,
)
from viewtide.operators.visits import SESSION_GAP, identified
from viewtide.operators.windows import (
    HOPPING_WINDOWS,
    MINUTE_WINDOWS,
    Windows,
    aggregate_by_window,
)
from viewtide.plans._inputs import VIEW_COLUMNS
from viewtide.plans._job import job
from viewtide.schemas import LOG_POSITION, PAGEVIEWS
from viewtide.streaming.closing import WindowCloseBuffer
from viewtide.streaming.joins import CurrentGenderEnricher
from viewtide.streaming.keyed import publish_sessions, publish_spike_scores
from viewtide.streaming.runs import StreamRun
from viewtide.streaming.upserts import track_frequent_pages


@job
def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Sessionize each user's views and publish each session after ``gap`` seconds of inactivity."""
    run = run or StreamRun(spark)
    return publish_sessions(run.stream(data_dir, PAGEVIEWS), run, gap)


@job
def heavy_user_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = HOPPING_WINDOWS,
    min_views: int = 10,
) -> DataFrame:
    """Flag users with at least ``min_views`` views in a window, since they may distort the rankings.

    Records are deduplicated, so redelivery never triggers an alert.
    """
    run = run or StreamRun(spark)

    def build_alerts(closed_views: DataFrame) -> DataFrame:
        sums = {"views": lit(1), "totalviewtime": col("viewtime")}
        totals = aggregate_by_window(
            closed_views.distinct(), windows, ["userid"], sums, ("pagecount", "pageid")
        )
        heavy_users = totals.filter(col("views") >= min_views)
        return windows.with_end(
            heavy_users.select(
                "window_start", "userid", "views", "pagecount", "totalviewtime"
            )
        )

    views = run.stream(data_dir, PAGEVIEWS).select(*LOG_POSITION, *VIEW_COLUMNS)
    return WindowCloseBuffer(run, windows).publish(
        views, "alerts", build_alerts, keep=lambda df: df.dropna(subset="userid")
    )


@job
def trending_pages_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    period: int = MINUTE,
    grace: int = 0,
    depth: int = DEPTH,
) -> DataFrame:
    """Publish each period's top pages by audience growth over the previous period (one minute by default)."""
    run = run or StreamRun(spark)
    pair_windows = build_period_pair_windows(period, grace)
    views = run.stream(data_dir, PAGEVIEWS).select(
        "ts", "userid", "pageid", pair_windows.last("ts").alias("period")
    )
    window_buffer = WindowCloseBuffer(run, pair_windows)
    return window_buffer.publish(
        views,
        "trending",
        lambda closed_views: rank_by_audience_growth(closed_views, pair_windows, depth),
        keep=identified,
    )


@job
def page_spike_scores_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    windows: Windows = MINUTE_WINDOWS,
    fade: float = DECAY_FACTOR,
) -> DataFrame:
    """Score each page's views per window (one minute by default) against its EWMA baseline to detect spikes."""
    run = run or StreamRun(spark)
    return publish_spike_scores(run.stream(data_dir, PAGEVIEWS), run, windows, fade)


@job
def heavy_hitter_pages_stream(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun | None = None,
    share: float = 0.01,
) -> DataFrame:
    """Track the pages with at least ``share`` of a gender's views in each hour, in fixed memory."""
    run = run or StreamRun(spark)
    gender_enricher = CurrentGenderEnricher(spark, data_dir)
    for views in run.feed(data_dir, PAGEVIEWS, "arrived_at"):
        hourly_views = views.select(
            "ts", "userid", "pageid", truncate_timestamp("ts", HOUR).alias("hour_start")
        )
        heavy_hitters = track_frequent_pages(
            hourly_views, run, ["hour_start", "gender"], share, gender_enricher
        )
    return with_utc_ntz_timestamps(heavy_hitters)
