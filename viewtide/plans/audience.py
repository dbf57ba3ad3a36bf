"""Audience jobs: gender affinity, reach, sign-up attribution, retention, peak concurrency and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from viewtide.functions.time import (
    HOUR,
    MINUTE,
    truncate_timestamp,
    with_utc_ntz_timestamps,
)
from viewtide.operators.attribution import attribute_signups, get_signup_times
from viewtide.operators.audience import (
    get_active_hours,
    compute_gender_affinity,
    compute_peak_concurrency,
    compute_reach_curve,
    compute_retention,
)
from viewtide.operators.profiles import with_profile
from viewtide.operators.similarity import find_similar_pages
from viewtide.operators.sketches import build_audience_sketch, roll_up_reach
from viewtide.operators.visits import identified
from viewtide.plans._inputs import read_user_genders, read_views_with_gender
from viewtide.plans._job import job
from viewtide.schemas import PAGEVIEWS, USER_CHANGES
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.workspace import materialize


@job
def page_gender_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of a page's audience relative to its site-wide share."""
    page_users = (
        identified(read_dataset(spark, data_dir, PAGEVIEWS))
        .select("pageid", "userid")
        .distinct()
    )
    audience = with_profile(page_users, read_user_genders(spark, data_dir)).filter(
        isnotnull("gender")
    )
    return compute_gender_affinity(materialize(audience))


@job
def page_reach_curve(
    spark: SparkSession, data_dir: str, period: int = MINUTE
) -> DataFrame:
    """Count each page's active, new and cumulative users per period (one minute by default)."""
    return with_utc_ntz_timestamps(
        compute_reach_curve(read_dataset(spark, data_dir, PAGEVIEWS), period)
    )


@job
def signup_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sign-up to the pages the user viewed before registering."""
    signup_times = get_signup_times(read_dataset(spark, data_dir, USER_CHANGES))
    return attribute_signups(read_dataset(spark, data_dir, PAGEVIEWS), signup_times)


@job
def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly retention for user cohorts defined by first-seen hour and gender."""
    active_hours = get_active_hours(read_dataset(spark, data_dir, PAGEVIEWS))
    return with_utc_ntz_timestamps(
        compute_retention(
            with_profile(active_hours, read_user_genders(spark, data_dir))
        )
    )


@job
def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's peak number of concurrent viewers and when it occurred."""
    return with_utc_ntz_timestamps(
        compute_peak_concurrency(read_dataset(spark, data_dir, PAGEVIEWS))
    )


@job
def reach_summary_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact audience sketch per hour, gender and page, then roll up the sketches to estimate reach."""
    summaries = (
        read_views_with_gender(spark, data_dir)
        .filter(isnotnull("userid"))
        .groupBy(truncate_timestamp("ts", HOUR).alias("hour_start"), "gender", "pageid")
        .agg(count("*").alias("views"), build_audience_sketch().alias("audience"))
    )
    outputs = OutputDirectory(spark, output_dir)
    return outputs.publish(
        "reach", roll_up_reach(outputs.publish("audience_summaries", summaries))
    )


@job
def similar_audience_pages(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 20,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Find pairs of pages with similar audiences across the whole catalogue."""
    return find_similar_pages(
        read_dataset(spark, data_dir, PAGEVIEWS), min_users, min_similarity
    )
