"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.profiles import get_current_profiles, enrich_views
from viewtide.schemas import PAGEVIEWS, USER_CHANGES
from viewtide.sources.logs import read_dataset

VIEW_COLUMNS = ("ts", "userid", "pageid", "viewtime")


def read_user_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``gender`` of every user."""
    return get_current_profiles(read_dataset(spark, data_dir, USER_CHANGES))


def read_views_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored views, enriched with the user's current ``gender`` (null if unknown)."""
    return enrich_views(
        read_dataset(spark, data_dir, PAGEVIEWS), read_user_genders(spark, data_dir)
    )
