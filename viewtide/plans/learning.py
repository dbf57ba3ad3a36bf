"""Jobs that train a model on page views, save it, score with the saved model, and report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from viewtide.functions.time import MINUTE, period_start, to_utc_ntz
from viewtide.models.gender import LABELS, GenderModel
from viewtide.models.recommendations import (
    get_first_views,
    fit_candidate_lists,
    hold_out_latest,
    recommend,
)
from viewtide.models.segments import fit_segments, build_user_vectors
from viewtide.models.traffic import fit_forecast, forecast, build_traffic_examples
from viewtide.operators.changelog import project_values, to_table
from viewtide.operators.profiles import with_profile
from viewtide.operators.ranking import DEPTH
from viewtide.plans._job import job, scale_partitions_by
from viewtide.schemas import PAGEVIEWS, USER_CHANGES
from viewtide.sources.logs import read_dataset
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.workspace import materialize


@job
def estimate_missing_gender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every: int = 5,
) -> DataFrame:
    """Predict gender from viewing history, so that users without one can be counted in the rankings by gender.

    Labelled users whose profile offset is divisible by ``test_every`` are held out to measure accuracy.
    The ``predicted`` gender is stored separately from the declared ``label``.
    """
    outputs = OutputDirectory(spark, output_dir)
    views = read_dataset(spark, data_dir, PAGEVIEWS).filter(isnotnull("userid"))
    user_pages = materialize(views.select("userid", "pageid").distinct())
    changes = project_values(
        read_dataset(spark, data_dir, USER_CHANGES).drop("ts"), ["gender"]
    )
    label = when(col("gender").isin(*LABELS), col("gender"))
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("log_offset") % test_every == 0, "test")
        .otherwise("train")
    )
    users = with_profile(
        user_pages.select("userid").distinct(),
        to_table(changes, ["userid"], ["log_offset"]),
    )
    users = materialize(
        users.select("userid", split.alias("role"), label.alias("label"))
    )

    GenderModel.fit(user_pages, users.filter(col("role") == "train")).save(outputs)
    predictions = outputs.publish(
        "gender_estimates",
        users.join(GenderModel.load(outputs).predict(user_pages), "userid"),
    )
    accuracy = avg(col("predicted").eqNullSafe(col("label")).cast("int"))
    test_predictions = predictions.filter(col("role") == "test")
    outputs.publish(
        "report",
        test_predictions.agg(
            count("*").alias("test_users"), accuracy.alias("accuracy")
        ),
    )
    return predictions


@job
@scale_partitions_by(PAGEVIEWS)
def audience_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Cluster users into audience segments by viewing history, as another dimension for the page rankings."""
    outputs = OutputDirectory(spark, output_dir)
    vectors = materialize(build_user_vectors(read_dataset(spark, data_dir, PAGEVIEWS)))
    return outputs.publish(
        "segments", fit_segments(vectors, outputs.table("segment_centres"), segments)
    )


@job
@scale_partitions_by(PAGEVIEWS)
def page_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = DEPTH,
    min_pages: int = 5,
) -> DataFrame:
    """Train a recommender and rank unseen pages for each user.

    For users with at least ``min_pages`` pages, the page with the latest first view is excluded from
    training (``held_out``) and used to measure the hit rate.
    """
    outputs = OutputDirectory(spark, output_dir)
    training, held_out = hold_out_latest(
        materialize(get_first_views(read_dataset(spark, data_dir, PAGEVIEWS))),
        min_pages,
    )
    candidate_lists = outputs.publish("page_lists", fit_candidate_lists(training))
    recommendations = outputs.publish(
        "recommendations",
        recommend(training, candidate_lists, depth).join(held_out, "userid", "left"),
    )
    test_user_count = count_distinct("userid")
    hit_count = count_if(col("pageid") == col("held_out"))
    metrics = test_user_count.alias("test_users"), try_divide(
        hit_count, test_user_count
    ).alias("hit_rate")
    outputs.publish(
        "report", recommendations.filter(isnotnull("held_out")).agg(*metrics)
    )
    return recommendations


@job
def page_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_minutes: int = 60,
) -> DataFrame:
    """Forecast each active page's views one minute ahead, evaluating on the last ``test_minutes`` of the log."""
    outputs = OutputDirectory(spark, output_dir)
    examples = materialize(
        build_traffic_examples(read_dataset(spark, data_dir, PAGEVIEWS))
    )
    # The last examples target the minute after the log ends, so they are excluded from the test set.
    end_minute = lit(examples.agg(F.max("minute")).first()[0]).cast("long")
    model = outputs.publish(
        "forecast_model",
        fit_forecast(examples.filter(col("minute") < end_minute - test_minutes)),
    )
    test_predictions = forecast(
        examples.filter(
            col("minute").between(end_minute - test_minutes, end_minute - 1)
        ),
        model,
    )
    prediction_columns = {
        "squared_error": "predicted",
        "squared_error_of_repeating": "previous_views",
    }
    errors = [
        F.sum((col(column) - col("views")) ** 2).alias(metric)
        for metric, column in prediction_columns.items()
    ]
    outputs.publish("report", test_predictions.agg(*errors))
    window_start = to_utc_ntz(period_start(col("minute"), MINUTE)).alias("window_start")
    return outputs.publish(
        "forecasts",
        test_predictions.select(
            window_start, "pageid", "previous_views", "views", "predicted"
        ),
    )
