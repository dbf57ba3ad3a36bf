"""Forecast a page's views in the next minute from its moving averages over the preceding minutes."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit

from viewtide.functions.time import MINUTE, period_index

# Each feature is the page's mean views over this many minutes.
FEATURE_WINDOWS = {f"mean_of_{minutes}": minutes for minutes in (1, 3, 10, 60)}


def build_traffic_examples(views: DataFrame) -> DataFrame:
    """Build the features and ``views`` label for each page and ``minute`` that follows a minute with views.

    Windows run over one row per page and minute, so their size doesn't depend on traffic volume.
    """
    counts = (
        views.filter(isnotnull("pageid"))
        .groupBy("pageid", period_index("ts", MINUTE).alias("past"))
        .count()
    )
    page_window = Window.partitionBy("pageid").orderBy("past")
    moving_averages = [
        (F.sum("count").over(page_window.rangeBetween(1 - minutes, 0)) / minutes).alias(
            name
        )
        for name, minutes in FEATURE_WINDOWS.items()
    ]
    return counts.select(
        (col("past") + 1).alias("minute"),
        "pageid",
        col("count").alias("previous_views"),
        coalesce(F.sum("count").over(page_window.rangeBetween(1, 1)), lit(0)).alias(
            "views"
        ),
        *moving_averages,
    )


def fit_forecast(examples: DataFrame) -> DataFrame:
    """Fit a linear regression and return one row with its ``intercept`` and a weight per feature.

    With no training examples, the model predicts the previous minute's views.
    """
    intercept = 0.0
    weights = [float(minutes == 1) for minutes in FEATURE_WINDOWS.values()]
    if not examples.isEmpty():
        training_df = VectorAssembler(
            inputCols=list(FEATURE_WINDOWS), outputCol="features"
        ).transform(examples)
        model = LinearRegression(labelCol="views", solver="normal", regParam=1e-6).fit(
            training_df
        )
        intercept = model.intercept
        weights = model.coefficients.tolist()
    params = {"intercept": intercept, **dict(zip(FEATURE_WINDOWS, weights))}
    return examples.sparkSession.range(0, 1, numPartitions=1).select(
        *[lit(v).alias(n) for n, v in params.items()]
    )


def forecast(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` view count, clipped at zero."""
    params = model.first()
    prediction = sum(
        (params[name] * col(name) for name in FEATURE_WINDOWS), lit(params.intercept)
    )
    return examples.withColumn("predicted", greatest(prediction, lit(0.0)))
