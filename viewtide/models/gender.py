"""Predict a user's gender from their page views with naive Bayes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    struct,
)

from viewtide.operators.lookup import lookup, salted_lookup
from viewtide.sources.tables import OutputDirectory

# Declared genders used as class labels; users with any other value are treated as unlabelled.
LABELS = ("FEMALE", "MALE", "OTHER")
# Pseudo-count per page, split by the site-wide label distribution, so rarely viewed pages carry little weight.
SMOOTHING = 10.0


class GenderModel(NamedTuple):
    """``priors`` holds the user count per label, and ``weights`` each page's log-likelihood ratio per label."""

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, visits: DataFrame, user_labels: DataFrame) -> "GenderModel":
        """Fit on one row per ``userid`` and ``pageid``, using only users with a ``label`` in ``user_labels``."""
        labelled_visits = lookup(visits, user_labels, ["userid"], "inner")
        count_exprs = [count_if(col("label") == label).alias(label) for label in LABELS]
        label_counts = labelled_visits.agg(*count_exprs).first().asDict()
        weights = []
        for label, count in label_counts.items():
            expected = (count + 1) / (sum(label_counts.values()) + len(LABELS))
            observed = (col(label) + SMOOTHING * expected) / (col("users") + SMOOTHING)
            weights.append(log(observed / expected).alias(label))
        page_counts = labelled_visits.groupBy("pageid").agg(
            F.count("*").alias("users"), *count_exprs
        )
        return cls(
            user_labels.agg(*count_exprs), page_counts.select("pageid", *weights)
        )

    def save(self, outputs: OutputDirectory) -> None:
        outputs.publish("gender_priors", self.priors)
        outputs.publish("gender_weights", self.weights)

    @classmethod
    def load(cls, outputs: OutputDirectory) -> "GenderModel":
        return cls(
            outputs.table("gender_priors").read(),
            outputs.table("gender_weights").read(),
        )

    def predict(self, visits: DataFrame) -> DataFrame:
        """Return each user's ``predicted`` label, or the majority class if none of their pages is in the model.

        Episodes of a series are highly correlated, so summed weights are divided by the square root of the known page count.
        """
        damping = sqrt(greatest(F.count(LABELS[0]), lit(1)))
        label_scores = [
            struct(
                (
                    log(lit(num_users)) + coalesce(F.sum(label), lit(0.0)) / damping
                ).alias("score"),
                lit(label).alias("label"),
            )
            for label, num_users in self.priors.first().asDict().items()
            if num_users
        ]
        best_label = (
            array_max(array(*label_scores))["label"]
            if label_scores
            else lit(None).cast("string")
        )
        return (
            salted_lookup(visits, self.weights, "pageid", "userid")
            .groupBy("userid")
            .agg(best_label.alias("predicted"))
        )
