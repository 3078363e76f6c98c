"""Classify riders as customers or subscribers from trip features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import labels, alias_columns, pricing
from spokewise.functions.numbers import total
from spokewise.models.scorecard import (
    UNTRAINED,
    Scorecard,
    Feature,
    bucketize_log_scale,
    feature_level_columns,
    encode_categorical,
    build_rider_and_time_features,
)
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.measures import Measures
from spokewise.scaling.ordered import apply_to_groups


def is_labelled() -> Column:
    """Return whether the user type is one of the two known types; never null."""
    return F.col("usertype").isin(*labels.USER_TYPES).eqNullSafe(True)


def fit(trips: DataFrame) -> Scorecard:
    """Train on the labelled trips. Return ``UNTRAINED`` unless both classes are present."""
    features = _build_features()
    label = pricing.is_customer().cast("double").alias("label")
    training_df = trips.filter(is_labelled()).groupBy(
        *feature_level_columns(features), label
    )
    training_df = materialize(training_df.agg(F.count("*").alias("weight")))
    (has_both_classes,) = training_df.agg(F.min("label") < F.max("label")).first()
    if not has_both_classes:
        return UNTRAINED
    return Scorecard.fit(
        training_df, features, LogisticRegression(weightCol="weight", regParam=1e-3)
    )


def predict(model: Scorecard, trips: DataFrame) -> DataFrame:
    """Add ``customer_probability``. The user type is not used as a feature."""
    return trips.withColumn(
        "customer_probability", 1 / (1 + F.exp(-model.score(_build_features())))
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and accuracy over the scored trips that have a label."""
    probability, customers, subscribers = map(
        F.col, ("probability", "customers", "subscribers")
    )
    score_counts = (
        predictions.filter(is_labelled() & F.col("customer_probability").isNotNull())
        .groupBy(F.col("customer_probability").alias("probability"))
        .agg(
            *alias_columns(
                customers=F.count_if(pricing.is_customer()),
                subscribers=F.count_if(pricing.is_subscriber()),
            )
        )
    )
    cumulative_subscribers = Measures(below=(F.sum, subscribers))
    score_counts = apply_to_groups(
        materialize(score_counts.withColumn("curve", F.lit(1))),
        "curve",
        lambda df, groups: groups.fold_earlier(
            df, ["probability"], cumulative_subscribers
        ),
    )
    outranked_subscribers = F.coalesce("below", F.lit(0)) + subscribers / 2
    num_correct = F.when(probability >= 0.5, customers).otherwise(subscribers)
    return score_counts.withColumn("outranked", outranked_subscribers).agg(
        *alias_columns(
            test_trips=total(customers + subscribers),
            area_under_roc=F.try_divide(
                F.sum(customers * F.col("outranked")),
                F.sum(customers) * 1.0 * F.sum(subscribers),
            ),
            accuracy=F.sum(num_correct) / F.sum(customers + subscribers),
        )
    )


def _build_features() -> dict[str, Feature]:
    return {
        "duration": bucketize_log_scale("tripduration", 180, 18_000, bands=13),
        "same_station": encode_categorical(
            F.col("from_station_id") == F.col("to_station_id"), [True, False]
        ),
        **build_rider_and_time_features(),
    }
