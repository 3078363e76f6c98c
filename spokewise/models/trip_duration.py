"""Predict trip duration from distance, time and rider features.

Effects on duration are multiplicative rather than additive, so the model fits log duration.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import explode_records, geo, labels, alias_columns
from spokewise.models.scorecard import (
    Scorecard,
    Feature,
    bucketize_log_scale,
    feature_level_columns,
    encode_categorical,
    build_rider_and_time_features,
)
from spokewise.operators.stations import (
    join_origin_and_destination,
    filter_valid_coordinates,
)
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.quantiles import exact_quantiles, value_counts


def fit(trips: DataFrame, stations: DataFrame) -> Scorecard:
    """Train the duration model. All trips must have a positive duration."""
    features = _build_features()
    training_df = _with_distance(trips, stations).groupBy(
        *feature_level_columns(features)
    )
    training_df = training_df.agg(
        *alias_columns(label=F.avg(F.log("tripduration")), weight=F.count("*"))
    )
    estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    return Scorecard.fit(materialize(training_df), features, estimator)


def predict(model: Scorecard, trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``. Neither the stop time nor the duration is used as a feature."""
    predicted_seconds = F.exp(model.score(_build_features())).alias("predicted_seconds")
    return _with_distance(trips, stations).select(*trips.columns, predicted_seconds)


def errors(predictions: DataFrame, training_trips: DataFrame) -> DataFrame:
    """Evaluate the model and a training-median baseline on rows that have ``actual_seconds``."""
    duration_counts = value_counts(
        training_trips, [F.lit("all").alias("trips")], F.col("tripduration")
    )
    median = (
        exact_quantiles(duration_counts, ["trips"], {"median": 0.5})
        .agg(F.max("median"))
        .scalar()
    )

    def build_error_record(method: str, prediction_column: str) -> dict[str, Column]:
        ratio = F.col(prediction_column) / F.col("actual_seconds")
        return {"method": F.lit(method), "miss": F.abs(F.log(ratio))}

    log_errors = predictions.withColumn("median_seconds", median).select(
        explode_records(
            build_error_record("model", "predicted_seconds"),
            build_error_record("baseline", "median_seconds"),
        )
    )
    return log_errors.groupBy("method").agg(
        *alias_columns(
            test_trips=F.count("miss"), mean_absolute_log_error=F.avg("miss")
        )
    )


def _build_features() -> dict[str, Feature]:
    # Round trips get their own bucket because zero distance does not reflect how far they went.
    is_round_trip = F.col("from_station_id") == F.col("to_station_id")
    return {
        "distance": bucketize_log_scale("distance_m", 100, 20_000, bands=24).unless(
            is_round_trip
        ),
        "usertype": encode_categorical("usertype", list(labels.USER_TYPES)),
        **build_rider_and_time_features(),
    }


def _with_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    coordinates = filter_valid_coordinates(stations).select(
        "station_id", *alias_columns(lat="latitude", lng="longitude")
    )
    distance = geo.distance_m("from_lat", "from_lng", "to_lat", "to_lng")
    return join_origin_and_destination(trips, coordinates).withColumn(
        "distance_m", distance
    )
