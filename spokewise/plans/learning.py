"""Jobs that train models on trip data, evaluate them on later years and save them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.numbers import finite_or_null
from spokewise.models import (
    clusters,
    forecasts,
    indices,
    price_response,
    profit_regression,
    rider_type,
    trip_duration,
)
from spokewise.models.scorecard import Scorecard
from spokewise.operators import cleaning, demand
from spokewise.policy import CleaningRules, FleetPolicy, PricingAssumptions, Tariff
from spokewise.sources.outputs import (
    Outputs,
    get_current_outputs,
    resolve_output_dir,
    publishing,
)
from spokewise.sources.tables import find_table, read_table, read_trips

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"


def seasonal_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit month and weekday demand indices, detrended for year-over-year growth."""
    return indices.index_table(demand.count_daily_trips(read_trips(spark, data_dir)))


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = forecasts.FORECAST_YEAR,
) -> DataFrame:
    """Forecast a year's daily trips from earlier years and write ``forecast`` and ``errors``."""
    forecast = forecasts.daily_forecast(read_trips(spark, data_dir), year)
    return _publish_forecast(
        forecast, "trips", resolve_output_dir(spark, output_dir, "daily-forecast")
    )


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = forecasts.FORECAST_YEAR,
) -> DataFrame:
    """Forecast each station's monthly departures and write ``forecast`` and ``errors``."""
    forecast = forecasts.station_forecast(read_trips(spark, data_dir), year)
    resolved_dir = resolve_output_dir(spark, output_dir, "station-forecast")
    return _publish_forecast(forecast, "departures", resolved_dir)


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_year: int = forecasts.FORECAST_YEAR,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Train a trip duration model and impute missing durations.

    Trains on plausible trips before ``test_year``. Returns predictions for later plausible trips
    (role 'test') and all trips with no duration ('fill'). Writes these, the model and ``errors``.
    """
    trips = read_trips(spark, data_dir)
    stations = read_table(spark, data_dir, "stations")
    duration = finite_or_null("tripduration")
    is_training_period = _starts_before(test_year)
    is_plausible = cleaning.is_plausible("tripduration", rules)
    training_trips = trips.filter(is_plausible & is_training_period & (duration > 0))
    model = trip_duration.fit(training_trips, stations)

    trips_to_score = trips.filter(
        (is_plausible & ~is_training_period) | duration.isNull()
    )
    scored_trips = trip_duration.predict(model, trips_to_score, stations).select(
        "trip_id",
        "starttime",
        "from_station_id",
        "to_station_id",
        _role(duration.isNotNull()),
        duration.alias("actual_seconds"),
        "predicted_seconds",
    )
    with publishing(
        spark, resolve_output_dir(spark, output_dir, "duration-model")
    ) as outputs:
        outputs.write_text(MODEL_FILE, model.to_json())
        outputs.write_parquet("scored_trips", scored_trips)
        _write_and_log_summary(
            outputs,
            "errors",
            trip_duration.errors(outputs.read("scored_trips"), training_trips),
        )
    return outputs.read("scored_trips")


def rider_type_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_year: int = forecasts.FORECAST_YEAR,
) -> DataFrame:
    """Train a customer vs. subscriber classifier and score trips with an unknown user type.

    Trains on labelled trips before ``test_year``. Returns predictions for later labelled trips
    (role 'test') and all unlabelled trips ('fill'). Writes these, the model and ``quality``.
    """
    trips = read_trips(spark, data_dir)
    is_training_period = _starts_before(test_year)
    is_labelled = rider_type.is_labelled()
    model = rider_type.fit(trips.filter(is_training_period))
    scored_trips = rider_type.predict(
        model, trips.filter(~is_training_period | ~is_labelled)
    ).select(
        "trip_id",
        "starttime",
        "bikeid",
        "usertype",
        _role(is_labelled),
        "customer_probability",
    )
    with publishing(
        spark, resolve_output_dir(spark, output_dir, "rider-type-model")
    ) as outputs:
        outputs.write_text(MODEL_FILE, model.to_json())
        outputs.write_parquet("scored_trips", scored_trips)
        _write_and_log_summary(
            outputs, "quality", rider_type.quality(outputs.read("scored_trips"))
        )
    return outputs.read("scored_trips")


def load_model(spark: SparkSession, output_dir: str) -> Scorecard:
    """Load the latest model published by the duration or rider type job, to score new trips."""
    return Scorecard.from_json(
        get_current_outputs(spark, output_dir).read_text(MODEL_FILE)
    )


def bike_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster bikes by usage profile and write the centroids to ``centres``."""
    clustering = clusters.cluster_bikes(read_trips(spark, data_dir), num_clusters, seed)
    return _publish_clusters(
        clustering, resolve_output_dir(spark, output_dir, "bike-clusters")
    )


def station_rhythm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster stations by weekday traffic profile and write the centroids to ``centres``."""
    clustering = clusters.cluster_stations(
        read_trips(spark, data_dir), num_clusters, seed
    )
    return _publish_clusters(
        clustering, resolve_output_dir(spark, output_dir, "station-clusters")
    )


def bike_profit_regression(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Regress bike profit on load, time in service, trip length and subscriber share."""
    return profit_regression.fit_profit_regression(
        read_trips(spark, data_dir), tariff, fleet
    )


def dynamic_price_recommendation(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    assumptions: PricingAssumptions = PricingAssumptions(),
    use_trial: bool = True,
) -> DataFrame:
    """Recommend fare multipliers by season, weekday and time of day from price elasticities.

    Baseline demand comes from the archive. Elasticities are estimated from tariff changes, and from
    a price trial if available and enabled. Slots without evidence are flagged and keep their fare.
    """
    trips = read_trips(spark, data_dir)
    fare_plans = read_table(spark, data_dir, "fare_plans")
    estimates = price_response.estimate_elasticities(trips, tariff, assumptions)
    if use_trial and find_table(spark, data_dir, "trial_periods"):
        trial_estimates = _estimate_trial_elasticities(
            spark, data_dir, tariff, assumptions
        )
        estimates = price_response.merge_trial_estimates(estimates, trial_estimates)
    return price_response.recommend_multipliers(
        estimates, fare_plans, tariff, assumptions
    )


def price_trial_elasticities(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    assumptions: PricingAssumptions = PricingAssumptions(),
) -> DataFrame:
    """Estimate price elasticity by season, day and time from a randomized fare trial."""
    return price_response.label_estimates(
        _estimate_trial_elasticities(spark, data_dir, tariff, assumptions)
    )


def _estimate_trial_elasticities(
    spark: SparkSession, data_dir: str, tariff: Tariff, assumptions: PricingAssumptions
) -> DataFrame:
    periods, trips = (
        read_table(spark, data_dir, f"trial_{name}") for name in ("periods", "trips")
    )
    return price_response.estimate_trial_elasticities(
        periods, trips, tariff, assumptions
    )


def _starts_before(year: int) -> Column:
    return F.col("starttime") < F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def _role(is_labelled: Column) -> Column:
    return F.when(is_labelled, "test").otherwise("fill").alias("role")


def _write_and_log_summary(outputs: Outputs, name: str, metrics: DataFrame) -> None:
    for row in outputs.write_summary(name, metrics):
        log.info("%s: %s", name, row.asDict())


def _publish_forecast(
    forecast: DataFrame, target_name: str, output_dir: str
) -> DataFrame:
    with publishing(forecast.sparkSession, output_dir) as outputs:
        outputs.write_parquet("forecast", forecast)
        _write_and_log_summary(
            outputs, "errors", forecasts.errors(outputs.read("forecast"), target_name)
        )
    return outputs.read("forecast")


def _publish_clusters(clustering: clusters.Clustering, output_dir: str) -> DataFrame:
    with publishing(clustering.centres.sparkSession, output_dir) as outputs:
        outputs.write_summary("centres", clustering.centres.orderBy("cluster"))
    return clustering.members
