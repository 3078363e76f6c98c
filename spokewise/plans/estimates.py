"""Approximate queries for very large archives, using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import estimates, sampling
from spokewise.policy import FleetPolicy
from spokewise.sources.outputs import resolve_output_dir, publishing
from spokewise.sources.tables import get_row_position_columns, read_trips


def approx_active_bikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct bikes departing each station per month, per year and overall.

    Writes ``monthly_bike_sketches``, which can be merged later to estimate any range of months.
    """
    sketches = estimates.monthly_bike_sketches(read_trips(spark, data_dir))
    with publishing(
        spark, resolve_output_dir(spark, output_dir, "active-bikes")
    ) as outputs:
        outputs.write_parquet("monthly_bike_sketches", sketches)
    return estimates.active_bikes(outputs.read("monthly_bike_sketches"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per month and payer, showing tails a mean would hide."""
    return estimates.estimate_duration_percentiles(read_trips(spark, data_dir))


def approx_bike_categories(
    spark: SparkSession, data_dir: str, fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Assign each bike a load category using approximate quartiles."""
    return estimates.estimate_load_categories(read_trips(spark, data_dir), fleet)


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = estimates.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter routes by share of all trips, with approximate counts."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir), min_share)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible weighted sample of trips covering every season and payer stratum."""
    columns = ("trip_id", "starttime", "stoptime", "bikeid", "usertype")
    trips = read_trips(spark, data_dir, columns)
    position_columns = get_row_position_columns(trips)
    sampled_trips = sampling.sample_by_season_and_payer(
        trips.select(*columns, *position_columns), one_in, seed, bool(position_columns)
    )
    return sampled_trips.drop("usertype", "file_name", "row_index")
