"""Station jobs: activity, routes, network analysis and rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import network, rebalancing, stations
from spokewise.policy import CleaningRules
from spokewise.sources.tables import read_table, read_trips


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and bikes per station, including unused and unlisted stations."""
    return stations.compute_activity(
        read_trips(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's name history so that reports do not split a renamed station."""
    return stations.build_name_history(read_trips(spark, data_dir))


def nearest_station_fill(
    spark: SparkSession, data_dir: str, within_m: float = stations.WALKING_DISTANCE_M
) -> DataFrame:
    """Assign the nearest station to rides with no start station so station metrics include them."""
    rides = read_table(spark, data_dir, "rides").filter(
        F.col("start_station_name").isNull()
    )
    ride_starts = rides.select("ride_id", "started_at", "start_lat", "start_lng")
    stations_df = read_table(spark, data_dir, "stations")
    return stations.with_nearest_station(
        ride_starts, stations_df, "start_lat", "start_lng", within_m
    )


def top_routes_by_season(
    spark: SparkSession, data_dir: str, routes: int = stations.TOP_ROUTES
) -> DataFrame:
    """Return the busiest routes per season, with their share and typical duration."""
    stations_df = read_table(spark, data_dir, "stations")
    return stations.find_top_routes(read_trips(spark, data_dir), stations_df, routes)


def station_hourly_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's hourly net flow to show when it needs restocking."""
    return stations.compute_hourly_imbalance(read_trips(spark, data_dir))


def station_rebalancing_plan(
    spark: SparkSession, data_dir: str, max_detour: float = rebalancing.MAX_DETOUR
) -> DataFrame:
    """Plan short truck moves for each date that restore the start-of-day bike distribution."""
    stations_df = read_table(spark, data_dir, "stations")
    return rebalancing.plan_moves(read_trips(spark, data_dir), stations_df, max_detour)


def station_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = network.DAMPING
) -> DataFrame:
    """Rank stations by PageRank on the trip graph to show where bikes accumulate over time."""
    return network.compute_pagerank(read_trips(spark, data_dir), damping)


def station_catchment_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations that mostly exchange bikes with one another into service zones."""
    return network.find_catchment_zones(read_trips(spark, data_dir))


def fastest_paths_from_hub(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Find shortest paths from the busiest station over observed routes, by typical ride time."""
    return network.find_shortest_paths_from_hub(read_trips(spark, data_dir), rules)
