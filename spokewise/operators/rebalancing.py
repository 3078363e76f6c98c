"""Plan truck moves that restore each station's start-of-day bike count.

Spark aggregates the trips to one surplus per date and station. Dates are then planned in
parallel, each from at most one row per listed station, regardless of trip volume.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import calendar, geo
from spokewise.operators import transport
from spokewise.operators.stations import (
    ROUTE_KEY,
    filter_valid_coordinates,
    to_station_events,
)
from spokewise.scaling.joins import broadcast_if_small

# Pickle the planner by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)

MAX_DETOUR = 1.2
_MOVES_SCHEMA = "plan_date date, from_station_id bigint, to_station_id bigint, bikes bigint, angle double"


def compute_daily_surplus(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per start date and station.

    Only trips between stations with valid coordinates are counted.
    """
    coordinates = broadcast_if_small(
        filter_valid_coordinates(stations).select("station_id", "latitude", "longitude")
    )
    for join_key in ROUTE_KEY:
        trips = trips.join(
            coordinates.withColumnRenamed("station_id", join_key), join_key, "left_semi"
        )
    return (
        to_station_events(trips)
        .groupBy(calendar.date_of("starttime").alias("plan_date"), "station_id")
        .agg(F.sum(F.when(F.col("departs"), -1).otherwise(1)).alias("surplus"))
        .filter(F.col("surplus") != 0)
        .join(coordinates, "station_id")
    )


def plan_moves(
    trips: DataFrame, stations: DataFrame, max_detour: float = MAX_DETOUR
) -> DataFrame:
    """Plan moves that clear every surplus within ``max_detour`` times the optimal bike-kilometres."""
    if max_detour < 1:
        raise InputError("no plan is shorter than the shortest one")
    # The input is small but compute-heavy, so set the partition count explicitly, not by data size.
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    moves = (
        compute_daily_surplus(trips, stations)
        .repartition(num_partitions, "plan_date")
        .groupBy("plan_date")
        .applyInArrow(
            lambda daily_surplus: transport.plan_day(daily_surplus, max_detour),
            _MOVES_SCHEMA,
        )
    )
    distance_km = F.col("angle") * (geo.EARTH_RADIUS_M / 1000)
    return moves.withColumn("distance_km", distance_km).drop("angle")
