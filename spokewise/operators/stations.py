"""Station traffic, name history, route and proximity operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import (
    bitsets,
    calendar,
    explode_records,
    geo,
    labels,
    alias_columns,
)
from spokewise.functions.numbers import finite_or_null, literal_at, indicator, percent
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import broadcast_if_small, join_lookup
from spokewise.scaling.measures import Measures
from spokewise.scaling.quantiles import exact_quantiles, value_counts

ROUTE_KEY = ("from_station_id", "to_station_id")
TOP_ROUTES = 20
WALKING_DISTANCE_M = 300.0
_GRID_CELL_KEY = ("cube_x", "cube_y", "cube_z")


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Return trips with non-null origin and destination station IDs."""
    return trips.filter(
        F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull()
    )


def filter_valid_coordinates(stations: DataFrame) -> DataFrame:
    """Return stations with a valid latitude and longitude."""
    return stations.filter(geo.is_valid_coordinate("latitude", "longitude"))


def join_origin_and_destination(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join station columns as ``from_...`` and ``to_...``; unmatched stations get nulls."""
    stations = broadcast_if_small(stations)
    for prefix in ("from", "to"):
        renamed = stations.toDF(*(f"{prefix}_{name}" for name in stations.columns))
        trips = trips.join(renamed, f"{prefix}_station_id", "left")
    return trips


def to_station_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival events, dropping events with a null station ID."""
    events = explode_records(
        {"station_id": "from_station_id", "departs": F.lit(True)},
        {"station_id": "to_station_id", "departs": F.lit(False)},
    )
    return trips.select("*", events).filter(F.col("station_id").isNotNull())


def station_event_time() -> Column:
    """Return the event timestamp for rows produced by ``to_station_events``."""
    return _departure_or_arrival_value("starttime", "stoptime")


def flow_measures() -> Measures:
    """Return measures that count departures and arrivals using the ``departs`` flag."""
    is_departure = F.col("departs")
    return Measures(
        departures=(F.sum, indicator(is_departure)),
        arrivals=(F.sum, indicator(~is_departure)),
    )


def net_arrivals() -> Column:
    return F.col("arrivals") - F.col("departures")


def compute_activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute traffic and the exact distinct bike count for every station in either input."""
    measures = flow_measures() | Measures(
        bike_bits=(F.bit_or, bitsets.id_bit("bikeid"))
    )
    block_totals = measures.total(
        to_station_events(trips), "station_id", bitsets.id_block("bikeid")
    )
    station_totals = measures.merge(
        block_totals, "station_id", distinct_bikes=bitsets.count_ids("bike_bits")
    )
    return (
        stations.join(station_totals, "station_id", "full")
        .fillna(0, ["departures", "arrivals", "distinct_bikes"])
        .select(
            "station_id",
            "station_name",
            "departures",
            "arrivals",
            (F.col("departures") + F.col("arrivals")).alias("total_activity"),
            net_arrivals().alias("net_arrivals"),
            "distinct_bikes",
        )
    )


def compute_hourly_imbalance(trips: DataFrame) -> DataFrame:
    """Compute each station's 24-hour net arrival profile for weekdays and weekends."""
    event_time = station_event_time()
    group_keys = ["station_id", "is_weekend"]
    measures = flow_measures()
    time_columns = alias_columns(
        is_weekend=calendar.is_weekend(event_time), hour=F.hour(event_time)
    )
    sparse_hourly = measures.total(
        to_station_events(trips), "station_id", *time_columns
    )

    by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*measures.figures)))
    )
    flow = F.try_element_at("by_hour", "hour")
    counts = {name: F.coalesce(flow[name], F.lit(0)) for name in measures.figures}
    dense_hourly = (
        sparse_hourly.groupBy(*group_keys)
        .agg(by_hour.alias("by_hour"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(*group_keys, "hour", *alias_columns(**counts))
    )
    profile_window = Window.partitionBy(*group_keys)
    low_point_window = profile_window.orderBy("running_net", "hour")
    return (
        dense_hourly.withColumn("net_arrivals", net_arrivals())
        .withColumn(
            "running_net", F.sum("net_arrivals").over(profile_window.orderBy("hour"))
        )
        .withColumn("is_low_point", F.row_number().over(low_point_window) == 1)
    )


def build_name_history(trips: DataFrame) -> DataFrame:
    """List each station's names with first and last seen times, and flag the current name."""
    event_time = station_event_time()
    name = F.trim(_departure_or_arrival_value("from_station_name", "to_station_name"))
    history = materialize(
        to_station_events(trips)
        .groupBy("station_id", name.alias("station_name"))
        .agg(
            *alias_columns(
                mentions=F.count("*"),
                first_seen=F.min(event_time),
                last_seen=F.max(event_time),
            )
        )
        .filter(F.col("station_name") != "")
    )
    # Filtering on row_number == 1 lets each task drop the other rows before the shuffle.
    recency_window = Window.partitionBy("station_id").orderBy(
        F.desc("last_seen"), F.desc("mentions"), "station_name"
    )
    current_names = (
        history.withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") == 1)
        .select("station_id", F.col("station_name").alias("current_name"))
    )
    is_current = F.col("station_name") == F.col("current_name")
    return history.join(current_names, "station_id").select(
        *history.columns, is_current.alias("is_current")
    )


def find_top_routes(
    trips: DataFrame, stations: DataFrame, top_n: int = TOP_ROUTES
) -> DataFrame:
    """Return each season's ``top_n`` routes by trip count, computing medians only for those."""
    group_keys = ["season", *ROUTE_KEY]
    route_trips = filter_known_routes(trips).withColumn(
        "season", calendar.season("starttime")
    )
    route_counts = route_trips.groupBy(*group_keys).agg(F.count("*").alias("trips"))
    season_totals = route_counts.groupBy("season").agg(
        F.sum("trips").alias("season_trips")
    )
    rank_window = Window.partitionBy("season").orderBy(F.desc("trips"), *ROUTE_KEY)
    top_routes = materialize(
        route_counts.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(season_totals, "season")
    )

    report_keys = [*group_keys, "position", "trips", "season_trips"]
    top_route_trips = route_trips.join(broadcast_if_small(top_routes), group_keys)
    duration_counts = value_counts(
        top_route_trips, report_keys, finite_or_null("tripduration")
    )
    report = exact_quantiles(duration_counts, report_keys, {"median_seconds": 0.5})
    station_names = stations.select("station_id", F.col("station_name").alias("name"))
    return join_origin_and_destination(report, station_names).select(
        literal_at(labels.SEASONS, "season").alias("season_ru"),
        "position",
        *ROUTE_KEY,
        "from_name",
        "to_name",
        "trips",
        percent("trips", "season_trips").alias("share_pct"),
        "median_seconds",
    )


def with_nearest_station(
    df: DataFrame,
    stations: DataFrame,
    latitude_column: str,
    longitude_column: str,
    radius_m: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Add the nearest station within ``radius_m`` of each row, and its ``distance_m``.

    Each station is indexed in the cells of a 3D grid that its search radius overlaps (at most
    eight). A row is compared only with the candidates in its own cell. Rows are never grouped,
    so repeated coordinates do not cause skew.
    """
    spatial_index = materialize(_build_spatial_index(stations, radius_m))
    is_valid = geo.is_valid_coordinate(latitude_column, longitude_column)
    point = geo.to_cartesian(latitude_column, longitude_column)
    cell_key = F.xxhash64(
        *(F.when(is_valid, _grid_cell_index(coord_m, radius_m)) for coord_m in point)
    )

    def with_distance(candidate: Column) -> Column:
        distance_m = geo.distance_m(
            latitude_column, longitude_column, candidate.latitude, candidate.longitude
        )
        return F.struct(distance_m.alias("metres"), candidate.station.alias("station"))

    nearby_stations = F.filter(
        F.transform("candidates", with_distance),
        lambda candidate: candidate.metres <= radius_m,
    )
    return (
        join_lookup(df.withColumn("cube", cell_key), spatial_index, "cube", "left")
        .withColumn("nearest", F.array_min(nearby_stations))
        .select(
            *df.columns,
            "nearest.station.*",
            F.col("nearest.metres").alias("distance_m"),
        )
    )


def _build_spatial_index(stations: DataFrame, radius_m: float) -> DataFrame:
    """Collect the nearby station ``candidates`` for each grid cell, deduplicated by location."""
    first_station = F.min(F.struct("station_id", "station_name")).alias("station")
    locations = (
        filter_valid_coordinates(stations)
        .groupBy("latitude", "longitude")
        .agg(first_station)
    )
    for axis, coord_m in zip(
        _GRID_CELL_KEY, geo.to_cartesian("latitude", "longitude"), strict=True
    ):
        cell_range = F.sequence(
            _grid_cell_index(coord_m - radius_m, radius_m),
            _grid_cell_index(coord_m + radius_m, radius_m),
        )
        locations = locations.withColumn(axis, F.explode(cell_range))
    candidates = F.collect_list(F.struct("latitude", "longitude", "station"))
    return locations.groupBy(F.xxhash64(*_GRID_CELL_KEY).alias("cube")).agg(
        candidates.alias("candidates")
    )


def _grid_cell_index(coord_m: Column, radius_m: float) -> Column:
    return F.floor(coord_m / (2 * radius_m))


def _departure_or_arrival_value(departure_column: str, arrival_column: str) -> Column:
    return F.when(F.col("departs"), F.col(departure_column)).otherwise(
        F.col(arrival_column)
    )
