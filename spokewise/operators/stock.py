"""Intraday station stock levels and allocation of opening stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import calendar, alias_columns
from spokewise.functions.numbers import clamp
from spokewise.operators.stations import (
    flow_measures,
    net_arrivals,
    station_event_time,
    to_station_events,
)
from spokewise.scaling.joins import broadcast_if_small
from spokewise.scaling.measures import Measures
from spokewise.scaling.ordered import estimate_skewed_group_sizes


def compute_daily_levels(trips: DataFrame) -> DataFrame:
    """Compute departures and the ``lowest`` and ``highest`` stock level per station and ``day``.

    The level is cumulative net arrivals since midnight, starting at 0. Events with the same
    timestamp are applied together. Each station-day is sorted in one task after a single shuffle,
    unless it is skewed. Group sizes are estimated, which affects the plan but not the result.
    """
    events = to_station_events(trips).select(
        "station_id", "departs", station_event_time().alias("time")
    )
    station_day_key = F.xxhash64("station_id", calendar.date_of("time"))
    skewed_groups = estimate_skewed_group_sizes(
        events.withColumn("station_day", station_day_key), "station_day"
    )
    if not skewed_groups:
        return _levels_by_day(events)
    is_skewed = station_day_key.isin(list(skewed_groups))
    non_skewed_levels = _levels_by_day(events.filter(~is_skewed))
    return non_skewed_levels.unionByName(_levels_by_hour(events.filter(is_skewed)))


def compute_dock_pressure(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute how often each active station's daily stock range exceeds its dock capacity.

    On those days the station needs rebalancing regardless of its opening stock.
    """
    daily_ranges = compute_daily_levels(trips).withColumn(
        "swing", F.col("highest") - F.col("lowest")
    )
    capacities = broadcast_if_small(stations.select("station_id", "docks"))
    aggregations = alias_columns(
        active_dates=F.count("*"),
        avg_swing=F.avg("swing"),
        max_swing=F.max("swing"),
        dates_over_docks=F.sum((F.col("swing") > F.col("docks")).cast("int")),
    )
    return (
        daily_ranges.join(capacities, "station_id", "left")
        .groupBy("station_id", "docks")
        .agg(*aggregations)
    )


def allocate_fleet(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Allocate midnight stock per station and month to minimize unserved departures.

    A station's k-th bike serves one more departure on each day that needs at least k. This marginal
    gain never increases with k, so greedy allocation by gain, then by station ID, is optimal.
    """
    capacities = broadcast_if_small(
        stations.filter("docks > 0").select("station_id", "docks")
    )
    required_stock = (
        compute_daily_levels(trips)
        .filter("departures > 0")
        .join(capacities, "station_id")
        .select(
            "station_id",
            "docks",
            *alias_columns(year_month=calendar.month_key("day"), need=-F.col("lowest")),
        )
    )
    month = calendar.month_key("starttime").alias("year_month")
    fleet_sizes = trips.groupBy(month).agg(F.count_distinct("bikeid").alias("fleet"))

    lots = _build_allocation_lots(required_stock)
    # Each monthly partition has at most one lot per listed station and date, at any trip volume.
    priority_window = Window.partitionBy("year_month").orderBy(
        F.desc("gain"), "station_id"
    )
    remaining_bikes = F.col("fleet") - (
        F.sum("lot").over(priority_window) - F.col("lot")
    )
    allocated_lots = lots.join(fleet_sizes, "year_month").withColumn(
        "given", clamp(remaining_bikes, 0, F.col("lot"))
    )

    opening_stock = F.sum("given").over(Window.partitionBy("year_month", "station_id"))
    aggregations = alias_columns(
        peak_need=F.max("need"),
        bikes=F.max("bikes"),
        shortfall=F.sum(
            F.col("dates") * F.greatest(F.col("need") - F.col("bikes"), F.lit(0))
        ),
    )
    allocations = allocated_lots.withColumn("bikes", opening_stock)
    return allocations.groupBy("year_month", "station_id", "docks", "fleet").agg(
        *aggregations
    )


def _build_allocation_lots(required_stock: DataFrame) -> DataFrame:
    """Return one row per station, month and distinct ``need``, with its day count in ``dates``.

    The bikes between the g-th highest need and the next form a ``lot`` with marginal ``gain`` g.
    Lots between tied needs are empty, so only the last row of each tie is kept.
    """
    need_window = Window.partitionBy("year_month", "station_id").orderBy(
        F.desc("need"), "docks"
    )
    row_number = F.row_number().over(need_window)
    capped_need = F.least("need", "docks")
    ranked = required_stock.withColumns(
        {
            "gain": row_number,
            "lot": capped_need - F.lead(capped_need, 1, 0).over(need_window),
            "dates": row_number - F.rank().over(need_window) + 1,
            # The default RANGE frame includes all rows tied with the current need.
            "is_last": row_number == F.count("*").over(need_window),
        }
    )
    return ranked.filter("is_last").drop("is_last")


def _levels_by_day(events: DataFrame) -> DataFrame:
    """Implement ``compute_daily_levels`` with a single shuffle of the raw events."""
    day_keys = ["station_id", "day"]
    event_date = calendar.date_of("time")
    partitioned_events = events.repartition("station_id", event_date).withColumn(
        "day", event_date
    )
    # The default RANGE frame includes all events with the same timestamp as the current row.
    level = F.sum(net_arrivals()).over(Window.partitionBy(*day_keys).orderBy("time"))
    running_levels = (
        flow_measures().of_each(partitioned_events).withColumn("level", level)
    )
    measures = flow_measures() | Measures(
        lowest=(F.min, F.least("level", F.lit(0))),
        highest=(F.max, F.greatest("level", F.lit(0))),
    )
    return measures.total(running_levels, *day_keys).drop("arrivals")


def _levels_by_hour(events: DataFrame) -> DataFrame:
    """Implement ``compute_daily_levels`` for station-days of any size, including skewed ones.

    Events are pre-aggregated by timestamp before the shuffle. Running totals are computed per hour
    and offset by the hour's opening level, so no event window spans more than one station-hour.
    """
    timestamp_totals = flow_measures().total(events, "station_id", "time")
    day_keys = ["station_id", "day"]
    hour_keys = ["station_id", "day", "hour"]
    flows = timestamp_totals.withColumns(
        {"day": calendar.date_of("time"), "hour": F.hour("time")}
    )
    level = F.sum(net_arrivals()).over(Window.partitionBy(*hour_keys).orderBy("time"))
    departures = F.sum("departures").alias("departures")
    hourly_aggregations = alias_columns(
        change=F.sum(net_arrivals()), low=F.min("level"), high=F.max("level")
    )
    hourly_levels = (
        flows.withColumn("level", level)
        .groupBy(*hour_keys)
        .agg(departures, *hourly_aggregations)
    )

    opening_level = F.sum("change").over(
        Window.partitionBy(*day_keys).orderBy("hour")
    ) - F.col("change")
    daily_aggregations = alias_columns(
        lowest=F.least(F.min(F.col("opening") + F.col("low")), F.lit(0)),
        highest=F.greatest(F.max(F.col("opening") + F.col("high")), F.lit(0)),
    )
    return (
        hourly_levels.withColumn("opening", opening_level)
        .groupBy(*day_keys)
        .agg(departures, *daily_aggregations)
    )
