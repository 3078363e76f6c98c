"""Per-bike timeline analysis: overlapping trips, relocations, idle periods and sessions.

To handle skew, no single task sorts all trips of a high-volume bike. Idle periods and sessions
pre-aggregate into time buckets too short to hide a gap; the others use ``apply_to_groups``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import bitsets, calendar, explode_records, alias_columns
from spokewise.functions.numbers import finite_or_null, indicator
from spokewise.operators.bikes import filter_non_null_bike_id
from spokewise.scaling.measures import Measures
from spokewise.scaling.ordered import Groups, apply_to_groups

MIN_IDLE = timedelta(days=7)
SESSION_GAP = timedelta(minutes=60)
SESSION_COLUMNS = ("bikeid", "starttime", "stoptime", "tripduration")
_INTERVAL_COLUMNS = ("bikeid", "starttime", "stoptime")
_LEG_COLUMNS = ("starttime", "stoptime", "from_station_id", "to_station_id")


def find_overlaps(trips: DataFrame) -> DataFrame:
    """Return the trip intervals that overlap other trips on the same bike, with overlap counts.

    Running counts avoid a self-join: an interval overlaps all intervals that start before it stops,
    excluding itself and those that have stopped by the time it starts.
    """
    intervals = (
        filter_non_null_bike_id(trips)
        .filter(F.col("stoptime") > F.col("starttime"))
        .select(*_INTERVAL_COLUMNS)
    )
    return apply_to_groups(intervals, "bikeid", _count_overlaps)


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count bike relocations by drop-off station and next pickup station."""
    relocations = apply_to_groups(
        filter_non_null_bike_id(trips).select("bikeid", *_LEG_COLUMNS),
        "bikeid",
        _filter_relocated_legs,
    )
    gap_seconds = F.greatest(
        calendar.seconds_between("left_at", "starttime"), F.lit(0.0)
    )
    measures = Measures(
        moves=(F.sum, F.lit(1)),
        gap_seconds=(F.sum, gap_seconds),
        bike_bits=(F.bit_or, bitsets.id_bit("bikeid")),
    )
    pair_keys = ["left_station_id", "found_station_id"]
    block_totals = measures.total(
        relocations.withColumnRenamed("from_station_id", "found_station_id"),
        *pair_keys,
        bitsets.id_block("bikeid"),
    )
    pair_totals = measures.merge(
        block_totals, *pair_keys, bikes=bitsets.count_ids("bike_bits")
    )
    avg_gap_hours = F.col("gap_seconds") / F.col("moves") / 3600
    return pair_totals.select(
        *pair_keys, "moves", "bikes", avg_gap_hours.alias("avg_gap_hours")
    )


def find_idle_periods(trips: DataFrame, min_idle: timedelta = MIN_IDLE) -> DataFrame:
    """Return the idle periods of at least ``min_idle`` between each bike's trips."""
    buckets = (
        filter_non_null_bike_id(trips)
        .groupBy("bikeid", _time_bucket("starttime", min_idle))
        .agg(
            F.min("starttime").alias("idle_until"),
            F.max(F.greatest("starttime", "stoptime")).alias("busy_until"),
        )
    )
    idle_from = F.max("busy_until").over(_preceding_rows_window("idle_until"))
    idle_seconds = calendar.seconds_between("idle_from", "idle_until")
    return (
        buckets.select("bikeid", idle_from.alias("idle_from"), "idle_until")
        .filter(idle_seconds >= min_idle.total_seconds())
        .withColumn("idle_days", idle_seconds / calendar.SECONDS_PER_DAY)
    )


def build_partial_sessions(trips: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each bike's trips by start-time bucket; trips in a bucket always share a session."""
    bucket = _time_bucket("starttime", gap).alias("stretch")
    return (
        _session_measures()
        .total(filter_non_null_bike_id(trips), "bikeid", bucket)
        .drop("stretch")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial and existing sessions whose consecutive trips start at most ``gap`` apart."""
    previous_start = F.max("last_start").over(_preceding_rows_window("session_start"))
    is_new_session = indicator(F.col("session_start") - previous_start > F.lit(gap))
    session_id = F.sum("begins").over(
        Window.partitionBy("bikeid").orderBy("session_start")
    )
    sessionized = partial_sessions.withColumn("begins", is_new_session).withColumn(
        "session", session_id
    )
    return _session_measures().merge(sessionized, "bikeid", "session").drop("session")


def _count_overlaps(intervals: DataFrame, timelines: Groups) -> DataFrame:
    endpoints = explode_records(
        {"time": "starttime", "starts": F.lit(True)},
        {"time": "stoptime", "starts": F.lit(False)},
    )
    events = (
        intervals.groupBy(*_INTERVAL_COLUMNS)
        .agg(F.count("*").alias("source_rows"))
        .select("*", endpoints)
    )
    is_start = F.col("starts")
    running_counts = Measures(
        started=(F.sum, indicator(is_start)), stopped=(F.sum, indicator(~is_start))
    )
    overlap_count = F.sum(
        F.when(is_start, -F.col("stopped")).otherwise(F.col("started") - 1)
    )
    # Stops sort before starts at the same timestamp, so adjacent intervals do not count as overlaps.
    return (
        timelines.fold_earlier(events, ["time", "starts"], running_counts)
        .groupBy(*_INTERVAL_COLUMNS)
        .agg(
            *alias_columns(
                overlap_count=overlap_count, source_rows=F.max("source_rows")
            )
        )
        .filter(F.col("overlap_count") > 0)
    )


def _filter_relocated_legs(legs: DataFrame, timelines: Groups) -> DataFrame:
    """Keep the legs whose start station differs from the bike's previous end station."""
    legs_with_previous = timelines.with_previous(
        legs.distinct(),
        _LEG_COLUMNS,
        left_station_id="to_station_id",
        left_at="stoptime",
    )
    return legs_with_previous.filter(
        F.col("left_station_id") != F.col("from_station_id")
    )


def _session_measures() -> Measures:
    return Measures(
        session_start=(F.min, F.col("starttime")),
        last_start=(F.max, F.col("starttime")),
        last_stop=(F.max, F.col("stoptime")),
        trips=(F.sum, F.lit(1)),
        ridden_seconds=(F.sum, F.coalesce(finite_or_null("tripduration"), F.lit(0.0))),
    )


def _time_bucket(time_column: str, width: timedelta) -> Column:
    """Return a time bucket index; timestamps in the same bucket are less than ``width`` apart."""
    width_seconds = int(width.total_seconds())
    if width_seconds < 1:
        raise InputError("a gap must be at least one second long")
    return F.floor(calendar.epoch_second(time_column) / width_seconds)


def _preceding_rows_window(order_by: str) -> WindowSpec:
    return (
        Window.partitionBy("bikeid")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
