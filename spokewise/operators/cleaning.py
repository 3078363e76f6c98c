"""Row-level cleaning rules for rides, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import (
    ColumnOrName,
    as_column,
    calendar,
    case_when,
    labels,
    alias_columns,
)
from spokewise.functions.numbers import percent
from spokewise.policy import CleaningRules

KEPT = "kept"
MEMBER = "member"
CASUAL = "casual"
UNKNOWN_RIDER = "unknown"
STATION_NAME_COLUMNS = ("start_station_name", "end_station_name")


def ride_length() -> Column:
    return calendar.seconds_between("started_at", "ended_at")


def is_plausible(seconds: ColumnOrName, rules: CleaningRules) -> Column:
    """Check whether a duration is within the configured bounds. False for NaN."""
    return as_column(seconds).between(rules.min_seconds, rules.max_seconds)


def folder_year(path: ColumnOrName = "source_file") -> Column:
    """Extract the year directory from a source path. It may differ from the year of the ride."""
    return F.substring_index(path, "/", 1)


def filter_valid_rides(
    rides: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add ``ride_length_seconds`` and keep rides with both timestamps and a plausible duration."""
    rides_with_duration = rides.withColumn("ride_length_seconds", ride_length())
    return rides_with_duration.filter(is_plausible("ride_length_seconds", rules))


def clean(rides: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Keep valid rides, fill null station names and add the source directory's ``year``."""
    filled = filter_valid_rides(rides, rules).fillna(
        rules.off_station_label, STATION_NAME_COLUMNS
    )
    return filled.withColumn("year", folder_year())


def with_outcome(rides: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add each ride's source directory year, duration and validation outcome, without filtering."""
    duration = F.col("ride_length_seconds")
    outcome = case_when(
        [
            (duration.isNull(), "missing_time"),
            (duration < rules.min_seconds, "too_short"),
            (duration > rules.max_seconds, "too_long"),
        ],
        KEPT,
    )
    enriched = rides.withColumns(
        {"year": folder_year(), "ride_length_seconds": ride_length()}
    )
    return enriched.withColumn("outcome", outcome)


def audit(rides: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Count the rides kept and the rides dropped by each rule, per monthly file."""
    duration = F.col("ride_length_seconds")
    is_valid = is_plausible(duration, rules)
    is_off_station = (
        F.col("start_station_name").isNull() | F.col("end_station_name").isNull()
    )
    by_file = rides.withColumn("ride_length_seconds", ride_length()).groupBy(
        "source_file"
    )
    counts = by_file.agg(
        *alias_columns(
            rows_read=F.count("*"),
            missing_time=F.count_if(duration.isNull()),
            negative_length=F.count_if(duration < 0),
            too_short=F.count_if((duration >= 0) & (duration < rules.min_seconds)),
            too_long=F.count_if(duration > rules.max_seconds),
            kept=F.count_if(is_valid),
            kept_off_station=F.count_if(is_valid & is_off_station),
        )
    )
    return counts.withColumn("kept_pct", percent("kept", "rows_read"))


def to_trip_schema(rides: DataFrame) -> DataFrame:
    """Map ``filter_valid_rides`` output to the archive columns used by the seasonal profiles."""
    user_types = {MEMBER: "Subscriber", CASUAL: "Customer"}
    return rides.select(
        *alias_columns(
            trip_id="ride_id",
            starttime="started_at",
            tripduration="ride_length_seconds",
            usertype=labels.lookup_label("member_casual", user_types, UNKNOWN_RIDER),
            gender=F.lit(None).cast("string"),
        )
    )


def build_unified_history(
    trips: DataFrame, rides: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Union the archive and monthly feed in a common schema, keeping only plausible durations."""
    archive = trips.select(
        *alias_columns(
            source=F.lit("archive"),
            trip_key=F.col("trip_id").cast("string"),
            started_at="starttime",
            ended_at="stoptime",
            duration_seconds="tripduration",
            start_station_id="from_station_id",
            end_station_id="to_station_id",
            rider_class=labels.lookup_label(
                "usertype", {"Subscriber": MEMBER, "Customer": CASUAL}, UNKNOWN_RIDER
            ),
        )
    )
    monthly = rides.select(
        "started_at",
        "ended_at",
        "start_station_id",
        "end_station_id",
        *alias_columns(
            source=F.lit("monthly"),
            trip_key="ride_id",
            duration_seconds=ride_length(),
            rider_class=labels.lookup_label(
                "member_casual", {MEMBER: MEMBER, CASUAL: CASUAL}, UNKNOWN_RIDER
            ),
        ),
    )
    history = archive.unionByName(monthly).filter(
        is_plausible("duration_seconds", rules)
    )
    return history.withColumn("start_year", F.year("started_at"))
