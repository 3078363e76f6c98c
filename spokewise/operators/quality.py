"""Dataset profiling, data quality checks and trip deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import (
    bitsets,
    calendar,
    explode_records,
    alias_columns,
    pricing,
)
from spokewise.functions.numbers import finite_or_null, percent, total
from spokewise.operators.cleaning import is_plausible
from spokewise.operators.stations import join_origin_and_destination
from spokewise.policy import CleaningRules
from spokewise.scaling.versions import deduplicate_by_key

# Older timestamps have minute precision, so the recorded duration may differ by this much.
CLOCK_TOLERANCE_SECONDS = 60
# Among rows with the same trip ID, keep the one that sorts highest by these columns.
TRIP_PRECEDENCE = (
    "stoptime",
    "starttime",
    "bikeid",
    "from_station_id",
    "to_station_id",
)


def profile_dataset(trips: DataFrame) -> DataFrame:
    """Return the size, date range and exact distinct counts of trips, bikes, origins and years."""
    id_columns = {
        "trip": F.col("trip_id"),
        "bike": F.col("bikeid"),
        "origin": F.col("from_station_id"),
        "year": F.year("starttime").cast("long"),
    }
    kinds = {name: index for index, name in enumerate(id_columns)}
    unpivoted = trips.select(
        "starttime",
        explode_records(
            *({"kind": F.lit(kinds[name]), "id": id_columns[name]} for name in kinds)
        ),
    )
    blocks = unpivoted.groupBy("kind", bitsets.id_block("id")).agg(
        *alias_columns(
            rows=F.count("id"),
            bits=F.bit_or(bitsets.id_bit("id")),
            first_start=F.min("starttime"),
            last_start=F.max("starttime"),
        )
    )

    def when_kind(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kinds[kind], F.col(column))

    return blocks.agg(
        *alias_columns(
            total_rows=total(when_kind("year", "rows")),
            column_count=F.lit(len(trips.columns)),
            rows_with_id=total(when_kind("trip", "rows")),
            distinct_trip_ids=bitsets.count_ids(when_kind("trip", "bits")),
            distinct_bikes=bitsets.count_ids(when_kind("bike", "bits")),
            distinct_origins=bitsets.count_ids(when_kind("origin", "bits")),
            first_date=calendar.date_of(F.min("first_start")),
            last_date=calendar.date_of(F.max("last_start")),
            distinct_years=bitsets.count_ids(when_kind("year", "bits")),
        )
    )


def audit(
    trips: DataFrame, stations: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count the rows that fail each data quality rule, per start year."""
    trips = trips.withColumn("year", F.year("starttime"))
    checks = _row_level_checks(rules)
    failure_counts = {rule: F.count_if(condition) for rule, condition in checks.items()}
    joined = join_origin_and_destination(
        trips, stations.select("station_id", F.lit(True).alias("listed"))
    )
    yearly_counts = joined.groupBy("year").agg(
        *alias_columns(checked_rows=F.count("*"), **failure_counts)
    )

    # Derive the duplicate count by subtraction to avoid joining per-ID counts back to the trips.
    duplicate_count = (
        F.col("checked_rows")
        - F.col("null_trip_id")
        - F.coalesce("unique_rows", F.lit(0))
    )
    return (
        yearly_counts.join(_count_rows_with_unique_id(trips), "year", "left")
        .withColumn("repeated_trip_id", duplicate_count)
        .unpivot(
            ["year", "checked_rows"],
            [*checks, "repeated_trip_id"],
            "rule",
            "failed_rows",
        )
        .select("year", "rule", "checked_rows", "failed_rows")
        .withColumn("failed_pct", percent("failed_rows", "checked_rows"))
    )


def deduplicate(trips: DataFrame) -> DataFrame:
    """Keep one row per trip ID. Rows with a null ID cannot be matched and are all kept."""
    return deduplicate_by_key(trips.drop("copies"), "trip_id", TRIP_PRECEDENCE)


def _row_level_checks(rules: CleaningRules) -> dict[str, Column]:
    """Return the failure condition of each row-level rule, keyed by rule name."""
    duration = finite_or_null("tripduration")
    duration_diff = F.abs(duration - calendar.seconds_between("starttime", "stoptime"))
    return {
        "null_trip_id": F.col("trip_id").isNull(),
        "null_bikeid": F.col("bikeid").isNull(),
        "missing_duration": duration.isNull(),
        "duration_out_of_range": ~is_plausible(duration, rules),
        "duration_mismatch": duration_diff > CLOCK_TOLERANCE_SECONDS,
        "stop_before_start": F.col("stoptime") < F.col("starttime"),
        "unknown_usertype": ~(
            pricing.is_subscriber() | pricing.is_customer()
        ).eqNullSafe(True),
        "unknown_station": F.col("from_listed").isNull() | F.col("to_listed").isNull(),
    }


def _count_rows_with_unique_id(trips: DataFrame) -> DataFrame:
    """Count the rows in each ``year`` whose trip ID is unique across all years."""
    return (
        trips.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(*alias_columns(copies=F.count("*"), year=F.min("year")))
        .filter(F.col("copies") == 1)
        .groupBy("year")
        .agg(F.count("*").alias("unique_rows"))
    )
