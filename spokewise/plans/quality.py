"""Data quality jobs that validate and clean the trip archive before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import bike_timeline, quality
from spokewise.policy import CleaningRules
from spokewise.sources.outputs import resolve_output_dir, publishing
from spokewise.sources.tables import read_table, read_trips


def trip_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's size, fleet, stations and period in one row to sanity-check a load."""
    return quality.profile_dataset(read_trips(spark, data_dir))


def trip_quality_audit(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count rows per year that violate each assumption of the seasonality and economics jobs."""
    stations = read_table(spark, data_dir, "stations")
    return quality.audit(read_trips(spark, data_dir), stations, rules)


def deduplicate_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``trips`` deduplicated by trip ID so that duplicates do not inflate metrics."""
    with publishing(
        spark, resolve_output_dir(spark, output_dir, "deduplicated")
    ) as outputs:
        outputs.write_parquet("trips", quality.deduplicate(read_trips(spark, data_dir)))
    return outputs.read("trips").select(
        "trip_id",
        "starttime",
        "stoptime",
        "bikeid",
        "from_station_id",
        "to_station_id",
        "copies",
    )


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips on the same bike, which indicate bad timestamps or IDs."""
    return bike_timeline.find_overlaps(read_trips(spark, data_dir))
