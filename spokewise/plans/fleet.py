"""Fleet usage queries: classification, service history, relocations and idle periods."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import bike_timeline, bikes, fleet_history
from spokewise.policy import FleetPolicy, Tariff
from spokewise.sources.tables import read_trips


def bike_classification(
    spark: SparkSession, data_dir: str, fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Return each bike's usage profile, load category by fleet quartile and usage flavor."""
    return bikes.classify_bikes(read_trips(spark, data_dir), fleet)


def yearly_category_migration(
    spark: SparkSession, data_dir: str, fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Count category transitions, fleet entries and exits under yearly reclassification."""
    return fleet_history.count_category_transitions(read_trips(spark, data_dir), fleet)


def bike_monthly_ledger(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Return each bike's monthly trips and fares, and whether its price has been recovered."""
    return fleet_history.build_monthly_ledger(
        read_trips(spark, data_dir), tariff, fleet
    )


def fleet_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival for each yearly cohort of new bikes to validate the assumed lifespans."""
    return fleet_history.compute_cohort_survival(read_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operator relocations, inferred when a bike starts away from its last destination."""
    return bike_timeline.count_relocations(read_trips(spark, data_dir))


def bike_idle_spells(
    spark: SparkSession, data_dir: str, min_idle: timedelta = bike_timeline.MIN_IDLE
) -> DataFrame:
    """Find long idle periods to identify bikes that are candidates for rotation."""
    return bike_timeline.find_idle_periods(read_trips(spark, data_dir), min_idle)
