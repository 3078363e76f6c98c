"""Planning jobs: station maintenance and stock, bike rotation and renewal, subscriber growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import economics, fleet_plans, planning, stock
from spokewise.policy import FleetPolicy, ServiceHours, Tariff
from spokewise.sources.tables import read_table, read_trips


def station_maintenance_windows(
    spark: SparkSession, data_dir: str, service: ServiceHours = ServiceHours()
) -> DataFrame:
    """Find the weekday and working hours when closing each station affects the fewest trips."""
    return planning.find_maintenance_windows(read_trips(spark, data_dir), service)


def station_dock_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations' intraday stock range exceeds their dock capacity, and how often."""
    stations = read_table(spark, data_dir, "stations")
    return stock.compute_dock_pressure(read_trips(spark, data_dir), stations)


def station_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's fleet across stations to minimize unmet demand."""
    stations = read_table(spark, data_dir, "stations")
    return stock.allocate_fleet(read_trips(spark, data_dir), stations)


def bike_rotation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair heavily and lightly used bikes that should swap stations at the end of each month."""
    return fleet_plans.find_rotation_pairs(read_trips(spark, data_dir))


def station_fleet_renewal(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Compute bike lifespan consumed, replacements due and their cost per station and year."""
    return fleet_plans.renewal_by_station(read_trips(spark, data_dir), tariff, fleet)


def premium_fleet_target(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
    target_share: float = fleet_plans.TARGET_PREMIUM_SHARE,
) -> DataFrame:
    """Estimate how a larger share of the highest-usage category affects bikes, trips and profit."""
    statements = economics.compute_profit_and_loss(
        read_trips(spark, data_dir), tariff, fleet
    )
    return fleet_plans.build_premium_scenarios(
        statements, fleet.labels[0], target_share
    )


def subscriber_target_gap(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = Tariff(),
    target_pct: float = planning.TARGET_SUBSCRIBER_PCT,
) -> DataFrame:
    """Compute each year's gap to the target subscriber share and the cost of closing it."""
    return planning.compute_subscriber_gap(
        read_trips(spark, data_dir), tariff, target_pct
    )
