"""Revenue jobs: trip pricing, subscription fees and revenue breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import bikes, revenue
from spokewise.policy import Tariff
from spokewise.sources.tables import read_table, read_trips


def trip_pricing(
    spark: SparkSession, data_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Price each trip by tariff era, payer, duration and season."""
    return revenue.price_trips(read_trips(spark, data_dir), tariff).select(
        "trip_id",
        "starttime",
        "bikeid",
        "tariff_era",
        "payer",
        "season_factor",
        "trip_revenue",
    )


def subscription_allocation(
    spark: SparkSession, data_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Allocate subscription fees to the bikes that subscribers rode."""
    return bikes.allocate_subscriptions(read_trips(spark, data_dir), tariff)


def seasonal_economics(
    spark: SparkSession, data_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Aggregate trip counts and trip revenue by season."""
    return revenue.summarize_seasons(
        revenue.aggregate_by_season(read_trips(spark, data_dir), tariff)
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Roll up trips, revenue and bikes by year, season and payer, including all subtotals."""
    return revenue.rollup(read_trips(spark, data_dir), tariff)


def tariff_bracket_mix(
    spark: SparkSession, data_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Aggregate revenue by trip duration bracket, split into base and overtime fees."""
    return revenue.aggregate_by_bracket(read_trips(spark, data_dir), tariff)


def fare_plan_repricing(
    spark: SparkSession, data_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Reprice historical trips under each candidate fare plan and return the revenue per year."""
    fare_plans = read_table(spark, data_dir, "fare_plans")
    return revenue.reprice(read_trips(spark, data_dir), fare_plans, tariff)
