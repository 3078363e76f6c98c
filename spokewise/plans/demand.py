"""Queries for daily and yearly demand trends and rider demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import cleaning, concurrency, demand
from spokewise.policy import REPORT_YEAR, AnomalyRules, CleaningRules
from spokewise.sources.tables import read_table, read_trips


def calendar_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, active bikes and mean duration by day, week and month."""
    return demand.aggregate_by_period(read_trips(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts with moving averages and weekday-aligned year-over-year change."""
    return demand.with_trend(demand.count_daily_trips(read_trips(spark, data_dir)))


def demand_anomaly_days(
    spark: SparkSession, data_dir: str, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Detect outlier days relative to the surrounding weeks, e.g. events, storms or data loss."""
    return demand.detect_anomalies(
        demand.count_daily_trips(read_trips(spark, data_dir)), rules
    )


def daily_peak_trips_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, which is the number of bikes required that day."""
    return concurrency.compute_daily_peaks(read_trips(spark, data_dir))


def rider_demographics(
    spark: SparkSession, data_dir: str, report_year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate trip count and duration by age group, gender and user type."""
    return demand.aggregate_by_demographics(read_trips(spark, data_dir), report_year)


def era_seasonality_comparison(
    spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compare monthly seasonality between the historical archive and the recent feed."""
    trips = read_trips(spark, data_dir)
    rides = read_table(spark, data_dir, "rides")
    return demand.monthly_pattern_by_source(
        cleaning.build_unified_history(trips, rides, rules)
    )
