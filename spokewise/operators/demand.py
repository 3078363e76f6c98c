"""Demand time series and rider demographics.

The windows here run over one row per date, so their size depends only on the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import (
    bitsets,
    calendar,
    explode_records,
    case_when,
    labels,
    alias_columns,
)
from spokewise.functions.numbers import (
    finite_or_null,
    indicator,
    percent,
    percent_of_total,
)
from spokewise.operators.cleaning import MEMBER
from spokewise.policy import REPORT_YEAR, AnomalyRules
from spokewise.scaling.measures import Measures
from spokewise.scaling.quantiles import exact_quantiles, value_counts

YEAR_OVER_YEAR_LAG_DAYS = 364


def count_daily_trips(trips: DataFrame) -> DataFrame:
    """Count trips per ``trip_date``, zero-filling gaps between the first and last date."""
    return fill_missing_dates(count_trips_by_active_date(trips))


def count_trips_by_active_date(trips: DataFrame) -> DataFrame:
    """Count trips per ``trip_date``, omitting dates without trips."""
    by_date = trips.groupBy(calendar.date_of("starttime").alias("trip_date"))
    return by_date.agg(F.count("*").alias("trips"))


def fill_missing_dates(daily_counts: DataFrame) -> DataFrame:
    """Zero-fill the date gaps in the output of ``count_trips_by_active_date``."""
    gap_end = F.coalesce(
        F.lead("trip_date").over(Window.orderBy("trip_date")) - 1, "trip_date"
    )
    dates = daily_counts.withColumn("until", gap_end).select(
        "trips",
        F.posexplode(F.sequence("trip_date", "until")).alias("days_after", "trip_date"),
    )
    count = F.when(F.col("days_after") == 0, F.col("trips")).otherwise(0)
    return dates.select("trip_date", count.alias("trips"))


def with_trend(daily_counts: DataFrame) -> DataFrame:
    """Add moving average, year-over-year and year-to-date columns to daily trip counts."""
    date_window = Window.orderBy("trip_date")

    def moving_average(num_days: int) -> Column:
        window = date_window.rowsBetween(1 - num_days, 0)
        return F.when(
            F.row_number().over(date_window) >= num_days, F.avg("trips").over(window)
        )

    prior_year_trips = F.lag("trips", YEAR_OVER_YEAR_LAG_DAYS).over(date_window)
    return daily_counts.withColumns(
        {
            "avg_7d": moving_average(7),
            "avg_28d": moving_average(28),
            "trips_year_before": prior_year_trips,
            "change_pct": percent(F.col("trips") - prior_year_trips, prior_year_trips),
            "year_to_date": F.sum("trips").over(
                date_window.partitionBy(F.year("trip_date"))
            ),
        }
    )


def detect_anomalies(
    daily_counts: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Return daily counts that are outliers against the same-weekday median of nearby weeks."""
    weekday_window = Window.partitionBy(F.weekday("trip_date")).orderBy("trip_date")
    preceding = F.collect_list("trips").over(
        weekday_window.rowsBetween(-rules.weeks_around, -1)
    )
    following = F.collect_list("trips").over(
        weekday_window.rowsBetween(1, rules.weeks_around)
    )
    peers, size = F.col("peers"), F.size("peers")
    median = (
        F.get(peers, F.shiftright(size - 1, 1)) + F.get(peers, F.shiftright(size, 1))
    ) / 2
    baselines = (
        daily_counts.withColumn("peers", F.sort_array(F.concat(preceding, following)))
        .filter(size >= rules.min_peers)
        .select("trip_date", "trips", median.alias("baseline"))
        .filter(F.col("baseline") >= rules.min_baseline)
    )
    count = F.col("trips")
    baseline = F.col("baseline")
    direction = case_when(
        [
            (count < baseline / rules.factor, "low"),
            (count > baseline * rules.factor, "high"),
        ],
        None,
    )
    flagged = baselines.withColumns(
        {"ratio": F.try_divide(count, baseline), "direction": direction}
    )
    return flagged.filter(F.col("direction").isNotNull())


def aggregate_by_period(trips: DataFrame) -> DataFrame:
    """Compute trips, exact distinct bikes and mean duration by date, week and month in one scan."""
    seconds = finite_or_null("tripduration")
    measures = Measures(
        trips=(F.sum, F.lit(1)),
        timed_trips=(F.sum, indicator(seconds.isNotNull())),
        seconds=(F.sum, seconds),
        bikes=(F.bit_or, bitsets.id_bit("bikeid")),
    )
    daily_totals = measures.total(
        trips,
        *alias_columns(
            day=calendar.date_of("starttime"), block=bitsets.id_block("bikeid")
        ),
    )
    # Map each grain to (period start date, period label).
    grains = {
        "date": (F.col("day"), F.col("first_day").cast("string")),
        "week": (
            F.greatest(F.trunc("day", "week"), F.trunc("day", "year")),
            calendar.week_key("first_day"),
        ),
        "month": (calendar.month_start("day"), calendar.month_key("first_day")),
    }
    periods = [
        {"grain": F.lit(name), "first_day": start}
        for name, (start, _) in grains.items()
    ]
    blocks = measures.merge(
        daily_totals.select("*", explode_records(*periods)),
        "grain",
        "first_day",
        "block",
    )
    counts = measures.merge(
        blocks, "grain", "first_day", active_bikes=bitsets.count_ids("bikes")
    )
    period = case_when(
        [(F.col("grain") == name, key) for name, (_, key) in grains.items()], None
    )
    return counts.select(
        "grain",
        period.alias("period"),
        "trips",
        "active_bikes",
        F.try_divide("seconds", "timed_trips").alias("avg_duration"),
    )


def aggregate_by_demographics(
    trips: DataFrame, report_year: int = REPORT_YEAR
) -> DataFrame:
    """Compute trip counts and mean and exact median duration by age group, gender and user type."""
    dimensions = {
        "age_group_ru": labels.age_group_label(
            labels.age_years("birthyear", report_year)
        ),
        "gender_ru": labels.gender_label("gender"),
        "usertype_ru": labels.user_type_label("usertype"),
    }
    histogram = value_counts(
        trips, alias_columns(**dimensions), finite_or_null("tripduration")
    )
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))
    mean = F.try_divide(F.sum(F.col("value") * F.col("rows")), non_null_count)
    group_stats = exact_quantiles(
        histogram,
        list(dimensions),
        {"median": 0.5},
        *alias_columns(trips=F.sum("rows"), mean=mean),
    )
    return group_stats.select(
        *dimensions,
        "trips",
        *alias_columns(
            share_pct=percent_of_total("trips"),
            avg_minutes=F.col("mean") / 60,
            median_minutes=F.col("median") / 60,
        ),
    )


def monthly_pattern_by_source(history: DataFrame) -> DataFrame:
    """Compute monthly seasonality for each source in ``cleaning.build_unified_history`` output."""
    histogram = value_counts(
        history,
        ["source", F.month("started_at").alias("month_num"), "start_year"],
        F.col("duration_seconds"),
        F.count_if(F.col("rider_class") == MEMBER).alias("members"),
    )
    monthly_stats = exact_quantiles(
        histogram,
        ["source", "month_num"],
        {"median_seconds": 0.5},
        *alias_columns(
            trips=F.sum("rows"),
            years_seen=F.size(F.collect_set("start_year")).cast("long"),
            member_pct=percent(F.sum("members"), F.sum("rows")),
        ),
    )
    avg_trips = F.col("trips") / F.col("years_seen")
    return monthly_stats.select(
        "source",
        "month_num",
        "trips",
        "years_seen",
        avg_trips.alias("trips_per_year"),
        (avg_trips / F.avg(avg_trips).over(Window.partitionBy("source"))).alias(
            "seasonal_index"
        ),
        "member_pct",
        "median_seconds",
    )
