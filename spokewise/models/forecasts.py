"""Year-ahead daily and per-station demand forecasts, trained on prior years."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import calendar, explode_records, alias_columns
from spokewise.functions.numbers import literal_at, total
from spokewise.models.indices import Factor, fit_indices
from spokewise.operators import demand
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.small import create_local_df

FORECAST_YEAR = 2019
# Weight of each year relative to the following year.
YEARLY_DECAY = 0.5
# Fraction of recent growth that is expected to continue.
TREND_DAMPING = 0.5
# Smoothing constant: a station's own seasonality gets 50% weight at this many departures per month.
PATTERN_DEPARTURES = 60


def daily_forecast(trips: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return actual, baseline (prior-year daily mean) and predicted trips for each date in ``year``."""
    daily_counts = materialize(demand.count_trips_by_active_date(trips))
    predictions = create_local_df(
        trips.sparkSession,
        _predict_daily_trips(daily_counts, year).items(),
        "trip_date date, predicted_trips double",
    )
    prior_year_trips = (
        daily_counts.filter(F.year("trip_date") == year - 1)
        .agg(total("trips"))
        .scalar()
    )
    return predictions.join(daily_counts, "trip_date", "left").select(
        "trip_date",
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        (prior_year_trips / len(_dates_in_year(year - 1))).alias("baseline_trips"),
        "predicted_trips",
    )


def station_forecast(trips: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return actual, baseline and predicted departures per known station and month of ``year``.

    The baseline is the station's prior-year monthly mean. The forecast assumes that each station
    keeps its recent share of all departures, adjusted by month where it has enough history.
    """
    departures = trips.filter(F.col("from_station_id").isNotNull())
    system_forecast = [0.0] * 12
    for day, count in _predict_daily_trips(
        demand.count_trips_by_active_date(departures), year
    ).items():
        system_forecast[day.month - 1] += count

    station_window = Window.partitionBy("station_id")
    share = F.try_divide(
        F.sum("own").over(station_window), F.sum("all").over(station_window)
    )
    seasonality = (F.col("own") + PATTERN_DEPARTURES) / (
        share * F.col("all") + PATTERN_DEPARTURES
    )
    return _monthly_station_departures(departures, year).select(
        "station_id",
        "month_num",
        "actual_departures",
        *alias_columns(
            baseline_departures=F.avg("last_year").over(station_window),
            predicted_departures=F.coalesce(
                literal_at(system_forecast, "month_num") * share * seasonality,
                F.lit(0.0),
            ),
        ),
    )


def errors(forecast: DataFrame, target: str) -> DataFrame:
    """Compute model and baseline MAE and RMSE for ``target``, either 'trips' or 'departures'."""
    actual = F.col(f"actual_{target}")
    residuals = explode_records(
        {"method": F.lit("model"), "miss": F.col(f"predicted_{target}") - actual},
        {"method": F.lit("baseline"), "miss": F.col(f"baseline_{target}") - actual},
    )
    return (
        forecast.select(residuals)
        .groupBy("method")
        .agg(
            F.avg(F.abs("miss")).alias("mean_absolute_error"),
            F.sqrt(F.avg(F.pow("miss", 2))).alias("root_mean_squared_error"),
        )
    )


def _monthly_station_departures(departures: DataFrame, year: int) -> DataFrame:
    """Count departures per station and ``month_num`` in ``year`` and the prior year (``last_year``).

    ``own`` and ``all`` hold the station's and the system's departures from the station's opening
    to the start of ``year``, weighted with exponential decay.
    """
    month, year_start = F.col("month"), year * 12
    group_keys = alias_columns(
        station_id="from_station_id", month=calendar.month_index("starttime")
    )
    station_counts = materialize(
        departures.groupBy(*group_keys).agg(F.count("*").alias("own"))
    )
    # System totals have one row per calendar month, so they are small enough to broadcast.
    system_counts = F.broadcast(
        station_counts.groupBy("month").agg(F.sum("own").alias("all"))
    )
    station_months = (
        station_counts.filter(month < year_start)
        .groupBy("station_id")
        .agg(F.explode(F.sequence(F.min(month), F.lit(year_start + 11))).alias("month"))
        .join(station_counts, ["station_id", "month"], "left")
        .join(system_counts, "month", "left")
    )
    weight = F.when(
        month < year_start, F.pow(F.lit(YEARLY_DECAY), (year_start - month) / 12)
    )
    return station_months.groupBy(
        "station_id", (month % 12 + 1).alias("month_num")
    ).agg(
        *alias_columns(
            actual_departures=total(F.when(month >= year_start, F.col("own"))),
            last_year=total(
                F.when(month.between(year_start - 12, year_start - 1), F.col("own"))
            ),
            own=total(weight * F.col("own")),
            all=total(weight * F.col("all")),
        )
    )


def _predict_daily_trips(daily_counts: DataFrame, year: int) -> dict[date, float]:
    """Predict daily trips in ``year`` using only earlier ``demand.count_trips_by_active_date`` rows."""
    history = demand.fill_missing_dates(daily_counts.filter(F.year("trip_date") < year))
    factors = fit_indices(history, YEARLY_DECAY)
    dates = _dates_in_year(year)
    if not factors:
        return dict.fromkeys(dates, 0.0)

    month_factors = np.ones(12)
    weekday_factors = np.ones(7)
    month_factors[factors["month"].levels - 1] = factors["month"].values
    weekday_factors[factors["weekday"].levels] = factors["weekday"].values
    # Interpolate between month midpoints so that seasonality changes gradually.
    year_fraction = (np.arange(len(dates)) + 0.5) / len(dates)
    seasonality = np.interp(
        year_fraction, (np.arange(12) + 0.5) / 12, month_factors, period=1
    )
    predictions = (
        _forecast_next_level(factors["year"])
        * seasonality
        * weekday_factors[[day.weekday() for day in dates]]
    )
    return dict(zip(dates, predictions.tolist(), strict=True))


def _forecast_next_level(year_factor: Factor) -> float:
    """Extrapolate the latest level by the damped median of the last three year-over-year changes."""
    changes = np.diff(year_factor.values)[-3:]
    growth = TREND_DAMPING * np.median(changes) if len(changes) > 1 else 0.0
    return max(year_factor.values[-1] + growth, 0.0)


def _dates_in_year(year: int) -> list[date]:
    start_date = date(year, 1, 1)
    return [
        start_date + timedelta(offset)
        for offset in range((date(year + 1, 1, 1) - start_date).days)
    ]
