"""Multiplicative model of daily demand: yearly level * month index * weekday index.

Fitting needs only trip and day counts per year, month and weekday. That is 84 cells per year
regardless of trip volume, so Spark aggregates the counts and NumPy fits the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import MAXYEAR

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import alias_columns
from spokewise.scaling.small import collect_bounded, create_local_df

FACTORS = ("year", "month", "weekday")
_MAX_CELLS = MAXYEAR * 12 * 7
_TOLERANCE = 1e-13
_MAX_STEPS = 500


@dataclass(frozen=True)
class Factor:
    """A factor's ``levels`` in ascending order, with their ``trips`` and fitted ``values``."""

    levels: np.ndarray
    trips: np.ndarray
    values: np.ndarray


def fit_indices(daily_counts: DataFrame, decay: float = 1.0) -> dict[str, Factor]:
    """Fit the three factors to ``demand.count_daily_trips`` output; return ``{}`` for empty input.

    Month and weekday indices are each normalized to a mean of 1. Each year has ``decay`` times the
    weight of the next, so a value below 1 favours recent years.
    """
    date = F.col("trip_date")
    grouped = daily_counts.groupBy(
        *alias_columns(year=F.year(date), month=F.month(date), weekday=F.weekday(date))
    )
    counts = collect_bounded(
        grouped.agg(F.count("*"), F.sum("trips")), _MAX_CELLS, "calendar cells"
    )
    if not counts:
        return {}
    *keys, day_counts, trip_counts = np.array(sorted(counts), dtype=np.int64).T
    levels, codes = zip(
        *(np.unique(key, return_inverse=True) for key in keys), strict=True
    )
    weight = decay ** (keys[0].max() - keys[0])
    year, month, weekday = _fit_factor_values(
        codes, day_counts * weight, trip_counts * weight
    )
    values = (
        year * month.mean() * weekday.mean(),
        month / month.mean(),
        weekday / weekday.mean(),
    )
    return {
        name: Factor(
            levels[i], np.bincount(codes[i], trip_counts).astype(np.int64), values[i]
        )
        for i, name in enumerate(FACTORS)
    }


def index_table(daily_counts: DataFrame) -> DataFrame:
    """Return one row per factor level with its trip count and fitted value."""
    rows = [
        (name, *level)
        for name, factor in fit_indices(daily_counts).items()
        for level in zip(factor.levels, factor.trips, factor.values, strict=True)
    ]
    schema = "factor string, level int, trips bigint, value double"
    return create_local_df(daily_counts.sparkSession, rows, schema)


def _fit_factor_values(
    codes: tuple[np.ndarray, ...], day_counts: np.ndarray, trip_counts: np.ndarray
) -> list[np.ndarray]:
    """Fit each factor's values given the cells' level ``codes``. Levels without trips get 0."""
    active_masks = [np.bincount(code, trip_counts) > 0 for code in codes]
    indicators = [
        code[:, None] == np.flatnonzero(mask) for code, mask in zip(codes, active_masks)
    ]
    design = np.hstack(indicators).astype(float)
    is_active = design.sum(axis=1) == len(codes)
    values = np.zeros(sum(map(len, active_masks)))
    values[np.concatenate(active_masks)] = _fit_poisson(
        design[is_active], day_counts[is_active], trip_counts[is_active]
    )
    return np.split(values, np.cumsum([len(mask) for mask in active_masks[:-1]]))


def _fit_poisson(
    design: np.ndarray, day_counts: np.ndarray, trip_counts: np.ndarray
) -> np.ndarray:
    """Solve for the multipliers that make fitted and actual trip totals match at every level.

    Iterative proportional fitting stalls when a level depends on a single isolated date, so this
    uses Newton's method on the log multipliers, capping the step size to avoid overshooting.
    """
    actual_totals = trip_counts @ design
    log_multipliers = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        fitted = day_counts * np.exp(design @ log_multipliers)
        fitted_totals = fitted @ design
        if np.abs(fitted_totals / actual_totals - 1).max() < _TOLERANCE:
            break
        scaled_hessian = (design.T * fitted) @ design / fitted_totals[:, None]
        step, *_ = np.linalg.lstsq(
            scaled_hessian, actual_totals / fitted_totals - 1, rcond=None
        )
        log_multipliers += step / max(1.0, np.abs(design @ step).max())
    return np.exp(log_multipliers)
