"""Linear regression of bike profit on trip count, active days, mean duration and subscriber ratio."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from spokewise.operators import bikes, economics
from spokewise.policy import FleetPolicy, Tariff
from spokewise.scaling.moments import moments
from spokewise.scaling.small import create_local_df

PREDICTORS = ("total_trips", "active_days", "avg_duration", "subscriber_ratio")
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_profit_regression(
    trips: DataFrame,
    tariff: Tariff = Tariff(),
    fleet_policy: FleetPolicy = FleetPolicy(),
) -> DataFrame:
    """Regress profit on ``PREDICTORS``, excluding bikes with no mean duration."""
    totals = bikes.bike_totals(trips, economics.statement_measures(tariff))
    observations = economics.build_statements(totals, tariff, fleet_policy).withColumns(
        {
            "avg_duration": bikes.avg_duration(),
            "subscriber_ratio": bikes.subscriber_ratio(),
        }
    )
    return fit_least_squares(
        observations.dropna(subset="avg_duration"), "profit", PREDICTORS
    )


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit OLS from single-pass covariances. Coefficients are null if the solution is not unique."""
    stats = moments(df, [*predictors, target]).first()
    coefficients, r_squared = [None] * (len(predictors) + 1), None
    if stats.size > len(predictors) and all(stats.varies[:-1]):
        means = np.array(stats.means)
        covariances = np.array(stats.covariances)
        std_devs = np.sqrt(covariances.diagonal()[:-1])
        target_covariances = covariances[:-1, -1]
        correlations = covariances[:-1, :-1] / np.outer(std_devs, std_devs)
        if np.linalg.eigvalsh(correlations).min() > _COLLINEARITY_TOLERANCE:
            slopes = (
                np.linalg.solve(correlations, target_covariances / std_devs) / std_devs
            )
            coefficients = [means[-1] - slopes @ means[:-1], *slopes]
            if stats.varies[-1]:
                r_squared = min(1.0, slopes @ target_covariances / covariances[-1, -1])
    terms = zip(("intercept", *predictors), coefficients, strict=True)
    return create_local_df(
        df.sparkSession,
        [(term, coefficient, r_squared, stats.size) for term, coefficient in terms],
        "term string, coefficient double, r_squared double, bikes bigint",
    )
