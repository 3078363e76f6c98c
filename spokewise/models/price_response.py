"""Customer price elasticity estimates and fare multiplier recommendations.

Prices and demand both rise over the years and in warm months, so a naive comparison would suggest
that high prices attract riders. To control for this, each slot (a season, weekday and time of day)
gets its own calendar-month fixed effects and its own trend. Elasticity is identified only from
the remaining price variation, which has two sources:

- Tariff changes affect the price for customers but not for subscribers. Elasticity is estimated
  from the shift in the odds of a customer trip, which cancels weather effects common to both.
- Trials randomize each period's fare. Elasticity is estimated from customer trip counts.

Slot estimates are shrunk toward the pooled elasticity, more strongly where data is sparse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, calendar, labels, alias_columns, pricing
from spokewise.functions.numbers import clamp, finite_or_null, literal_at, total
from spokewise.operators.revenue import filter_valid_plans
from spokewise.policy import PricingAssumptions, Tariff
from spokewise.scaling.small import create_local_df

_SLOT_COLUMNS = ["season", "weekday", "period", "current_multiplier"]
_ELASTICITY_COLUMNS = ["elasticity", "elasticity_error", "has_evidence", "learned_from"]
_ESTIMATES_SCHEMA = (
    "season int, weekday int, period int, current_multiplier double, customer_trips bigint, "
    "customer_revenue double, usual_trips double, usual_revenue double, elasticity double, "
    "elasticity_error double, has_evidence boolean, learned_from string"
)
# Length in hours of the morning, afternoon, evening and night periods.
_PERIOD_HOURS = (7, 5, 5, 7)
# Weak prior on fixed effects and trends; it only keeps them finite for slots with no customers.
_UNINFORMATIVE_PRIOR_STD = 10.0
_MAX_ITERATIONS = 50


def estimate_elasticities(
    trips: DataFrame,
    tariff: Tariff = Tariff(),
    assumptions: PricingAssumptions = PricingAssumptions(),
) -> DataFrame:
    """Estimate each slot's ``elasticity`` and its standard error from tariff changes.

    ``has_evidence`` is true when the slot has customer trips, more than one observed price, and an
    estimate more than two standard errors below 0.
    """
    is_customer = pricing.is_customer()
    cells = trips.groupBy(
        *_calendar_columns(tariff), pricing.customer_base_fee(tariff).alias("price")
    ).agg(
        *_customer_aggregates(tariff),
        F.count_if(is_customer | pricing.is_subscriber()).alias("exposure"),
    )
    cells = cells.where("exposure > 0 AND price > 0").withColumn(
        "multiplier", F.lit(1.0)
    )
    return _estimate_from_counts(cells, assumptions, as_share=True)


def estimate_trial_elasticities(
    periods: DataFrame,
    trips: DataFrame,
    tariff: Tariff = Tariff(),
    assumptions: PricingAssumptions = PricingAssumptions(),
) -> DataFrame:
    """Estimate elasticities from a trial, including zero-trip periods but not free or unpriced ones."""
    period_totals = trips.groupBy("period_id").agg(*_customer_aggregates(tariff))
    hours = calendar.seconds_between("period_start", "period_end") / 3600
    valid_periods = periods.where(
        (finite_or_null("fare_multiplier") > 0) & (hours > 0)
    ).select(
        "period_id",
        *alias_columns(
            starttime="period_start", multiplier="fare_multiplier", exposure=hours
        ),
    )
    cells = valid_periods.join(period_totals, "period_id", "left").groupBy(
        *_calendar_columns(tariff), "multiplier"
    )
    cells = cells.agg(
        *(total(name).alias(name) for name in ("customers", "fares", "exposure"))
    )
    return _estimate_from_counts(
        cells.withColumn("price", F.col("multiplier")), assumptions, as_share=False
    )


def merge_trial_estimates(
    base_estimates: DataFrame, trial_estimates: DataFrame
) -> DataFrame:
    """Override each base slot's elasticity with its trial estimate, unless only the base has evidence."""
    trial = trial_estimates.select(
        *_SLOT_COLUMNS, F.struct(*_ELASTICITY_COLUMNS).alias("trial")
    )
    use_trial = F.col("trial").isNotNull() & (
        F.col("trial.has_evidence") | ~F.col("has_evidence")
    )
    preferred = F.when(use_trial, F.col("trial")).otherwise(
        F.struct(*_ELASTICITY_COLUMNS)
    )
    joined = base_estimates.join(trial, _SLOT_COLUMNS, "left")
    return joined.withColumns(
        {name: preferred[name] for name in _ELASTICITY_COLUMNS}
    ).drop("trial")


def label_estimates(estimates: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select slot labels, customer trips and revenue, elasticity columns and any ``extra_columns``."""
    label_columns = alias_columns(
        season_ru=literal_at(labels.SEASONS, "season"),
        day_of_week_ru=literal_at(labels.WEEKDAYS, "weekday"),
        time_period=literal_at(labels.TIME_PERIODS, "period"),
    )
    return estimates.select(
        *label_columns,
        "customer_trips",
        "customer_revenue",
        *_ELASTICITY_COLUMNS,
        *extra_columns,
    )


def recommend_multipliers(
    estimates: DataFrame,
    fare_plans: DataFrame,
    tariff: Tariff = Tariff(),
    assumptions: PricingAssumptions = PricingAssumptions(),
) -> DataFrame:
    """Recommend a customer fare multiplier per slot to replace the tariff's season factor.

    Slots without evidence keep their fares. Among the rest, fares rise where marginal profit per
    hour is highest and fall where it is lowest. The hour-weighted mean multiplier is preserved,
    and each stays within the range of the season factors in the tariff and candidate plans.
    """
    elasticity = F.col("elasticity")
    current = F.col("current_multiplier")
    cost_savings = -elasticity * F.col("usual_trips") * assumptions.cost_per_trip
    marginal_profit = F.try_divide(
        F.col("usual_revenue") * (1 + elasticity) + cost_savings, current
    )
    slots = estimates.withColumn("hours", literal_at(_PERIOD_HOURS, "period"))
    slots = slots.withColumn(
        "gain", F.coalesce(marginal_profit, F.lit(0.0)) / F.col("hours")
    )
    low, high = _get_season_factor_range(fare_plans, tariff)
    rebalanced = _rebalance_multipliers(
        slots.where("has_evidence"), low, high, assumptions.step
    )
    multiplier = F.when(F.col("has_evidence"), rebalanced).otherwise(current)
    price_ratio = F.try_divide(F.col("multiplier"), current)
    return label_estimates(
        slots.withColumn("multiplier", multiplier),
        "current_multiplier",
        *alias_columns(
            recommended_multiplier="multiplier",
            expected_trips=F.col("usual_trips") * F.pow(price_ratio, elasticity),
            expected_revenue=F.col("usual_revenue")
            * F.pow(price_ratio, 1 + elasticity),
        ),
    )


def _calendar_columns(tariff: Tariff) -> list[Column]:
    return alias_columns(
        season=calendar.season("starttime"),
        weekday=F.weekday("starttime") + 1,
        period=calendar.time_period(F.hour("starttime")),
        current_multiplier=pricing.season_factor(tariff),
        month=calendar.month_index("starttime"),
    )


def _customer_aggregates(tariff: Tariff) -> list[Column]:
    is_customer = pricing.is_customer()
    fares = total(F.when(is_customer, pricing.trip_price(tariff)))
    return alias_columns(customers=F.count_if(is_customer), fares=fares)


def _estimate_from_counts(
    counts: DataFrame, assumptions: PricingAssumptions, as_share: bool
) -> DataFrame:
    """Fit slot/month/price counts on the driver: at most four rows per date, regardless of volume.

    The ``usual_*`` columns hold the trips and revenue expected at the tariff's own prices.
    """
    cells = counts.toPandas().sort_values([*_SLOT_COLUMNS, "month", "price"])
    if cells.empty:
        return create_local_df(counts.sparkSession, [], _ESTIMATES_SCHEMA)
    slot_ids = cells.groupby(_SLOT_COLUMNS).ngroup().to_numpy()
    elasticity, std_error = _fit_elasticities(cells, slot_ids, assumptions, as_share)

    baseline_factor = cells.multiplier ** -elasticity[slot_ids]
    slot_totals = cells[_SLOT_COLUMNS].assign(
        trips=cells.customers,
        revenue=cells.fares * cells.multiplier,
        usual_trips=cells.customers * baseline_factor,
        usual_revenue=cells.fares * baseline_factor,
    )
    slot_totals = slot_totals.groupby(_SLOT_COLUMNS, as_index=False).sum()
    is_identified = (cells.groupby(_SLOT_COLUMNS).price.nunique().to_numpy() > 1) & (
        slot_totals.trips > 0
    )
    estimates = slot_totals.assign(
        value=elasticity,
        error=std_error,
        clear=is_identified & (elasticity < -2 * std_error),
    )
    estimates["source"] = "tariff" if as_share else "trial"
    return create_local_df(
        counts.sparkSession, estimates.itertuples(index=False), _ESTIMATES_SCHEMA
    )


def _fit_elasticities(
    cells: pd.DataFrame,
    slot_ids: np.ndarray,
    assumptions: PricingAssumptions,
    as_share: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit slot elasticities and standard errors by logistic (if ``as_share``) or Poisson regression."""

    def one_hot_encode(values: np.ndarray) -> np.ndarray:
        return values[:, None] == np.unique(values)

    def demean_by_slot(values: pd.Series) -> np.ndarray:
        return (values - values.groupby(slot_ids).transform("mean")).to_numpy()[:, None]

    months = cells.month.to_numpy()
    slot_dummies = one_hot_encode(slot_ids)
    years = demean_by_slot(cells.month / 12)
    log_price = demean_by_slot(np.log(cells.price))
    controls = [
        np.ones_like(years),
        one_hot_encode(slot_ids * 12 + months % 12),
        years,
        slot_dummies * years,
    ]
    if not as_share:
        # Without subscribers as a control group, month fixed effects must absorb weather and growth.
        controls.append(one_hot_encode(months))
    design = np.hstack([*controls, log_price, slot_dummies * log_price])
    num_slots = slot_dummies.shape[1]
    prior_stds = np.full(design.shape[1], _UNINFORMATIVE_PRIOR_STD)
    prior_stds[-num_slots - 1], prior_stds[-num_slots:] = (
        assumptions.elasticity_spread,
        assumptions.slot_spread,
    )

    customers = cells.customers.to_numpy(float)
    exposure = cells.exposure.to_numpy(float)
    linear_predictor = np.log(
        (customers + 0.5) / (exposure - customers + 0.5 if as_share else exposure)
    )
    for _ in range(_MAX_ITERATIONS):
        rate = (
            1 / (1 + np.exp(-linear_predictor))
            if as_share
            else np.exp(linear_predictor)
        )
        variance = exposure * rate * (1 - rate if as_share else 1)
        residuals = customers - exposure * rate
        precision = design.T * variance @ design + np.diag(prior_stds**-2)
        coefficients = np.linalg.solve(
            precision, design.T @ (variance * linear_predictor + residuals)
        )
        previous_predictor = linear_predictor
        linear_predictor = np.clip(design @ coefficients, -30, 30)
        if np.abs(linear_predictor - previous_predictor).max() < 1e-6:
            break

    # Inflate the standard errors to account for overdispersion in the counts.
    covariance = np.linalg.inv(precision)
    effective_dof = len(prior_stds) - np.diag(covariance) @ prior_stds**-2
    dispersion = max(
        1.0, np.sum(residuals**2 / variance) / max(len(cells) - effective_dof, 1)
    )
    contrasts = np.hstack([np.ones((num_slots, 1)), np.eye(num_slots)])
    slot_variances = np.diag(
        contrasts @ covariance[-num_slots - 1 :, -num_slots - 1 :] @ contrasts.T
    )
    return contrasts @ coefficients[-num_slots - 1 :], np.sqrt(
        dispersion * slot_variances
    )


def _get_season_factor_range(
    fare_plans: DataFrame, tariff: Tariff
) -> tuple[float, float]:
    """Return the min and max positive season factor across the tariff and candidate plans."""
    plan_factors = filter_valid_plans(fare_plans).select(
        F.explode(F.array("summer_factor", "winter_factor"))
    )
    plan_bounds = (
        plan_factors.where(F.col("col") > 0).agg(F.min("col"), F.max("col")).first()
    )
    factors = [
        1.0,
        tariff.summer_factor,
        tariff.winter_factor,
        *filter(None, plan_bounds),
    ]
    return float(min(factors)), float(max(factors))


def _rebalance_multipliers(
    slots: DataFrame, low: float, high: float, step: float
) -> Column:
    """Adjust multipliers in proportion to gain, then shift them to preserve the hour-weighted mean."""
    rows = slots.select("current_multiplier", "gain", "hours").collect()
    current, gain, hours = np.array(sorted(rows), dtype=float).reshape(-1, 3).T
    if not gain.any():
        return F.col("current_multiplier")
    scale = step / np.average(np.abs(gain), weights=hours)
    adjusted = current + scale * gain
    # The mean of the clipped multipliers is piecewise linear in the shift, with these breakpoints.
    breakpoints = np.sort(np.concatenate([low - adjusted, high - adjusted]))
    weighted_sums = np.clip(adjusted + breakpoints[:, None], low, high) @ hours
    shift = float(np.interp(current @ hours, weighted_sums, breakpoints))
    return clamp(
        F.col("current_multiplier") + float(scale) * F.col("gain") + shift, low, high
    )
