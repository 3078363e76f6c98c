"""Per-bike usage and revenue aggregates, and the classifications derived from them.

Trips are aggregated per bike using sums, min/max and bitsets. These support partial aggregation
before the shuffle, so skewed bike ids add no cost, and the results can be merged incrementally
with the totals of earlier loads.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import (
    ColumnOrName,
    as_column,
    bitsets,
    calendar,
    case_when,
    labels,
    alias_columns,
    pricing,
)
from spokewise.functions.numbers import (
    finite_or_null,
    literal_at,
    indicator,
    round_half_even,
)
from spokewise.policy import FleetPolicy, Subscription, Tariff
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.measures import Measures
from spokewise.scaling.quantiles import count_quantiles


def filter_non_null_bike_id(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("bikeid").isNotNull())


def load_measures() -> Measures:
    """Return the load category measures. Unlike costs, these exclude trips with a null id."""
    return Measures(numbered_trips=(F.sum, indicator(F.col("trip_id").isNotNull())))


def usage_measures() -> Measures:
    """Return the measures for trip count, duration and subscriber usage."""
    seconds = finite_or_null("tripduration")
    return Measures(
        total_trips=(F.sum, F.lit(1)),
        timed_trips=(F.sum, indicator(seconds.isNotNull())),
        seconds=(F.sum, F.coalesce(seconds, F.lit(0.0))),
        subscriber_trips=(F.sum, indicator(pricing.is_subscriber())),
    )


def revenue_measures(tariff: Tariff) -> Measures:
    """Return the measures needed to compute a bike's revenue and time in service."""
    measures = Measures(
        total_trips=(F.sum, F.lit(1)),
        first_start=(F.min, F.col("starttime")),
        last_start=(F.max, F.col("starttime")),
        trip_revenue=(F.sum, F.coalesce(pricing.trip_price(tariff), F.lit(0.0))),
    )
    for subscription in tariff.subscriptions:
        measures |= _subscription_measures(subscription)
    return measures


def station_measures() -> Measures:
    """Return a bitset measure with one bit per origin station in a ``station_block``."""
    return Measures(station_bits=(F.bit_or, bitsets.id_bit("from_station_id")))


def bike_totals(trips: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate the measures per bike."""
    return measures.total(filter_non_null_bike_id(trips), "bikeid")


def aggregate_block_totals(trips: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate the measures and origin bitsets per bike and block of consecutive station ids."""
    block = bitsets.id_block("from_station_id").alias("station_block")
    return (measures | station_measures()).total(
        filter_non_null_bike_id(trips), "bikeid", block
    )


def combine_block_totals(
    existing: DataFrame, incoming: DataFrame, measures: Measures
) -> DataFrame:
    """Merge two results of ``aggregate_block_totals``."""
    combined = existing.unionByName(incoming)
    return (measures | station_measures()).merge(combined, "bikeid", "station_block")


def merge_blocks(blocks: DataFrame, measures: Measures) -> DataFrame:
    """Roll up block totals to one row per bike, with an exact ``unique_stations`` count."""
    return measures.merge(
        blocks, "bikeid", unique_stations=bitsets.count_ids("station_bits")
    )


def active_days() -> Column:
    return calendar.whole_days_between("first_start", "last_start") + 1


def avg_duration() -> Column:
    return round_half_even(F.try_divide("seconds", "timed_trips"))


def subscriber_ratio() -> Column:
    return round_half_even(F.col("subscriber_trips") / F.col("total_trips"))


def subscription_revenue(tariff: Tariff) -> Column:
    """Sum the fees of billing periods with subscriber trips, weighted by subscriber trip share."""
    allocated_fees = (
        _count_billing_periods(subscription)
        * float(subscription.fee)
        * (F.col(f"{subscription.name}_trips") / F.col("total_trips"))
        for subscription in tariff.subscriptions
    )
    return sum(allocated_fees, F.lit(0.0))


def allocate_subscriptions(trips: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Return each bike's trips and billing periods per subscription, and its allocated revenue."""
    detail_columns = {}
    for subscription in tariff.subscriptions:
        unit = {1: "months", 12: "years"}.get(subscription.period_months, "periods")
        detail_columns[f"{subscription.name}_trips"] = F.col(
            f"{subscription.name}_trips"
        )
        detail_columns[f"{subscription.name}_{unit}"] = _count_billing_periods(
            subscription
        )
    return bike_totals(trips, revenue_measures(tariff)).select(
        "bikeid",
        "total_trips",
        *alias_columns(
            **detail_columns, subscription_revenue=subscription_revenue(tariff)
        ),
    )


def load_category(
    trip_count: ColumnOrName, thresholds: Sequence[Column | float]
) -> Column:
    """Return the 1-based index of the first of the descending ``thresholds`` that is exceeded."""
    branches = [
        (as_column(trip_count) > threshold, i)
        for i, threshold in enumerate(thresholds, 1)
    ]
    return case_when(branches, len(thresholds) + 1)


def category_label(category_index: ColumnOrName, fleet: FleetPolicy) -> Column:
    return literal_at(fleet.labels, category_index)


def with_classification(totals: DataFrame, fleet: FleetPolicy) -> DataFrame:
    """Add each bike's ``category`` and ``category_place`` using exact fleet-wide quantiles.

    Totals from ``merge_blocks`` also get a ``flavor``. The totals are materialized, so the
    trips are scanned only once even if the result is reused.
    """
    totals = materialize(totals)
    has_station_counts = "unique_stations" in totals.columns
    quantiles_by_column = {"numbered_trips": fleet.load_quantiles}
    if has_station_counts:
        quantiles_by_column["unique_stations"] = [fleet.wide_reach_quantile]
    thresholds = count_quantiles(totals, [], **quantiles_by_column).first()

    label_columns = {"category": category_label("category_place", fleet)}
    if has_station_counts:
        (wide_reach_threshold,) = thresholds.unique_stations_quantiles or [0]
        label_columns["flavor"] = case_when(
            [
                (avg_duration() > fleet.long_trip_seconds, labels.LONG_TRIPS),
                (F.col("unique_stations") > wide_reach_threshold, labels.WIDE_REACH),
                (subscriber_ratio() > fleet.subscriber_share, labels.SUBSCRIBER_BIKE),
            ],
            labels.MIXED_USE,
        )
    category_index = load_category(
        "numbered_trips", thresholds.numbered_trips_quantiles or []
    )
    return totals.withColumn("category_place", category_index).withColumns(
        label_columns
    )


def aggregate_usage(trips: DataFrame) -> DataFrame:
    """Aggregate the per-bike totals required by ``profile_columns``."""
    measures = load_measures() | usage_measures()
    return merge_blocks(aggregate_block_totals(trips, measures), measures)


def profile_columns() -> list[Column]:
    """Return the usage profile columns, with the same rounding as the flavor threshold checks."""
    return alias_columns(
        total_trips="numbered_trips",
        avg_duration=avg_duration(),
        total_duration=round_half_even("seconds"),
        unique_stations="unique_stations",
        subscriber_ratio=subscriber_ratio(),
    )


def classify_bikes(trips: DataFrame, fleet: FleetPolicy = FleetPolicy()) -> DataFrame:
    """Return each bike's usage profile, load category and flavor."""
    bikes = with_classification(aggregate_usage(trips), fleet)
    return bikes.select("bikeid", *profile_columns(), "category", "flavor")


def _subscription_measures(subscription: Subscription) -> Measures:
    """Return the measures for a subscription's trip count and billing period bitsets."""
    first_year, last_year = subscription.years
    month_offset = calendar.month_index("starttime") - first_year * 12
    is_covered = pricing.is_subscriber() & F.year("starttime").between(
        first_year, last_year
    )
    period = F.floor(month_offset / subscription.period_months)
    block = bitsets.id_block(period)
    bit = bitsets.id_bit(period)
    period_bits = {
        name: (F.bit_or, F.when(is_covered & (block == block_index), bit).otherwise(0))
        for block_index, name in enumerate(_period_columns(subscription))
    }
    return Measures(
        **{f"{subscription.name}_trips": (F.sum, indicator(is_covered))}, **period_bits
    )


def _period_columns(subscription: Subscription) -> list[str]:
    num_blocks = math.ceil(subscription.periods / bitsets.BLOCK_SIZE)
    return [f"{subscription.name}_period_bits_{block}" for block in range(num_blocks)]


def _count_billing_periods(subscription: Subscription) -> Column:
    return sum(F.bit_count(name) for name in _period_columns(subscription)).cast("long")
