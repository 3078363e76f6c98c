"""Trip pricing, revenue breakdowns and repricing under alternative fare plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import (
    bitsets,
    calendar,
    explode_records,
    case_when,
    labels,
    alias_columns,
    pricing,
)
from spokewise.functions.labels import ALL
from spokewise.functions.numbers import (
    finite_or_null,
    literal_at,
    indicator,
    percent_of_total,
    total,
)
from spokewise.policy import Tariff
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import is_broadcastable
from spokewise.scaling.measures import Measures
from spokewise.session import get_shuffle_partitions

# Upper bounds, in minutes, of the duration brackets used to break down revenue.
BRACKET_MINUTES = (30, 60, 90, 180)
# Prices that differ by less than this many dollars are treated as equal.
PRICE_TOLERANCE = 0.001


def price_trips(trips: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Add the tariff era, payer, season factor and price to each trip."""
    return trips.withColumns(
        {
            "tariff_era": pricing.tariff_era(tariff),
            "payer": pricing.payer(),
            "season_factor": pricing.season_factor(tariff),
            "trip_revenue": pricing.trip_price(tariff),
        }
    )


def aggregate_by_season(trips: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Aggregate trip counts and revenue by season across all years."""
    return _season_measures(tariff).total(
        trips, calendar.season("starttime").alias("season")
    )


def aggregate_by_bike_and_season(
    trips: DataFrame, measures: Measures, tariff: Tariff = Tariff()
) -> tuple[DataFrame, DataFrame]:
    """Compute per-bike measures and the ``aggregate_by_season`` result in one pass over the trips."""
    season_measures = _season_measures(tariff)
    season = calendar.season("starttime").alias("season")
    partial_aggs = materialize(
        (measures | season_measures).total(trips, "bikeid", season)
    )
    return measures.merge(
        partial_aggs.dropna(subset="bikeid"), "bikeid"
    ), season_measures.merge(partial_aggs, "season")


def summarize_seasons(season_totals: DataFrame) -> DataFrame:
    """Summarize ``aggregate_by_season`` output with labels, revenue per trip and revenue share."""
    return season_totals.select(
        literal_at(labels.SEASONS, "season").alias("season_ru"),
        "trips",
        "priced_trips",
        "revenue",
        F.try_divide("revenue", "priced_trips").alias("revenue_per_trip"),
        percent_of_total("revenue").alias("revenue_share_pct"),
    )


def rollup(trips: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Aggregate trips, revenue and exact bike counts by year, season and payer, with all subtotals.

    Subtotals merge pre-aggregated bitsets of bike IDs, which avoids exploding the trip rows.
    """
    measures = Measures(
        trips=(F.sum, F.lit(1)),
        revenue=(F.sum, pricing.trip_price(tariff)),
        bikes=(F.bit_or, bitsets.id_bit("bikeid")),
    )
    group_keys = alias_columns(
        year=F.year("starttime"),
        season=calendar.season("starttime"),
        customer=pricing.is_customer_fare(),
        block=bitsets.id_block("bikeid"),
    )
    partial_aggs = measures.total(trips, *group_keys)
    dimensions = {
        "year": F.col("year").cast("string"),
        "season_ru": literal_at(labels.SEASONS, "season"),
        "payer": pricing.payer_name(),
    }
    for name, label in dimensions.items():
        partial_aggs = partial_aggs.withColumn(
            name, F.explode(F.array(label, F.lit(ALL)))
        )
    blocks = measures.merge(partial_aggs, *dimensions, "block")
    return blocks.groupBy(*dimensions).agg(
        F.sum("trips").alias("trips"),
        total("revenue").alias("revenue"),
        bitsets.count_ids("bikes").alias("active_bikes"),
    )


def aggregate_by_bracket(trips: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Aggregate base fees, overtime fees and revenue by tariff era, payer and duration bracket."""
    minutes = F.col("tripduration") / 60
    bracket = case_when(
        [(minutes <= limit, f"up_to_{limit}") for limit in BRACKET_MINUTES],
        f"over_{BRACKET_MINUTES[-1]}",
    )
    fees = _filter_finite_durations(trips).select(
        *alias_columns(
            tariff_era=pricing.tariff_era(tariff),
            payer=pricing.payer(),
            bracket=bracket,
            base=pricing.base_fee(tariff),
            overtime=pricing.overtime_fee(tariff),
            factor=pricing.season_factor(tariff),
        )
    )
    bracket_totals = fees.groupBy("tariff_era", "payer", "bracket").agg(
        *alias_columns(
            trips=F.count("*"),
            base_fees=F.sum("base"),
            overtime_fees=F.sum("overtime"),
            revenue=F.sum((F.col("base") + F.col("overtime")) * F.col("factor")),
        )
    )
    return bracket_totals.withColumn(
        "revenue_share_pct", percent_of_total("revenue", "tariff_era")
    )


def reprice(
    trips: DataFrame, fare_plans: DataFrame, tariff: Tariff = Tariff()
) -> DataFrame:
    """Compare yearly revenue under each candidate fare plan with revenue under the actual tariff.

    Plans bill in whole minutes, so trips are pre-aggregated by duration rounded up to the minute.
    Only these counts are joined to the plan rates, so additional plans add no per-trip work.
    """
    group_keys = alias_columns(
        year=F.year("starttime"),
        season=calendar.season("starttime"),
        customer=pricing.is_customer_fare(),
        minutes=pricing.billable_blocks(F.col("tripduration") / 60, 1),
        actual_price=pricing.trip_price(tariff),
    )
    demand = (
        _filter_finite_durations(trips)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("trips"))
    )

    overtime = F.greatest(F.col("minutes") - F.col("free_minutes"), F.lit(0))
    overtime_fee = pricing.billable_blocks(overtime) * F.col("block_fee")
    plan_price = (F.col("base") + overtime_fee) * F.col("factor")
    is_more_expensive = plan_price - F.col("actual_price") > PRICE_TOLERANCE

    def sum_revenue(fare: Column) -> Column:
        return F.sum(F.col("trips") * fare)

    plan_revenue = sum_revenue(plan_price)
    actual_revenue = sum_revenue(F.col("actual_price"))
    return (
        _join_rates(demand, _build_plan_rates(fare_plans))
        .groupBy("plan_id", "year")
        .agg(
            *alias_columns(
                trips=F.sum("trips"),
                plan_revenue=plan_revenue,
                actual_revenue=actual_revenue,
                revenue_ratio=F.try_divide(plan_revenue, actual_revenue),
                dearer_trips=total(F.when(is_more_expensive, F.col("trips"))),
            )
        )
    )


def filter_valid_plans(fare_plans: DataFrame) -> DataFrame:
    """Keep the plans whose fees and season factors are all finite."""
    for column in ("customer_base", "block_fee", "summer_factor", "winter_factor"):
        fare_plans = fare_plans.filter(finite_or_null(column).isNotNull())
    return fare_plans


def _join_rates(demand: DataFrame, rates: DataFrame) -> DataFrame:
    """Join demand to plan rates, broadcasting the rates if they are small enough.

    Otherwise the join is salted to avoid skew, as there are only eight distinct join keys.
    """
    if is_broadcastable(rates):
        return demand.join(F.broadcast(rates), ["customer", "season"])
    num_salts = F.lit(get_shuffle_partitions(demand.sparkSession))
    replicated_demand = demand.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_rates = rates.withColumn("lane", F.pmod(F.hash("plan_id"), num_salts))
    return replicated_demand.join(salted_rates, ["customer", "season", "lane"])


def _build_plan_rates(fare_plans: DataFrame) -> DataFrame:
    """Expand each valid plan into one rate row per payer and season."""
    payers = explode_records(
        {
            "customer": F.lit(True),
            "base": "customer_base",
            "free_minutes": "customer_free_minutes",
        },
        {
            "customer": F.lit(False),
            "base": F.lit(0.0),
            "free_minutes": "subscriber_free_minutes",
        },
    )
    factors = ("winter_factor", F.lit(1.0), "summer_factor", F.lit(1.0))
    seasons = explode_records(
        *(
            {"season": F.lit(season), "factor": factor}
            for season, factor in enumerate(factors, 1)
        )
    )
    return filter_valid_plans(fare_plans).select("*", payers).select("*", seasons)


def _filter_finite_durations(trips: DataFrame) -> DataFrame:
    return trips.filter(finite_or_null("tripduration").isNotNull())


def _season_measures(tariff: Tariff) -> Measures:
    return Measures(
        trips=(F.sum, F.lit(1)),
        numbered_trips=(F.sum, indicator(F.col("trip_id").isNotNull())),
        priced_trips=(F.sum, indicator(finite_or_null("tripduration").isNotNull())),
        revenue=(F.sum, F.coalesce(pricing.trip_price(tariff), F.lit(0.0))),
    )
