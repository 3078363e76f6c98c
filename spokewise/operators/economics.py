"""Per-bike revenue, costs, profit and return on investment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import finance, case_when, alias_columns, pricing
from spokewise.functions.numbers import profit_margin, literal_at, percent
from spokewise.operators import bikes
from spokewise.policy import (
    DAYS_PER_BILLING_MONTH,
    DAYS_PER_YEAR,
    FlatCostPolicy,
    FleetPolicy,
    Tariff,
)
from spokewise.scaling.joins import is_broadcastable
from spokewise.scaling.measures import Measures

REQUIRED_COLUMNS = (
    "trip_id",
    "starttime",
    "bikeid",
    "tripduration",
    "from_station_id",
    "usertype",
)
REVENUE_COLUMNS = ("trip_revenue", "subscription_revenue")
FLAT_COST_COLUMNS = (
    "maintenance_cost",
    "insurance_cost",
    "storage_cost",
    "depreciation_cost",
)
COST_COLUMNS = (
    "depreciation_cost",
    "maintenance_cost",
    "insurance_cost",
    "storage_cost",
    "marketing_cost",
)
STATEMENT_COLUMNS = (
    "bike_id",
    "category",
    "flavor",
    "total_trips",
    "active_days",
    "bike_price",
    "bike_lifespan",
    *REVENUE_COLUMNS,
    "total_revenue",
    *COST_COLUMNS,
    "total_costs",
    "profit",
    "profit_margin",
    "roi_percent",
    "trips_per_day",
    "revenue_per_trip",
)


def profit_measures(tariff: Tariff) -> Measures:
    """Return the measures required by ``build_statements`` when ``flavor`` is not needed."""
    return bikes.load_measures() | bikes.revenue_measures(tariff)


def statement_measures(tariff: Tariff) -> Measures:
    """Return the full set of measures used by ``build_statements``."""
    return (
        bikes.load_measures() | bikes.usage_measures() | bikes.revenue_measures(tariff)
    )


def compute_unit_economics(
    trips: DataFrame, tariff: Tariff = Tariff(), fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Return one statement per bike with its classification, revenue, costs, profit and ROI."""
    measures = statement_measures(tariff)
    totals = bikes.merge_blocks(bikes.aggregate_block_totals(trips, measures), measures)
    return build_statements(totals, tariff, fleet).select(*STATEMENT_COLUMNS)


def compute_profit_and_loss(
    trips: DataFrame, tariff: Tariff = Tariff(), fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Compute unit economics without ``flavor``, avoiding the per-bike distinct station count."""
    totals = bikes.bike_totals(trips, profit_measures(tariff))
    columns = (name for name in STATEMENT_COLUMNS if name != "flavor")
    return build_statements(totals, tariff, fleet).select(*columns)


def build_statements(
    totals: DataFrame, tariff: Tariff, fleet: FleetPolicy
) -> DataFrame:
    """Classify per-bike totals and add the financial statement columns."""

    def lookup_by_category(field: str) -> Column:
        return literal_at(
            [float(getattr(category, field)) for category in fleet.categories],
            "category_place",
        )

    price = lookup_by_category("price_factor") * fleet.list_price
    lifespan = lookup_by_category("lifespan_years")
    bike_revenue = with_revenue(bikes.with_classification(totals, fleet), tariff)
    statements = _with_profit(
        bike_revenue,
        depreciation_cost=_depreciation(price / lifespan),
        maintenance_cost=F.col("total_trips")
        * lookup_by_category("maintenance_per_trip"),
        **_standing_costs(fleet),
        marketing_cost=F.col("total_revenue") * fleet.marketing_share,
    )
    return statements.withColumns(
        {
            "bike_price": price,
            "bike_lifespan": lifespan,
            "roi_percent": percent("profit", price),
            "trips_per_day": F.col("total_trips") / F.col("active_days"),
            "revenue_per_trip": F.col("total_revenue") / F.col("total_trips"),
        }
    )


def flat_economics(
    totals: DataFrame,
    tariff: Tariff = Tariff(),
    costs: FlatCostPolicy = FlatCostPolicy(),
) -> DataFrame:
    """Build statements from per-bike totals using the same cost rates for every bike."""
    statements = _with_profit(
        with_revenue(totals, tariff),
        maintenance_cost=F.col("total_trips") * float(costs.maintenance_per_trip),
        **_standing_costs(costs),
        depreciation_cost=_depreciation(F.lit(float(costs.yearly_depreciation))),
    )
    return statements.select(
        "bike_id",
        "total_trips",
        "active_days",
        *REVENUE_COLUMNS,
        "total_revenue",
        *FLAT_COST_COLUMNS,
        "total_costs",
        "profit",
        "profit_margin",
    )


def with_revenue(totals: DataFrame, tariff: Tariff) -> DataFrame:
    """Add ``active_days`` and revenue columns to the totals of ``bikes.revenue_measures``."""
    subscription_revenue = bikes.subscription_revenue(tariff)
    return totals.withColumns(
        {
            "active_days": bikes.active_days(),
            "subscription_revenue": subscription_revenue,
            "total_revenue": F.col("trip_revenue") + subscription_revenue,
        }
    )


def monthly_profit() -> Column:
    return F.col("profit") / _active_months()


def payback_months() -> Column:
    """Return the payback period in months, or null if the bike is not profitable."""
    return F.when(F.col("profit") > 0, F.try_divide("bike_price", monthly_profit()))


def compute_payback(economics: DataFrame) -> DataFrame:
    """Compute each bike's payback period and its payback status relative to its lifespan."""
    status = case_when(
        [
            (F.col("profit") <= 0, "never"),
            (F.col("profit") >= F.col("bike_price"), "paid_back"),
            (payback_months() <= F.col("bike_lifespan") * 12, "within_lifespan"),
        ],
        "beyond_lifespan",
    )
    return economics.select(
        "bike_id",
        "category",
        "bike_price",
        "profit",
        *alias_columns(
            monthly_profit=monthly_profit(),
            payback_months=payback_months(),
            status=status,
        ),
    )


def compute_irr(economics: DataFrame) -> DataFrame:
    """Compute each bike's monthly internal rate of return, adding back non-cash depreciation."""
    months = F.ceil(_active_months())
    monthly_cash = (F.col("profit") + F.col("depreciation_cost")) / months
    cash_flows = economics.select(
        "bike_id",
        "bike_price",
        *alias_columns(months=months, monthly_cash=monthly_cash),
    )
    rate = finance.annuity_rate("bike_price", "monthly_cash", "months")
    return cash_flows.withColumn("monthly_irr", rate)


def profit_by_station(
    trips: DataFrame, economics: DataFrame, tariff: Tariff = Tariff()
) -> DataFrame:
    """Sum profit by origin station, allocating each bike's fees and costs evenly over its trips."""
    allocations = economics.select(
        *alias_columns(
            bikeid="bike_id",
            fee_share=F.col("subscription_revenue") / F.col("total_trips"),
            cost_share=F.col("total_costs") / F.col("total_trips"),
        )
    )
    fare = F.coalesce(pricing.trip_price(tariff), F.lit(0.0))
    departures = bikes.filter_non_null_bike_id(trips).select(
        "bikeid",
        *alias_columns(station_id="from_station_id", trips=F.lit(1), trip_revenue=fare),
    )
    trip_aggs = alias_columns(trips=F.sum("trips"), trip_revenue=F.sum("trip_revenue"))
    if is_broadcastable(allocations):
        allocations = F.broadcast(allocations)
    else:
        # Pre-aggregate to limit join skew: each bike contributes at most one row per station.
        departures = departures.groupBy("bikeid", "station_id").agg(*trip_aggs)
    allocation_aggs = alias_columns(
        subscription_revenue=F.sum(F.col("trips") * F.col("fee_share")),
        costs=F.sum(F.col("trips") * F.col("cost_share")),
    )
    stations = (
        departures.join(allocations, "bikeid")
        .groupBy("station_id")
        .agg(*trip_aggs, *allocation_aggs)
    )
    profit = F.col("trip_revenue") + F.col("subscription_revenue") - F.col("costs")
    return stations.withColumns(
        {"profit": profit, "profit_per_trip": profit / F.col("trips")}
    )


def _active_months() -> Column:
    return F.col("active_days") / DAYS_PER_BILLING_MONTH


def _depreciation(yearly_amount: Column) -> Column:
    return yearly_amount * (F.col("active_days") / DAYS_PER_YEAR)


def _standing_costs(policy: FleetPolicy | FlatCostPolicy) -> dict[str, Column]:
    months = _active_months()
    return {
        "insurance_cost": months * policy.insurance_per_month,
        "storage_cost": months * policy.storage_per_month,
    }


def _with_profit(bike_revenue: DataFrame, **costs: Column) -> DataFrame:
    total_costs = sum(map(F.col, costs))
    profit = F.col("total_revenue") - total_costs
    return bike_revenue.withColumns(costs).withColumns(
        {
            "bike_id": F.col("bikeid"),
            "total_costs": total_costs,
            "profit": profit,
            "profit_margin": profit_margin(profit, "total_revenue"),
        }
    )
