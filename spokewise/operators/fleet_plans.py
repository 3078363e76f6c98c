"""Fleet planning: bike rotation to balance wear, renewal, and category mix scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import calendar, explode_records, case_when, alias_columns
from spokewise.functions.labels import ALL
from spokewise.functions.numbers import percent, total
from spokewise.operators import bikes, economics
from spokewise.policy import DAYS_PER_YEAR, FleetPolicy, Tariff
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import join_lookup
from spokewise.scaling.measures import Measures
from spokewise.scaling.ordered import apply_to_groups
from spokewise.scaling.quantiles import count_quantiles

TARGET_PREMIUM_SHARE = 0.4
_SECONDS_PER_YEAR = DAYS_PER_YEAR * calendar.SECONDS_PER_DAY


def find_rotation_pairs(trips: DataFrame) -> DataFrame:
    """Pair high-wear bikes at busy stations with low-wear bikes at quiet ones at each month end.

    Wear is a bike's cumulative count of trips with a non-null ID. Heavy bikes are above the third
    quartile of the month's fleet; light bikes are at or below the first. A pair is kept only if
    the swap moves the heavy bike to a station with fewer departures.
    """
    month = calendar.month_key("starttime").alias("year_month")
    traffic = trips.groupBy(month, F.col("from_station_id").alias("station_id"))
    traffic = traffic.agg(F.count("*").alias("departures"))
    candidates = _find_rotation_candidates(trips).join(
        traffic, ["year_month", "station_id"], "left"
    )
    queued = candidates.fillna(0, "departures").withColumn(
        "queue", F.concat("year_month", "role")
    )

    sign = F.when(F.col("role") == "heavy", -1).otherwise(1)
    sort_keys = [sign * F.col("departures"), sign * F.col("trips"), "bikeid"]
    preceding_count = Measures(ahead=(F.sum, F.lit(1)))
    ranked = apply_to_groups(
        materialize(queued),
        "queue",
        lambda df, groups: groups.fold_earlier(df, sort_keys, preceding_count),
    )
    position = (F.coalesce("ahead", F.lit(0)) + 1).alias("position")
    role_aggs = (
        F.max(F.when(F.col("role") == role, F.col(name))).alias(f"{role}_{name}")
        for role in ("heavy", "light")
        for name in ("bikeid", "trips", "station_id", "departures")
    )
    pairs = ranked.groupBy("year_month", position).agg(*role_aggs)
    return pairs.filter("heavy_departures > light_departures")


def renewal_by_station(
    trips: DataFrame, tariff: Tariff = Tariff(), fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Aggregate bike lifespan consumed by departures and renewals due, per year and station.

    A bike is due for renewal at its first departure from a known station after its lifespan ends.
    """
    totals = bikes.bike_totals(trips, economics.profit_measures(tariff))
    wear_per_trip = (
        F.col("depreciation_cost") / F.col("bike_price") / F.col("total_trips")
    )
    lifespans = economics.build_statements(totals, tariff, fleet).select(
        "bikeid",
        "first_start",
        "bike_lifespan",
        "bike_price",
        wear_per_trip.alias("wear"),
    )
    departures = trips.select(
        "bikeid", "starttime", F.col("from_station_id").alias("station_id")
    )

    age_seconds = calendar.seconds_between("first_start", "starttime")
    is_overdue = age_seconds >= F.col("bike_lifespan") * _SECONDS_PER_YEAR
    bike_usage = (
        join_lookup(departures.dropna(), lifespans, "bikeid")
        .groupBy(
            "bikeid", "bike_price", F.year("starttime").alias("year"), "station_id"
        )
        .agg(
            *alias_columns(
                departures=F.count("*"),
                overdue=F.count_if(is_overdue),
                years=F.sum(age_seconds / _SECONDS_PER_YEAR),
                wear=F.sum("wear"),
                due=F.min(F.when(is_overdue, F.struct("starttime", "station_id"))),
            )
        )
    )
    is_first_overdue = F.col("due") == F.min("due").over(Window.partitionBy("bikeid"))
    metrics = {
        "overdue_departures": F.sum("overdue"),
        "avg_age_years": F.sum("years") / F.sum("departures"),
        "lives_used": F.sum("wear"),
        "bikes_due": F.count_if("falls_due"),
        "renewal_cost": total(F.when(F.col("falls_due"), F.col("bike_price"))),
    }
    by_station = bike_usage.withColumn("falls_due", is_first_overdue).groupBy(
        "year", "station_id"
    )
    busy_rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("departures")))
    return by_station.agg(
        *alias_columns(**metrics, departures=F.sum("departures"))
    ).select("year", "station_id", "departures", busy_rank.alias("busy_rank"), *metrics)


def build_premium_scenarios(
    statements: DataFrame,
    premium_category: str,
    target_share: float = TARGET_PREMIUM_SHARE,
) -> DataFrame:
    """Compare the current fleet with scenarios where ``premium_category`` has the target share.

    One scenario holds the bike count constant and the other the trip count. Per-category averages
    and the relative proportions of the non-premium categories are unchanged.
    """
    if not 0 <= target_share <= 1:
        raise InputError("the target share must lie between 0 and 1")

    def grand_total(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy())

    avg_columns = {
        "trips": "total_trips",
        "investment": "bike_price",
        "profit": "profit",
    }
    categories = statements.groupBy("category").agg(
        F.count("*").alias("now"),
        *(F.avg(column).alias(name) for name, column in avg_columns.items()),
    )
    bike_count = F.col("now")
    avg_trips = F.col("trips")
    is_premium = F.col("category") == premium_category
    # Null if there are no premium bikes, which makes both target scenarios' bike counts null too.
    non_premium_count = grand_total(bike_count) - grand_total(
        F.when(is_premium, bike_count)
    )
    share = F.when(is_premium, target_share).otherwise(
        (1 - target_share) * bike_count / non_premium_count
    )
    target_mix = categories.withColumn("share", share)
    with_fleet_sizes = target_mix.withColumns(
        {
            "same_bikes": grand_total(bike_count),
            "same_trips": F.try_divide(
                grand_total(bike_count * avg_trips),
                grand_total(F.col("share") * avg_trips),
            ),
        }
    )
    scenarios = explode_records(
        {"scenario": F.lit("current"), "bikes": bike_count.cast("double")},
        {
            "scenario": F.lit("same_bikes"),
            "bikes": F.col("share") * F.col("same_bikes"),
        },
        {
            "scenario": F.lit("same_trips"),
            "bikes": F.col("share") * F.col("same_trips"),
        },
    )
    rows = with_fleet_sizes.select("category", *avg_columns, scenarios).dropna(
        subset="bikes"
    )
    rows = rows.withColumn("category", F.explode(F.array("category", F.lit(ALL))))
    weighted_sums = (
        F.sum(F.col("bikes") * F.col(name)).alias(name) for name in avg_columns
    )
    totals = rows.groupBy("scenario", "category").agg(
        F.sum("bikes").alias("bikes"), *weighted_sums
    )
    return totals.withColumn("roi_percent", percent("profit", "investment"))


def _find_rotation_candidates(trips: DataFrame) -> DataFrame:
    """Return each month's heavy and light bikes with their cumulative trips and last station."""
    last_station = F.max(F.struct("starttime", "stoptime", "to_station_id"))[
        "to_station_id"
    ]
    monthly = bikes.filter_non_null_bike_id(trips).groupBy(
        "bikeid", calendar.month_key("starttime").alias("year_month")
    )
    monthly = monthly.agg(
        *alias_columns(trips=F.count("trip_id"), station_id=last_station)
    )
    cumulative_trips = F.sum("trips").over(
        Window.partitionBy("bikeid").orderBy("year_month")
    )
    bike_usage = materialize(monthly.withColumn("trips", cumulative_trips))

    # Safe to broadcast: one row per calendar month.
    quartiles = F.broadcast(
        count_quantiles(bike_usage, ["year_month"], trips=[0.25, 0.75])
    )
    wear = F.col("trips")
    thresholds = F.col("trips_quantiles")
    role = case_when(
        [(wear > thresholds[1], "heavy"), (wear <= thresholds[0], "light")], None
    )
    return (
        bike_usage.join(quartiles, "year_month")
        .withColumn("role", role)
        .drop(thresholds)
        .dropna()
    )
