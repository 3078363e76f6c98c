"""Fleet history: monthly ledgers, category transitions and cohort survival.

Trips are first aggregated per bike and month or year, so each bike's window partition has one
row per calendar period regardless of its trip count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import calendar, explode_records, alias_columns, pricing
from spokewise.functions.numbers import percent, percent_of_total, total
from spokewise.operators import bikes
from spokewise.policy import FleetPolicy, Tariff
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.quantiles import count_quantiles

ABSENT = "absent"


def build_monthly_ledger(
    trips: DataFrame, tariff: Tariff = Tariff(), fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Return monthly trips and fare revenue per bike, zero-filling gaps between active months."""
    active_months = (
        bikes.filter_non_null_bike_id(trips)
        .groupBy("bikeid", calendar.month_index("starttime").alias("month"))
        .agg(
            *alias_columns(
                trips=F.count("*"), revenue=total(pricing.trip_price(tariff))
            )
        )
    )
    month = F.col("month")
    bike_window = Window.partitionBy("bikeid").orderBy("month")
    month_gap = month - F.lag("month").over(bike_window)
    active_months = active_months.withColumns(
        {
            "running_revenue": F.sum("revenue").over(bike_window),
            "trips_before": F.when(month_gap > 1, 0).otherwise(
                F.lag("trips").over(bike_window)
            ),
            "idle_months": F.coalesce(
                F.lead("month").over(bike_window) - month - 1, F.lit(0)
            ),
        }
    )
    # Explode each active month into its own row plus one row per idle month that follows it.
    all_months = active_months.withColumn(
        "after", F.explode(F.sequence(F.lit(0), "idle_months"))
    )
    offset, count = F.col("after"), F.col("trips")
    change = (
        F.when(offset == 0, count - F.col("trips_before"))
        .when(offset == 1, -count)
        .otherwise(0)
    )
    return all_months.select(
        "bikeid",
        *alias_columns(
            month_start=calendar.month_index_to_date(month + offset),
            trips=F.when(offset == 0, count).otherwise(0),
            revenue=F.when(offset == 0, F.col("revenue")).otherwise(0.0),
            running_revenue="running_revenue",
            price_earned=F.col("running_revenue") >= fleet.list_price,
            trips_change=change,
        ),
    )


def count_category_transitions(
    trips: DataFrame, fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Count year-over-year category transitions, including bikes joining or leaving the fleet."""
    year = F.col("year")
    bike_window = Window.partitionBy("bikeid").orderBy("year")
    was_active_prior_year = F.lag(year).over(bike_window) == year - 1
    bike_years = _classify_bikes_by_year(trips, fleet).withColumns(
        {
            "place_before": F.when(
                was_active_prior_year, F.lag("place").over(bike_window)
            ),
            "stays": F.lead(year).over(bike_window).eqNullSafe(year + 1),
        }
    )
    active_record = {"year": year, "before": "place_before", "now": "place"}
    exit_record = {
        "year": F.when(~F.col("stays"), year + 1),
        "before": "place",
        "now": F.lit(None),
    }
    transitions = (
        bike_years.select(
            "first_year", "last_year", explode_records(active_record, exit_record)
        )
        .filter((year > F.col("first_year")) & (year <= F.col("last_year")))
        .groupBy("year", "before", "now")
        .count()
    )

    def to_label(index_column: str) -> Column:
        return F.coalesce(bikes.category_label(index_column, fleet), F.lit(ABSENT))

    labelled = transitions.select(
        "year",
        *alias_columns(
            from_category=to_label("before"), to_category=to_label("now"), bikes="count"
        ),
    )
    return labelled.withColumn(
        "share_pct", percent_of_total("bikes", "year", "from_category")
    )


def compute_cohort_survival(trips: DataFrame) -> DataFrame:
    """Count bikes that could have reached, and did reach, each age in months per yearly cohort."""
    lifetimes = (
        bikes.filter_non_null_bike_id(trips)
        .groupBy("bikeid")
        .agg(
            calendar.month_index(F.min("starttime")).alias("first_month"),
            calendar.month_index(F.max("starttime")).alias("last_month"),
        )
    )
    # This leaves one row per (first_month, last_month) pair, regardless of fleet size.
    counts = lifetimes.groupBy("first_month", "last_month").count()
    counts = counts.withColumn(
        "final_month", F.max("last_month").over(Window.partitionBy())
    )

    first_month, zero = F.col("first_month"), F.lit(0)
    max_ages = counts.select(
        F.floor(first_month / 12).cast("int").alias("cohort_year"),
        explode_records(
            {
                "age": F.col("final_month") - first_month,
                "observed": "count",
                "surviving": zero,
            },
            {
                "age": F.col("last_month") - first_month,
                "observed": zero,
                "surviving": "count",
            },
        ),
    )
    counts_by_age = max_ages.groupBy("cohort_year", "age").agg(
        *alias_columns(observed=F.sum("observed"), surviving=F.sum("surviving"))
    )
    # Use a reverse cumulative sum so each bike counts at its maximum age and all younger ages.
    cohort_window = Window.partitionBy("cohort_year").orderBy(F.desc("age"))
    survival_curve = counts_by_age.withColumns(
        {
            "observed_bikes": F.sum("observed").over(cohort_window),
            "surviving_bikes": F.sum("surviving").over(cohort_window),
            "from_age": F.lead("age", 1, -1).over(cohort_window) + 1,
        }
    )
    return survival_curve.select(
        "cohort_year",
        F.explode(F.sequence("from_age", "age")).alias("age_months"),
        "observed_bikes",
        "surviving_bikes",
        percent("surviving_bikes", "observed_bikes").alias("survival_pct"),
    )


def _classify_bikes_by_year(trips: DataFrame, fleet: FleetPolicy) -> DataFrame:
    """Return each bike's yearly category index (``place``) and the fleet's first and last year."""
    year = F.year("starttime").alias("year")
    bike_years = materialize(
        bikes.load_measures().total(
            bikes.filter_non_null_bike_id(trips), "bikeid", year
        )
    )
    global_window = Window.partitionBy()
    thresholds = count_quantiles(
        bike_years, ["year"], numbered_trips=fleet.load_quantiles
    ).withColumns(
        {
            "first_year": F.min("year").over(global_window),
            "last_year": F.max("year").over(global_window),
        }
    )
    quantiles = [
        F.col("numbered_trips_quantiles")[i] for i in range(len(fleet.load_quantiles))
    ]
    category_index = bikes.load_category("numbered_trips", quantiles)
    # The thresholds have one row per year, so they are small enough to broadcast.
    return bike_years.join(F.broadcast(thresholds), "year").withColumn(
        "place", category_index
    )
