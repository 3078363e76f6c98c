"""Approximate aggregates using fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import calendar, alias_columns, pricing
from spokewise.functions.labels import ALL
from spokewise.functions.numbers import clamp, finite_or_null
from spokewise.operators import bikes
from spokewise.operators.stations import ROUTE_KEY, filter_known_routes
from spokewise.policy import FleetPolicy
from spokewise.scaling.checkpoints import materialize

# A HyperLogLog sketch with 2^13 registers uses 4 kB and has a relative error of about 1.1%.
SKETCH_PRECISION_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.001
# Per-task frequent-route sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def monthly_bike_sketches(trips: DataFrame) -> DataFrame:
    """Count departures and build a mergeable HLL sketch of bike ids per origin and month."""
    return (
        bikes.filter_non_null_bike_id(trips)
        .filter(F.col("from_station_id").isNotNull())
        .groupBy(
            *alias_columns(
                station_id="from_station_id",
                month_start=calendar.month_start("starttime"),
            )
        )
        .agg(
            *alias_columns(
                departures=F.count("*"),
                bike_sketch=F.hll_sketch_agg("bikeid", SKETCH_PRECISION_BITS),
            )
        )
    )


def active_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate each station's distinct bikes per month, year and overall from monthly sketches."""
    month = calendar.month_key("month_start")
    periods = F.explode(F.array(month, F.substring_index(month, "-", 1), F.lit(ALL)))
    departures = F.sum("departures")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("bike_sketch"))
    return (
        sketches.withColumn("period", periods)
        .groupBy("station_id", "period")
        .agg(
            *alias_columns(
                departures=departures, approx_bikes=clamp(estimate, 1, departures)
            )
        )
    )


def estimate_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate trip duration percentiles per month and payer."""
    quantiles = list(DURATION_QUANTILES.values())
    estimates = F.percentile_approx("tripduration", quantiles, RANK_ACCURACY)
    group_stats = (
        trips.filter(finite_or_null("tripduration").isNotNull())
        .groupBy(
            *alias_columns(
                month=calendar.month_start("starttime"),
                customer=pricing.is_customer_fare(),
            )
        )
        .agg(*alias_columns(trips=F.count("*"), estimates=estimates))
    )
    return group_stats.select(
        *alias_columns(
            year_month=calendar.month_key("month"), payer=pricing.payer_name()
        ),
        "trips",
        *(
            F.col("estimates")[i].alias(name)
            for i, name in enumerate(DURATION_QUANTILES)
        ),
    )


def estimate_load_categories(
    trips: DataFrame, fleet: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Classify bikes by approximate quantiles, returned in ascending order as q1, q2, etc."""
    trip_counts = materialize(bikes.bike_totals(trips, bikes.load_measures()))
    quantiles = fleet.load_quantiles
    approx_quantiles = trip_counts.agg(
        F.percentile_approx("numbered_trips", quantiles, RANK_ACCURACY)
    )
    (estimates,) = approx_quantiles.first()
    thresholds = [float(value) for value in estimates or [0] * len(quantiles)]
    category_index = bikes.load_category("numbered_trips", thresholds)
    return trip_counts.select(
        "bikeid",
        F.col("numbered_trips").alias("total_trips"),
        *(
            F.lit(value).alias(f"q{i}")
            for i, value in enumerate(reversed(thresholds), 1)
        ),
        bikes.category_label(category_index, fleet).alias("category"),
    )


def find_frequent_routes(
    trips: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every route with at least ``min_share`` of trips, and none below half that share.

    A frequent-items sketch tracking m routes has an error of at most 3.5 / m of all trips. The
    sketch is sized to keep that error within a quarter of ``min_share``, so its size is
    independent of the number of trips and routes.
    """
    max_items_tracked = int(16 / min_share)
    routes = filter_known_routes(trips).select(
        *alias_columns(
            route=F.concat_ws(" ", *ROUTE_KEY),
            merge_group=F.spark_partition_id() % _MERGE_GROUPS,
        )
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("route"), F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    counts = (
        routes.groupBy("merge_group")
        .agg(*alias_columns(sketch=sketch, total_trips=F.count("*")))
        # Group by a constant: in a global aggregation, empty partitions emit unreadable sketches.
        .groupBy(F.lit(ALL))
        .agg(*alias_columns(sketch=merged, total_trips=F.sum("total_trips")))
        .select("total_trips", F.inline(top_k))
    )
    station_ids = F.split("item", " ").cast("array<bigint>")
    return counts.filter(
        F.col("count") >= 0.75 * min_share * F.col("total_trips")
    ).select(
        *alias_columns(
            from_station_id=station_ids[0],
            to_station_id=station_ids[1],
            approx_trips="count",
        ),
        "total_trips",
    )
