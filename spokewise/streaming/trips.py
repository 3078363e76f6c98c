"""Streaming jobs for trips, which, unlike rides, have a bike ID and can be priced."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import calendar, alias_columns, pricing
from spokewise.functions.numbers import total
from spokewise.operators import bike_timeline, bikes, economics
from spokewise.policy import Tariff
from spokewise.scaling.measures import Measures
from spokewise.sources.outputs import resolve_output_dir
from spokewise.sources.stored import StoredTable
from spokewise.streaming import runner
from spokewise.streaming.runner import TriggerConfig

WINDOW_DAYS = 7
_PRICING_COLUMNS = ("starttime", "tripduration", "usertype")


def stream_rolling_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    tariff: Tariff = Tariff(),
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Maintain revenue per payer over sliding windows of ``window_days``, starting each midnight.

    The state holds daily totals, which are exploded into windows to avoid exploding every trip.
    """
    trips_df = runner.read_file_stream(
        spark, data_dir, "trips", trigger_config, _PRICING_COLUMNS
    )
    daily_df = trips_df.groupBy(
        *alias_columns(day=calendar.date_of("starttime"), payer=pricing.payer())
    ).agg(*alias_columns(trips=F.count("*"), revenue=total(pricing.trip_price(tariff))))

    def aggregate_windows(state_df: DataFrame) -> DataFrame:
        window_starts = F.explode(F.sequence(F.col("day") - (window_days - 1), "day"))
        return (
            state_df.withColumn("first_day", window_starts)
            .groupBy(calendar.midnight_of("first_day").alias("window_start"), "payer")
            .agg(*alias_columns(trips=F.sum("trips"), revenue=F.sum("revenue")))
        )

    output_path = resolve_output_dir(spark, output_dir, "rolling-revenue")
    return runner.overwrite_each_batch(
        daily_df,
        output_path,
        trigger_config,
        present=aggregate_windows,
        built_with=tariff,
    )


def stream_bike_economics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    tariff: Tariff = Tariff(),
) -> DataFrame:
    """Maintain each bike's trip count, service time, revenue and last known station.

    Each micro-batch appends rows only for the bikes it contains. Reads return the latest per bike.
    """
    last_stop = F.struct("stoptime", "to_station_id")
    measures = bikes.revenue_measures(tariff) | Measures(last_stop=(F.max, last_stop))

    def add_derived_columns(totals_df: DataFrame) -> DataFrame:
        revenue_df = economics.with_revenue(totals_df, tariff)
        return revenue_df.withColumn(
            "last_station_id", F.col("last_stop.to_station_id")
        )

    def merge_totals(
        table: StoredTable, totals_df: DataFrame
    ) -> tuple[DataFrame, tuple]:
        if table.partitions:
            combined_df = table.read_keys(totals_df.select("bikeid")).unionByName(
                totals_df
            )
            totals_df = add_derived_columns(measures.merge(combined_df, "bikeid"))
        return totals_df, ()

    required_columns = (*_PRICING_COLUMNS, "bikeid", "stoptime", "to_station_id")
    stored_df = runner.merge_batches(
        runner.read_file_stream(
            spark, data_dir, "trips", trigger_config, required_columns
        ),
        resolve_output_dir(spark, output_dir, "live-economics"),
        trigger_config,
        summarise=lambda batch_df: add_derived_columns(
            bikes.bike_totals(batch_df, measures)
        ),
        merge=merge_totals,
        partition=F.lit("all"),
        built_with=tariff,
        versions=("bikeid", "total_trips"),
    )
    return stored_df.select(
        "bikeid",
        "total_trips",
        "first_start",
        "last_start",
        "active_days",
        *economics.REVENUE_COLUMNS,
        "total_revenue",
        "last_station_id",
    )


def stream_bike_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    gap: timedelta = bike_timeline.SESSION_GAP,
) -> DataFrame:
    """Incrementally sessionize each bike's trips. A late-arriving trip may merge two sessions.

    Sessions are partitioned by the months of their first and last trip starts, so a micro-batch
    rewrites only the partitions that overlap the months within ``gap`` of its trips.
    """

    def merge(
        table: StoredTable, partial_sessions_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        partitions = _find_candidate_partitions(table, partial_sessions_df, gap)
        return (
            bike_timeline.merge_sessions(
                table.read(partitions).unionByName(partial_sessions_df), gap
            ),
            partitions,
        )

    return runner.merge_batches(
        runner.read_file_stream(
            spark, data_dir, "trips", trigger_config, bike_timeline.SESSION_COLUMNS
        ),
        resolve_output_dir(spark, output_dir, "bike-sessions"),
        trigger_config,
        summarise=lambda batch_df: bike_timeline.build_partial_sessions(batch_df, gap),
        merge=merge,
        partition=_month_range_key("session_start", "last_start"),
        built_with=gap,
    )


def _month_range_key(start: Column | str, end: Column | str) -> Column:
    return F.concat_ws("-to-", calendar.month_key(start), calendar.month_key(end))


def _find_candidate_partitions(
    table: StoredTable, partial_sessions_df: DataFrame, gap: timedelta
) -> list[str]:
    """Return the partitions that may contain a session within ``gap`` of a new partial session."""
    if not table.partitions:
        return []
    range_key = _month_range_key(
        F.col("session_start") - gap, F.col("last_start") + gap
    )
    range_rows = partial_sessions_df.select(range_key).distinct().collect()
    month_ranges = [key.split("-to-") for (key,) in range_rows]

    def overlaps_batch(partition_key: str) -> bool:
        first_month, last_month = partition_key.split("-to-")
        return any(
            first_month <= end and start <= last_month for start, end in month_ranges
        )

    return list(filter(overlaps_batch, table.partitions))
