"""Streaming jobs for the monthly ride feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import calendar, explode_records, alias_columns
from spokewise.functions.numbers import percent
from spokewise.operators import cleaning, stations
from spokewise.policy import CleaningRules
from spokewise.scaling.versions import get_top_row_per_key
from spokewise.sources.outputs import resolve_output_dir
from spokewise.sources.stored import StoredTable
from spokewise.streaming import runner
from spokewise.streaming.runner import TriggerConfig

RIDE_KEY = ("ride_id", "started_at", "ended_at")


def stream_clean_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Append valid incoming rides to ``rides_combined`` and invalid ones to ``quarantine``."""
    required_cols = ("ride_id", "source_file", *cleaning.STATION_NAME_COLUMNS)
    rides_df = cleaning.with_outcome(
        _read_rides_stream(spark, data_dir, trigger, *required_cols), rules
    )
    is_valid = F.col("outcome") == cleaning.KEPT
    valid_df, rejected_df = runner.append_streams(
        resolve_output_dir(spark, output_dir, "cleaned-rides"),
        trigger,
        rides_combined=rides_df.filter(is_valid),
        quarantine=rides_df.filter(~is_valid),
    )
    return valid_df.unionByName(rejected_df).select(
        *RIDE_KEY,
        *cleaning.STATION_NAME_COLUMNS,
        "source_file",
        "year",
        "ride_length_seconds",
        "outcome",
    )


def stream_unique_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Append valid rides, deduplicating across batches no matter how late duplicates arrive.

    Duplicates share a start time, so each batch is checked only against the partitions for the
    months in which its rides start.
    """
    source_df = _read_rides_stream(spark, data_dir, trigger, "ride_id", "source_file")
    rides_df = cleaning.filter_valid_rides(source_df, rules)

    def filter_new_rides(
        table: StoredTable, batch_df: DataFrame
    ) -> tuple[DataFrame, tuple]:
        existing_df = table.read(table.partitions_of(batch_df))
        return batch_df.join(existing_df, list(RIDE_KEY), "left_anti"), ()

    stored_df = runner.merge_batches(
        rides_df,
        resolve_output_dir(spark, output_dir, "unique-rides"),
        trigger,
        summarise=lambda batch_df: get_top_row_per_key(
            batch_df, RIDE_KEY, ["source_file"]
        ).drop("copies"),
        merge=filter_new_rides,
        partition=calendar.month_key("started_at"),
        built_with=rules,
    )
    return stored_df.select(*RIDE_KEY, "ride_length_seconds", "source_file")


def stream_station_hourly_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Maintain hourly departure and arrival counts per station, including late-arriving data."""
    source_df = _read_rides_stream(
        spark, data_dir, trigger, "start_station_id", "end_station_id"
    )
    rides_df = cleaning.filter_valid_rides(source_df, rules)
    events_df = rides_df.select(
        explode_records(
            {
                "station_id": "start_station_id",
                "time": "started_at",
                "departs": F.lit(True),
            },
            {
                "station_id": "end_station_id",
                "time": "ended_at",
                "departs": F.lit(False),
            },
        )
    ).filter(F.col("station_id").isNotNull())
    measures = stations.flow_measures()
    key_cols = ("station_id", "hour_start")

    def with_net_arrivals(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.withColumn("net_arrivals", stations.net_arrivals())

    return runner.merge_batches(
        events_df.withColumn("hour_start", calendar.hour_start("time")),
        resolve_output_dir(spark, output_dir, "station-flow"),
        trigger,
        summarise=lambda batch_df: with_net_arrivals(
            measures.total(batch_df, *key_cols)
        ),
        merge=runner.make_partition_merge(
            lambda df: with_net_arrivals(measures.merge(df, *key_cols))
        ),
        partition=calendar.month_key("hour_start"),
        built_with=rules,
    )


def stream_month_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Maintain monthly ride counts, average duration, and member and off-station percentages."""
    source_df = _read_rides_stream(
        spark, data_dir, trigger, "member_casual", "start_station_name"
    )
    rides_df = cleaning.filter_valid_rides(source_df, rules)
    monthly_df = rides_df.groupBy(
        calendar.month_start("started_at").alias("month")
    ).agg(
        *alias_columns(
            rides=F.count("*"),
            avg_duration=F.avg("ride_length_seconds"),
            members=F.count_if(F.col("member_casual") == cleaning.MEMBER),
            off_station=F.count_if(F.col("start_station_name").isNull()),
        )
    )
    profile_cols = alias_columns(
        year_month=calendar.month_key("month"),
        rides="rides",
        avg_duration="avg_duration",
        member_pct=percent("members", "rides"),
        off_station_pct=percent("off_station", "rides"),
    )
    output_path = resolve_output_dir(spark, output_dir, "month-profile")
    return runner.overwrite_each_batch(
        monthly_df,
        output_path,
        trigger,
        present=lambda df: df.select(*profile_cols),
        built_with=rules,
    )


def _read_rides_stream(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig, *required_cols: str
) -> DataFrame:
    return runner.read_file_stream(
        spark, data_dir, "rides", trigger, ("started_at", "ended_at", *required_cols)
    )
