"""Incremental updates to the stored rides when monthly files are added or reissued.

Rows are committed atomically with the ledger of applied deliveries. An interrupted run can
therefore be restarted with the same ``output_dir`` and resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import alias_columns
from spokewise.operators import cleaning, deliveries
from spokewise.operators.deliveries import DELIVERY_KEY, delivery_time
from spokewise.policy import CleaningRules
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import broadcast_if_small
from spokewise.scaling.scratch import ScratchDirectory
from spokewise.sources.files import join_path
from spokewise.sources.outputs import resolve_output_dir
from spokewise.sources.stored import StoredTable, to_partition_label
from spokewise.sources.tables import read_table

# Ledger schemas: the current delivery of each file, and the deliveries already merged.
_FILE_LEDGER_SCHEMA = (
    "source_file string, delivered_at timestamp_ntz, rides_before bigint"
)
_MERGED_DELIVERIES_SCHEMA = "delivered_at timestamp_ntz, source_file string"


def reload_reissued_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Store valid rides partitioned by monthly file, overwriting each with its latest delivery.

    Only new and reissued files are written. Returns each file's current delivery and its ride
    counts before and after.
    """
    rides, reissues = _read_feed(spark, data_dir)
    table_path = join_path(
        resolve_output_dir(spark, output_dir, "monthly-rides"), "rides"
    )
    schema = cleaning.filter_valid_rides(rides, rules).schema
    table = StoredTable(
        spark, table_path, schema, to_partition_label("source_file"), rules
    )
    _add_new_files(table, rides, rules)
    _replace_files(table, reissues, rules)

    agg_exprs = alias_columns(
        rides_after=F.count("*"),
        distinct_rides=F.count_distinct("ride_id"),
        total_seconds=F.sum("ride_length_seconds"),
    )
    file_stats = table.read().groupBy("source_file").agg(*agg_exprs)
    return (
        table.ledger(_FILE_LEDGER_SCHEMA)
        .join(file_stats, "source_file", "left")
        .fillna(0)
    )


def upsert_reissued_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Upsert deliveries in chronological order, keeping one current row per ride.

    A ride whose current version is invalid is soft-deleted, so a late-arriving older delivery
    cannot restore it. Rows without a ride ID are quarantined in ``unidentified``.
    """
    rides, reissues = _read_feed(spark, data_dir)
    feed = rides.union(reissues)
    target_dir = resolve_output_dir(spark, output_dir, "current-rides")
    schema = deliveries.with_removed_flag(feed, rules).schema
    partition_expr = to_partition_label("source_file")
    table = StoredTable(
        spark,
        join_path(target_dir, "rides"),
        schema,
        partition_expr,
        rules,
        hide="removed",
    )
    feed_deliveries = feed.select(*DELIVERY_KEY).distinct()
    pending = materialize(
        feed_deliveries.subtract(table.ledger(_MERGED_DELIVERIES_SCHEMA))
    )

    if not pending.isEmpty():
        _quarantine_rows(
            deliveries.filter_by_deliveries(feed, pending),
            join_path(target_dir, "unidentified"),
        )
    if not table.exists:
        is_initial = F.col("delivered_at").isNull()
        table.commit(
            deliveries.get_current_versions(rides, rules),
            ledger=pending.filter(is_initial),
        )
        pending = pending.filter(~is_initial)
    _merge_deliveries(table, feed, pending, rules)
    return table.visible().select(
        "ride_id",
        "source_file",
        "delivered_at",
        "started_at",
        "ended_at",
        "ride_length_seconds",
    )


def _read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the initial deliveries, which have a null ``delivered_at``, and the reissues."""
    required_columns = ("ride_id", "started_at", "ended_at", "source_file")
    rides = read_table(spark, data_dir, "rides", required_columns)
    rides = rides.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
    return rides, read_table(spark, data_dir, "ride_reissues", rides.columns).select(
        *rides.columns
    )


def _add_new_files(table: StoredTable, rides: DataFrame, rules: CleaningRules) -> None:
    """Store unprocessed initial deliveries, skipping any already superseded by a reissue."""

    def exclude_files(files: DataFrame) -> DataFrame:
        return rides.join(broadcast_if_small(files), "source_file", "left_anti")

    ledger = table.ledger(_FILE_LEDGER_SCHEMA)
    valid_count = F.count_if(
        cleaning.is_plausible(cleaning.ride_length(), rules)
    ).alias("rides_before")
    uncounted_rides = exclude_files(ledger.dropna(subset="rides_before"))
    counts = materialize(uncounted_rides.groupBy("source_file").agg(valid_count))
    if not (table.exists and counts.isEmpty()):
        valid_rides = cleaning.filter_valid_rides(exclude_files(ledger), rules)
        table.commit(valid_rides, gather=False, ledger=_update_ledger(ledger, counts))


def _replace_files(
    table: StoredTable, reissues: DataFrame, rules: CleaningRules
) -> None:
    ledger = table.ledger(_FILE_LEDGER_SCHEMA)
    updated_ledger = _update_ledger(ledger, reissues.select(*DELIVERY_KEY))
    pending = materialize(
        updated_ledger.select(*DELIVERY_KEY).subtract(ledger.select(*DELIVERY_KEY))
    )
    if not pending.isEmpty():
        valid_rides = cleaning.filter_valid_rides(
            deliveries.filter_by_deliveries(reissues, pending), rules
        )
        table.commit(
            valid_rides,
            table.partitions_of(pending),
            gather=False,
            ledger=_update_ledger(ledger, pending),
        )


def _update_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the file ledger with new ride counts or delivery times merged in."""
    by_file = ledger.unionByName(updates, allowMissingColumns=True).groupBy(
        "source_file"
    )
    return by_file.agg(
        *(F.max(name).alias(name) for name in ("delivered_at", "rides_before"))
    )


def _merge_deliveries(
    table: StoredTable, feed: DataFrame, pending: DataFrame, rules: CleaningRules
) -> None:
    """Upsert pending deliveries in chronological order, with one commit per delivery time."""
    delivery_times = sorted(
        time for (time,) in pending.select(delivery_time()).distinct().collect()
    )
    if not delivery_times:
        return
    with ScratchDirectory(table.spark) as scratch:
        staged_df = scratch.table(
            deliveries.filter_by_deliveries(feed, pending), "delivered_at"
        )
        affected_files = materialize(
            deliveries.find_affected_files(table.read(), staged_df)
        )
        for in_batch in map(deliveries.delivered_at, delivery_times):
            affected_partitions = table.partitions_of(affected_files.filter(in_batch))
            upserted_df = deliveries.upsert_versions(
                table.read(affected_partitions), staged_df.filter(in_batch), rules
            )
            updated_ledger = table.ledger(_MERGED_DELIVERIES_SCHEMA).unionByName(
                pending.filter(in_batch)
            )
            table.commit(
                upserted_df, affected_partitions, gather=False, ledger=updated_ledger
            )


def _quarantine_rows(df: DataFrame, path: str) -> None:
    """Quarantine rows without a ride ID, replacing any copies written by an earlier run."""
    unidentified_df = df.filter(F.col("ride_id").isNull())
    table = StoredTable(
        df.sparkSession, path, df.schema, to_partition_label(delivery_time())
    )
    affected_partitions = table.partitions_of(unidentified_df)
    if affected_partitions:
        unidentified_df = (
            table.read(affected_partitions)
            .exceptAll(unidentified_df)
            .union(unidentified_df)
        )
    table.commit(unidentified_df, affected_partitions)
