"""Incremental refresh of the per-bike statements as new trip loads arrive.

Mergeable per-bike totals are stored alongside the statements. A refresh merges in the totals of
the new trips, so its cost depends on the size of the load and the fleet, not on the trip history.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import case_when, alias_columns
from spokewise.operators import bikes, economics
from spokewise.policy import FleetPolicy, Tariff
from spokewise.scaling.checkpoints import materialize
from spokewise.sources import schemas
from spokewise.sources.files import Folder, compute_checksums, combine_checksums
from spokewise.sources.outputs import find_outputs, resolve_output_dir, publishing
from spokewise.sources.tables import read_trips

log = logging.getLogger(__name__)

TOTALS = "bike_totals"
STATEMENTS = "bike_economics"
FILES = "applied_files"


def refresh_bike_economics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
    load: str | None = None,
) -> DataFrame:
    """Idempotently merge the trips in ``data_dir`` into the stored statements as one load.

    ``load`` identifies the load and defaults to its directory path. Reusing a name with different
    trips is rejected, so files added to an applied directory are never silently ignored. A new
    load that duplicates a file from an earlier one is also rejected to prevent double counting.
    """
    trips = read_trips(spark, data_dir, economics.REQUIRED_COLUMNS)
    target_dir = resolve_output_dir(spark, output_dir, "current-economics")
    load = load or Folder(spark, data_dir).address()
    return apply_load(trips, load, target_dir, tariff, fleet, file=F.input_file_name())


def apply_load(
    trips: DataFrame,
    load: str,
    output_dir: str,
    tariff: Tariff = Tariff(),
    fleet: FleetPolicy = FleetPolicy(),
    file: Column | None = None,
) -> DataFrame:
    """Merge the trips unless already applied under any load name, and return the stored statements.

    Each statement includes the bike's category and profit before the latest load, and a status of
    'new', 'reclassified' or 'same'. Quartiles shift, so idle bikes can be reclassified too.
    ``file`` identifies each trip's source file; if omitted, the load is treated as a single file.
    """
    spark = trips.sparkSession
    previous = find_outputs(spark, output_dir)
    applied_loads = previous.details["loads"] if previous else {}
    if previous and previous.details["tariff"] != repr(tariff):
        raise InputError(
            f"the trips behind {output_dir} were priced under another tariff"
        )
    projected_df = trips.select(
        *(name for name in schemas.TRIPS if name in trips.columns)
    )
    file_checksums = materialize(
        compute_checksums(
            projected_df, (F.lit(load) if file is None else file).alias("file")
        )
    )
    load_checksum = combine_checksums(file_checksums)
    if applied_loads.get(load, load_checksum) != load_checksum:
        raise InputError(
            f"the load {load} has changed since it was applied; offer new trips apart"
        )
    if load_checksum in applied_loads.values():
        log.info("the trips of the load %s have been applied already", load)
        return previous.read(STATEMENTS)
    if previous and FILES in previous.datasets:
        file_checksums = _merge_applied_files(previous.read(FILES), file_checksums)

    measures = economics.statement_measures(tariff)
    totals = bikes.aggregate_block_totals(trips, measures)
    if previous:
        totals = bikes.combine_block_totals(previous.read(TOTALS), totals, measures)
    details = {"loads": applied_loads | {load: load_checksum}, "tariff": repr(tariff)}
    with publishing(spark, output_dir, **details) as outputs:
        outputs.write_parquet(FILES, file_checksums)
        outputs.write_parquet(TOTALS, totals)
        bike_totals = bikes.merge_blocks(outputs.read(TOTALS), measures)
        current_df = economics.build_statements(bike_totals, tariff, fleet).select(
            *economics.STATEMENT_COLUMNS
        )
        outputs.write_parquet(
            STATEMENTS,
            _with_change_status(
                current_df,
                previous.read(STATEMENTS) if previous else current_df.limit(0),
            ),
        )
    return outputs.read(STATEMENTS)


def _merge_applied_files(applied_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Union the file lists, raising ``InputError`` if a new file duplicates an applied one."""
    originals = applied_files.withColumnRenamed("file", "original")
    if duplicate := new_files.join(originals, ["row_count", "checksum"]).first():
        raise InputError(
            f"{duplicate.file} repeats the applied {duplicate.original}; offer new trips apart"
        )
    return applied_files.unionByName(new_files)


def _with_change_status(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    previous_values = previous_df.select(
        "bike_id",
        *alias_columns(previous_category="category", previous_profit="profit"),
    )
    previous_category = F.col("previous_category")
    change = case_when(
        [
            (previous_category.isNull(), "new"),
            (previous_category != F.col("category"), "reclassified"),
        ],
        "same",
    )
    return current_df.join(previous_values, "bike_id", "left").withColumn(
        "change", change
    )
