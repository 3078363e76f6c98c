"""Deduplication and upserts of ride versions from redelivered monthly files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators import cleaning
from spokewise.policy import CleaningRules
from spokewise.scaling.joins import broadcast_if_small
from spokewise.scaling.versions import get_top_row_per_key, deduplicate_by_key

# A ride's current version is the one that sorts highest by these columns.
RIDE_PRECEDENCE = ("delivered_at", "source_file", "ended_at", "started_at")
# A file's first delivery has a null timestamp and sorts before all others.
DELIVERY_KEY = ("delivered_at", "source_file")


def delivery_time() -> Column:
    """Return ``delivered_at`` as a chronologically sortable string, empty for a first delivery."""
    return F.coalesce(F.col("delivered_at").cast("string"), F.lit(""))


def delivered_at(time: str) -> Column:
    """Match rows with the given ``delivery_time``, in a form that allows predicate pushdown."""
    return F.col("delivered_at").eqNullSafe(F.lit(time or None).cast("timestamp_ntz"))


def filter_by_deliveries(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter the feed to the given materialized deliveries, pruning earlier ones from the scan."""
    (earliest_time,) = deliveries.agg(F.min(delivery_time())).first()
    if earliest_time:
        feed = feed.filter(
            F.col("delivered_at") >= F.lit(earliest_time).cast("timestamp_ntz")
        )
    join_keys = broadcast_if_small(
        deliveries.select(*DELIVERY_KEY).toDF("wanted_time", "wanted_file")
    )
    join_condition = F.expr(
        "delivered_at <=> wanted_time AND source_file = wanted_file"
    )
    return feed.join(join_keys, join_condition, "left_semi")


def with_removed_flag(versions: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add each version's duration and set ``removed`` if it is null or out of bounds."""
    is_valid = cleaning.is_plausible("ride_length_seconds", rules).eqNullSafe(True)
    versions_with_duration = versions.withColumn(
        "ride_length_seconds", cleaning.ride_length()
    )
    return versions_with_duration.withColumn("removed", ~is_valid)


def get_current_versions(feed: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the latest version for each non-null ``ride_id``, with its ``removed`` flag."""
    latest = deduplicate_by_key(
        feed.dropna(subset="ride_id"), "ride_id", RIDE_PRECEDENCE
    )
    return with_removed_flag(latest.drop("copies"), rules)


def upsert_versions(
    current: DataFrame, updates: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Upsert a delivery into the current versions, comparing only the ride ids it contains."""
    updated_ids = updates.select("ride_id").dropna().distinct()
    matched = current.join(updated_ids, "ride_id", "left_semi").select(*updates.columns)
    latest = get_top_row_per_key(matched.union(updates), ["ride_id"], RIDE_PRECEDENCE)
    unchanged = current.join(updated_ids, "ride_id", "left_anti")
    return unchanged.unionByName(with_removed_flag(latest.drop("copies"), rules))


def find_affected_files(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current and incoming source files of the rides in each ``delivered_at`` batch.

    The current ids are scanned once, regardless of the number of deliveries.
    """
    versions = updates.select("ride_id", "source_file", "delivered_at").distinct()
    ride_files = current.select("ride_id", "source_file").union(
        versions.drop("delivered_at")
    )
    return (
        versions.drop("source_file")
        .join(ride_files, "ride_id")
        .drop("ride_id")
        .distinct()
    )
