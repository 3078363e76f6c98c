"""Join helpers for lookup tables of unknown size and for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.scaling.ordered import estimate_skewed_group_sizes
from spokewise.session import BROADCAST_ROWS, get_shuffle_partitions

# Smaller salt buckets do not justify the overhead of a separate task.
MIN_ROWS_PER_SALT = 32


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the lookup can be broadcast. Runs a count; materialize costly inputs first."""
    return lookup.count() <= BROADCAST_ROWS.of(lookup.sparkSession)


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup table is small. Runs a count if ``row_count`` is None.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    row_count = lookup.count() if row_count is None else row_count
    return (
        F.broadcast(lookup)
        if row_count <= BROADCAST_ROWS.of(lookup.sparkSession)
        else lookup
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table of any size whose join key is unique and non-null.

    If the table is too large to broadcast, only its rows for the skewed keys are broadcast.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    is_skewed = F.col(key).isin(list(estimate_skewed_group_sizes(df, key)))
    skewed_df = df.filter(is_skewed).join(
        F.broadcast(lookup.filter(is_skewed)), key, how
    )
    return df.filter(~is_skewed).join(lookup, key, how).union(skewed_df)


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the materialized ``groups``, which has one row per key with its ``count``.

    Keys with more than one task's share of the rows are salted by hashing the ``salt_by``
    columns. There cannot be more such keys than tasks, so the list is safe to broadcast.
    If ``groups`` is too wide to materialize, pass its materialized keys and counts as ``counts``.
    """
    counts = groups if counts is None else counts
    max_group_size, total_rows = counts.agg(F.max("count"), F.sum("count")).first()
    rows_per_salt = max(
        (total_rows or 0) / get_shuffle_partitions(df.sparkSession), MIN_ROWS_PER_SALT
    )
    if not total_rows or max_group_size <= rows_per_salt:
        return df.join(groups, list(keys), how)
    num_salts = F.ceil(F.col("count") / rows_per_salt)
    skewed_keys = F.broadcast(
        counts.filter(num_salts > 1).select(*keys, num_salts.alias("lanes"))
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*salt_by), "lanes"), F.lit(0))
    salted_df = (
        df.join(skewed_keys, list(keys), "left").withColumn("lane", salt).drop("lanes")
    )
    replicated_groups = groups.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_groups, [*keys, "lane"], how).drop("lane")
