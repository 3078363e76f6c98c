"""Exact-size stratified random sampling, deterministic for a given input and seed.

Each row gets a random priority, and each stratum keeps the rows with the lowest values. Priorities
are hashes, so the sample is unaffected by partitioning or task retries. Only the few candidate
rows below a priority cutoff are sorted (Meng, "Scalable simple random sampling and
stratified sampling", 2013).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, calendar, labels, alias_columns, pricing
from spokewise.functions.numbers import literal_at
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.measures import Measures
from spokewise.scaling.ordered import apply_to_groups
from spokewise.scaling.versions import replicate_rows

_STRATA = range(1, 2 * len(labels.SEASONS) + 1)


def sample_by_season_and_payer(
    trips: DataFrame, one_in: int = 100, seed: int = 0, assume_unique: bool = False
) -> DataFrame:
    """Sample 1/``one_in`` of each season and payer stratum, rounded up, and add a ``weight``.

    Set ``assume_unique`` if all rows are distinct, e.g. because they include their file position;
    most rows are then filtered out during the scan. Otherwise duplicate rows must be grouped
    first so that they can be sampled independently.
    """
    stratum = calendar.season("starttime") * 2 - pricing.is_customer_fare().cast("int")
    stratified = trips.withColumn("stratum", stratum)
    stratum_counts = dict(stratified.groupBy("stratum").count().take(len(_STRATA)))
    sizes = [stratum_counts.get(stratum_id, 0) for stratum_id in _STRATA]
    quotas = [-(-size // one_in) for size in sizes]
    # The probability that too few rows fall below the cutoff to fill the quota is under 1e-20.
    cutoffs = [
        (quota + 12 * math.sqrt(quota) + 100) / max(size, 1)
        for size, quota in zip(sizes, quotas, strict=True)
    ]

    candidates = materialize(
        _sample_candidates(
            stratified, literal_at(cutoffs, "stratum"), seed, assume_unique
        )
    )
    preceding_count = Measures(ahead=(F.sum, F.lit(1)))
    ranked = apply_to_groups(
        candidates,
        "stratum",
        lambda df, groups: groups.fold_earlier(df, ["priority"], preceding_count),
    )
    size = literal_at(sizes, "stratum").cast("long")
    quota = literal_at(quotas, "stratum")
    return ranked.filter(F.coalesce("ahead", F.lit(0)) < quota).select(
        *trips.columns,
        *alias_columns(
            season_ru=labels.season_label("starttime"),
            payer=pricing.payer(),
            stratum_rows=size,
            weight=size / quota,
        ),
    )


def _sample_candidates(
    df: DataFrame, cutoff: Column, seed: int, assume_unique: bool
) -> DataFrame:
    """Return the rows whose ``priority`` is below the cutoff; duplicates get independent priorities.

    The minimum priority of each duplicate group is sampled directly, so most groups are filtered
    out before being expanded back into individual rows.
    """

    def hash_to_uniform(*extra_columns: ColumnOrName) -> Column:
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), *df.columns, *extra_columns), 11
            )
            / 2.0**53
        )

    if assume_unique:
        return df.withColumn("priority", hash_to_uniform()).filter(
            F.col("priority") < cutoff
        )
    num_copies = F.col("count")
    min_priority = F.col("lowest")
    priority = F.when(F.col("copy") == 0, min_priority).otherwise(
        min_priority + (1 - min_priority) * hash_to_uniform("copy")
    )
    candidate_groups = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("lowest", -F.expm1(F.log1p(-hash_to_uniform()) / num_copies))
        .filter(min_priority < cutoff)
    )
    candidates = replicate_rows(candidate_groups, num_copies).select(
        *df.columns, priority.alias("priority")
    )
    return candidates.filter(F.col("priority") < cutoff)
