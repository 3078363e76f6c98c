"""Exact quantiles for groups too large for one task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. However, a
quantile depends only on two adjacent values and the number of values below them. For large
groups, a narrow range containing those two is located first, and all other values are clamped
to its bounds. This preserves the quantile while reducing the cardinality seen by ``percentile``.

Quantile p of n values is linearly interpolated at the zero-based position p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, alias_columns
from spokewise.functions.numbers import clamp
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import broadcast_if_small
from spokewise.scaling.ordered import range_partition
from spokewise.session import SLICE_ROWS


def value_counts(
    rows: DataFrame, keys: Sequence[ColumnOrName], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Materialize the frequency (column ``rows``) of each ``value`` per group, including nulls.

    ``extra_aggs`` are computed at the same time, saving callers a second pass over the input.
    """
    counts = rows.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("rows"), *extra_aggs
    )
    return materialize(counts)


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, plus any ``extra_aggs``.

    ``counts`` must have non-null keys, a ``value`` column and its frequency in ``rows``. It is
    read several times, so it should be materialized, like the output of ``value_counts``.
    """
    group_sizes = counts.groupBy(*keys).count()
    max_group_size, total_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    value_exprs = dict.fromkeys(quantiles, F.col("value"))
    if total_rows and max_group_size > SLICE_ROWS.of(counts.sparkSession):
        ranges = materialize(_find_quantile_ranges(counts, keys, quantiles, total_rows))
        counts = counts.join(broadcast_if_small(ranges), list(keys), "left")
        value_exprs = {
            name: clamp(F.col("value"), F.col(f"{name}_low"), F.col(f"{name}_high"))
            for name in quantiles
        }
    quantile_exprs = {
        name: F.percentile(value_exprs[name], p, F.col("rows"))
        for name, p in quantiles.items()
    }
    return counts.groupBy(*keys).agg(*extra_aggs, *alias_columns(**quantile_exprs))


def count_quantiles(
    rows: DataFrame, keys: Sequence[str], **quantiles: Sequence[float]
) -> DataFrame:
    """Compute an array of exact quantiles per group for each named trip or station count column.

    Counts that sum to at most n trips have at most sqrt(2n) distinct values, which is a few
    million for trillions of trips. The values therefore do not need to be clamped first.
    """
    histogram = rows.groupBy(*keys, *quantiles).agg(F.count("*").alias("rows"))
    return histogram.groupBy(*keys).agg(
        *(
            F.percentile(name, list(probabilities), F.col("rows")).alias(
                f"{name}_quantiles"
            )
            for name, probabilities in quantiles.items()
        )
    )


def _find_quantile_ranges(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    total_rows: int,
) -> DataFrame:
    """Find the bounds of the one or two slices containing each quantile, per group."""
    non_null_counts = counts.filter(F.col("value").isNotNull()).select(
        *keys, "value", "rows"
    )
    histogram = non_null_counts.groupBy(*keys, "value").agg(F.sum("rows").alias("rows"))
    slices = (
        range_partition(histogram, total_rows, *keys, "value")
        .groupBy(*keys, "slice")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = Window.partitionBy(*keys)
    slices = slices.withColumns(
        {
            "last_position": F.sum("rows").over(window.orderBy("slice")) - 1,
            "end": F.sum("rows").over(window) - 1,
        }
    )

    def get_slice_bound(name: str, position: Column) -> Column:
        return F.min(F.when(F.col("last_position") >= position, F.col(name)))

    bounds = []
    for name, quantile in quantiles.items():
        position = F.col("end") * quantile
        bounds.append(get_slice_bound("low", F.floor(position)).alias(f"{name}_low"))
        bounds.append(get_slice_bound("high", F.ceil(position)).alias(f"{name}_high"))
    return slices.groupBy(*keys).agg(*bounds)
