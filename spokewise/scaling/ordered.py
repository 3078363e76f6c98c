"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which one hot key can overwhelm.
Non-skewed groups use a plain window. Skewed groups are range-partitioned into slices; each
slice is aggregated, the combined aggregates of the preceding slices are prepended as one
carry-in row, and the same window then runs per slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, alias_columns
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.measures import Measures
from spokewise.session import SLICE_ROWS, TASK_ROWS, get_shuffle_partitions

MAX_SLICES = 20_000
# Expected number of rows sampled from a group at the minimum skew threshold.
SAMPLE_ROWS = 200


def get_slice_count(spark: SparkSession, size: float) -> int:
    """Return the number of slices to use for approximately ``size`` rows."""
    return max(1, min(math.ceil(size / SLICE_ROWS.of(spark)), MAX_SLICES))


def range_partition(df: DataFrame, size: float, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition approximately ``size`` rows and add the partition ID as ``slice``.

    Spark resamples the range boundaries on every evaluation, so read the result only once.
    """
    num_slices = get_slice_count(df.sparkSession, size)
    return df.repartitionByRange(num_slices, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )


class Groups:
    """Window operations partitioned by a non-null ``key``, for groups that one task can sort."""

    def __init__(self, key: str):
        self.key = key

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], **columns: str
    ) -> DataFrame:
        """Add lagged ``columns`` under new names, in ascending ``order_by`` with nulls last."""
        window = Window.partitionBy(self.key).orderBy(*map(F.asc_nulls_last, order_by))
        return df.withColumns(
            {alias: F.lag(source).over(window) for alias, source in columns.items()}
        )

    def fold_earlier(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], measures: Measures
    ) -> DataFrame:
        """Add each measure aggregated over the group's preceding rows (null for the first row)."""
        return _with_running_aggregates(
            measures.of_each(df), [self.key], order_by, measures
        )


class SkewedGroups(Groups):
    """Window operations for skewed groups totaling about ``size`` rows, sorted in slices."""

    def __init__(self, key: str, size: float):
        super().__init__(key)
        self.size = size

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], **columns: str
    ) -> DataFrame:
        # Express lag as the max of the preceding rows, since max can be merged across slices.
        sort_key = [
            part for name in order_by for part in (F.col(name).isNull(), F.col(name))
        ]
        row_struct = F.struct(
            F.struct(*sort_key).alias("rank"), *alias_columns(**columns)
        )
        sort_exprs = [F.asc_nulls_last(name) for name in order_by]
        running_df = self.fold_earlier(
            df, sort_exprs, Measures(previous=(F.max, row_struct))
        )
        return running_df.select(*df.columns, *(f"previous.{name}" for name in columns))

    def fold_earlier(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], measures: Measures
    ) -> DataFrame:
        sliced_df = materialize(range_partition(df, self.size, self.key, *order_by))
        slice_totals = measures.total(sliced_df, self.key, "slice")
        carry_in_df = _with_running_aggregates(
            slice_totals, [self.key], ["slice"], measures
        )
        combined_df = measures.of_each(sliced_df).unionByName(
            carry_in_df.withColumn("carried", F.lit(True)), allowMissingColumns=True
        )
        running_df = _with_running_aggregates(
            combined_df,
            [self.key, "slice"],
            [F.asc_nulls_last("carried"), *order_by],
            measures,
        )
        return running_df.filter(F.col("carried").isNull()).drop("slice", "carried")


def apply_to_groups(
    df: DataFrame, key: str, transform: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Apply ``transform`` separately to non-skewed and skewed groups, and union the results.

    Non-skewed groups are repartitioned by key up front, so all their aggregations and windows
    share one shuffle. The partition count is based on row count: adaptive query execution would
    use compressed size, which greatly underestimates the combined memory use of those steps.

    Group sizes are estimates, but they only affect a group's strategy and partition: every row
    is processed, and both strategies produce the same result.
    """
    num_partitions, skewed_sizes = _plan_partitioning(df, key)
    is_skewed = F.col(key).isin(list(skewed_sizes))
    non_skewed_df = transform(
        df.filter(~is_skewed).repartition(num_partitions, key), Groups(key)
    )
    if not skewed_sizes:
        return non_skewed_df
    skewed_df = transform(
        df.filter(is_skewed), SkewedGroups(key, sum(skewed_sizes.values()))
    )
    return non_skewed_df.unionByName(skewed_df)


def estimate_skewed_group_sizes(df: DataFrame, key: str) -> dict[object, float]:
    """Estimate the row count of each group larger than both a slice and half a task's share.

    This threshold limits the number of skewed groups to twice the number of tasks.
    """
    return _plan_partitioning(df, key)[1]


def _plan_partitioning(df: DataFrame, key: str) -> tuple[int, dict[object, float]]:
    """Estimate the partition count and the skewed group sizes from a single sample.

    Large tables use the session's shuffle partition count, or more if those would be oversized.
    """
    spark = df.sparkSession
    slice_rows = SLICE_ROWS.of(spark)
    fraction = min(1.0, SAMPLE_ROWS / slice_rows)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    group_size = F.col("count") / fraction
    total_rows = F.coalesce(F.sum("count"), F.lit(0)) / fraction
    min_tasks = F.least(F.ceil(total_rows / TASK_ROWS.of(spark)), F.lit(MAX_SLICES))
    max_tasks = F.greatest(min_tasks, F.lit(get_shuffle_partitions(spark)))
    half_task_rows = sample_counts.agg(total_rows / (2 * max_tasks)).scalar()
    is_skewed = group_size > F.greatest(F.lit(slice_rows), half_task_rows)
    flagged_df = sample_counts.withColumn(
        "crowded", F.when(is_skewed, F.struct(key, group_size))
    )
    # Cap the task count at the slice count to avoid over-partitioning small tables.
    num_tasks = F.greatest(
        min_tasks, F.least(max_tasks, F.ceil(total_rows / slice_rows)), F.lit(1)
    )
    num_partitions, skewed_sizes = flagged_df.agg(
        num_tasks, F.collect_list("crowded")
    ).first()
    return num_partitions, dict(skewed_sizes)


def _with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg_expr.over(window) for name, agg_expr in measures.merged().items()}
    )
