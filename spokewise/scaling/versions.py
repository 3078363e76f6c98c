"""Deduplicate rows by key and replicate rows by count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.joins import is_broadcastable
from spokewise.session import SLICE_ROWS


def get_top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row by ``order_by`` per key, with the key's row count in ``copies``.

    Rows with a null in any key column are dropped. Nulls sort lowest and the remaining columns
    break ties, so the result is deterministic across task retries. Unlike a window function,
    the aggregation reduces hot keys map-side before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    top_rows_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.max(F.struct(*order_by, *other_cols)).alias("winner"),
            F.count("*").alias("copies"),
        )
    )
    return top_rows_df.select(*key_cols, "winner.*", "copies").select(
        *df.columns, "copies"
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``get_top_row_per_key``, but keep all rows with a null key.

    Optimized for mostly unique keys: duplicates are detected from the key column alone. If the
    duplicate keys are few enough to broadcast, only their rows are shuffled.
    """
    key_counts_df = df.select(key_col).dropna().groupBy(key_col).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(F.col("count") > 1).select(key_col)
    )
    if is_broadcastable(duplicate_keys_df):
        passthrough_df = df.join(F.broadcast(duplicate_keys_df), key_col, "left_anti")
        candidates_df = df.join(
            F.broadcast(duplicate_keys_df), key_col, "left_semi"
        ).select(*df.columns)
    else:
        passthrough_df = df.filter(F.col(key_col).isNull())
        candidates_df = df
    passthrough_df = passthrough_df.withColumn("copies", F.lit(1))
    return get_top_row_per_key(candidates_df, [key_col], order_by).unionByName(
        passthrough_df
    )


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a zero-based index in ``copy``.

    Large counts are split into batches and spread across tasks to avoid skew.
    """
    batch_size = SLICE_ROWS.of(df.sparkSession)
    start = F.col("first_copy")
    return (
        df.filter(num_copies > 0)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(batch_size))),
        )
        .repartition(*df.columns, "first_copy")
        .withColumn(
            "copy",
            F.explode(F.sequence(start, F.least(start + batch_size, num_copies) - 1)),
        )
        .drop("first_copy")
    )
