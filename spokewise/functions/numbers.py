"""Numeric column expressions that handle empty groups, division by zero and NaN."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so they do not corrupt sums and comparisons."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Apply half-even rounding to the scaled double, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal string representation and differ from NumPy
    on values such as 2.345, which matters when a rounded value is compared with a threshold.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def percent_of_total(value: ColumnOrName, *partition_cols: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of its window partition's sum. Meant for small summaries."""
    return percent(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def profit_margin(profit: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Return profit as a percentage of revenue, or 0 if revenue is zero or negative."""
    revenue = as_column(revenue)
    return F.when(revenue <= 0, 0.0).otherwise(percent(profit, revenue))


def min_max_scale(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Scale a value from [``low``, ``high``] to [0, 1], returning 0.5 if the bounds are equal."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    return F.when(high > low, clamp((value - low) / (high - low), 0.0, 1.0)).otherwise(
        0.5
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [``low``, ``high``], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for an empty or all-null group."""
    return F.coalesce(F.sum(value), F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def literal_at(values: Sequence, index: ColumnOrName) -> Column:
    """Look up a 1-based ``index`` in a short literal list. A null index returns null.

    Plain ``element_at`` infers a non-nullable result here and would return the last element.
    """
    return F.try_element_at(F.lit(list(values)), as_column(index))


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the dot product of two arrays of doubles."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
