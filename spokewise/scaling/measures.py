"""Mergeable measures for multi-stage aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from spokewise.functions import ColumnOrName, alias_columns

Aggregate = Callable[[ColumnOrName], Column]


class Measures:
    """Named measures, each defined by an aggregate function and a per-row input expression.

    The function must give the same result when reapplied to its own partial results, as
    ``sum``, ``min``, ``max`` and ``bit_or`` do. Partial aggregates from finer groups, earlier
    loads or streaming micro-batches can then be merged without rescanning the input.
    """

    def __init__(self, **definitions: tuple[Aggregate, Column]):
        self.figures = definitions

    def __or__(self, other: Measures) -> Measures:
        return Measures(**(self.figures | other.figures))

    def total(self, df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Group the input rows by ``keys`` and compute each measure."""
        agg_exprs = [
            agg_fn(value).alias(name) for name, (agg_fn, value) in self.figures.items()
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    def merge(
        self, partials: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
    ) -> DataFrame:
        """Merge partial aggregates by ``keys`` and compute any ``extra_aggs``."""
        return partials.groupBy(*keys).agg(
            *alias_columns(**self.merged(), **extra_aggs)
        )

    def merged(self) -> dict[str, Column]:
        """Return the expressions that merge partial aggregates, keyed by measure name."""
        return {name: agg_fn(name) for name, (agg_fn, _) in self.figures.items()}

    def of_each(self, df: DataFrame) -> DataFrame:
        """Add a column with each measure's per-row value."""
        return df.withColumns(
            {name: value for name, (_, value) in self.figures.items()}
        )
