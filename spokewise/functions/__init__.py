"""Column expressions built from native Spark functions, so they run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that ``select`` accepts it even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, preserving order, for ``select``, ``agg`` and ``struct``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def explode_records(*records: dict[str, ColumnOrName]) -> Column:
    """Explode each input row into one row per record, producing all of them in a single scan."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(**record)) for record in records))
    )


def case_when(cases: list[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression that takes the first match. Null conditions do not match."""
    expr = F
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default) if cases else F.lit(default)
