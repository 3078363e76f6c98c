"""Bitmap-based exact distinct counts of integer ids, with map-side partial aggregation.

Each id maps to a block of 64 consecutive ids and a bit within that block. Grouping by block and
OR-ing the bits shuffles up to 64 times fewer rows than ``count_distinct``, keeps the aggregation
in whole-stage codegen, spreads a skewed group across its blocks, and produces mergeable partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.functions.numbers import total

BLOCK_SIZE = 64


def id_block(value: ColumnOrName) -> Column:
    return F.shiftright(value, 6)


def id_bit(value: ColumnOrName) -> Column:
    position = as_column(value).bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def count_ids(bitmap: ColumnOrName) -> Column:
    """Aggregate bitmaps into a distinct id count. Each row must hold a different block."""
    return total(F.bit_count(bitmap))
