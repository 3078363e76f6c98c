"""Size-balanced sharding by histogram sort, using built-in Spark functions.

Sample-based range partitioning only approximately balances row counts. This module instead counts
the exact bytes below each candidate boundary across all partitions. Candidates around each target
split point are refined until one is within tolerance, and the texts are then shuffled only once.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import ColumnOrName, as_column
from spokewise.llm.documents import pack_documents, unpack_documents, text_or_empty
from spokewise.scaling.scratch import ScratchDirectory
from spokewise.session import get_shuffle_partitions
from spokewise.sources.outputs import Outputs, publishing

# Number of sub-bins a bin containing a target split point is divided into on each pass.
PROBES = 64
MIN_TASK_BYTES = 1 << 20
# A row's position is its key times this value, plus a hash that breaks ties within the key.
_POSITIONS_PER_KEY = 1 << 60
_POSITION_TYPE = "decimal(38,0)"


class HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes (candidate boundaries)."""

    first: int
    last: int
    rows: int
    size: int
    largest_row: int

    @property
    def has_one_key(self) -> bool:
        return self.first // _POSITIONS_PER_KEY == self.last // _POSITIONS_PER_KEY

    def probes(self, count: int) -> set[int]:
        """Return evenly spaced boundaries in the bin. Only single-key bins split within a key."""
        step = 1 if self.has_one_key else _POSITIONS_PER_KEY
        low, high = self.first // step, self.last // step
        return {(low + 1 + (high - low) * i // count) * step for i in range(1, count)}


class ShardRange(NamedTuple):
    """A contiguous range of rows in one shard, sorted by a single task."""

    first: int
    shard: int
    first_slot: int


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    *,
    key: ColumnOrName | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort by an integer key into equal-sized shards, adding ``size``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 byte length plus 1, so a null or empty text has size 1. The
    slot is the row's 0-based index within its shard, in key order. The default key is a hash of
    the text, which randomizes the corpus order and keeps duplicates adjacent.

    Each split point deviates from its target by at most ``tolerance`` times the ideal shard size,
    or by half the largest row. Rows with the same key are split only when needed to meet that
    bound. Rows with the same id and text are never split: they count as one large row and get
    consecutive slots. Null keys sort as 0. Some shards are empty if there are too few rows, and
    input columns with the same names as the output columns are overwritten. The input is read
    twice and must not change between reads.
    """
    if shards < 1 or tolerance < 0:
        raise InputError("shards must be positive and tolerance must not be negative")
    key = F.xxhash64(text_or_empty()) if key is None else as_column(key).cast("long")
    rows = pack_documents(docs, key=F.coalesce(key, F.lit(0)), size=_size())
    position = F.col("key").cast("decimal(19,0)") * _POSITIONS_PER_KEY
    position += F.pmod("version", F.lit(_POSITIONS_PER_KEY))
    rows = rows.select("row", "size", position.cast(_POSITION_TYPE).alias("position"))

    with ScratchDirectory(docs.sparkSession) as scratch:
        ranges = _plan_shard_ranges(
            scratch.table(rows.select("position", "size")), shards, tolerance
        )

    binned = _assign_bins(rows, [shard_range.first for shard_range in ranges[1:]])
    binned = binned.repartitionById(len(ranges), "cell")
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("position"))
    shard = _array_literal((shard_range.shard for shard_range in ranges), "int")[
        F.col("cell")
    ]
    first_slot = _array_literal(
        (shard_range.first_slot for shard_range in ranges), "long"
    )[F.col("cell")]
    return unpack_documents(
        binned, size="size", shard=shard, slot=first_slot + row_number - 1
    )


def write_shards(sharded: DataFrame, output_dir: str) -> Outputs:
    """Publish the result of ``shard_by_bytes`` as the ``shards`` dataset, partitioned by shard."""
    with publishing(sharded.sparkSession, output_dir) as outputs:
        outputs.write_parquet(
            "shards", sharded.sortWithinPartitions("shard", "slot"), ["shard"]
        )
    return outputs


def _size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + 1


def _plan_shard_ranges(
    sizes: DataFrame, num_shards: int, tolerance: float
) -> list[ShardRange]:
    """Refine the histogram until all splits are within tolerance and every bin fits in a task.

    The number of bins depends on the shard and shuffle partition counts, not on the row count.
    """
    bins = _compute_histogram(sizes, [])
    if not bins:
        return [ShardRange(0, 0, 0)]
    total = bins[0].size
    largest_row = bins[0].largest_row
    task_bytes = max(total / get_shuffle_partitions(sizes.sparkSession), MIN_TASK_BYTES)
    while True:
        offsets = list(itertools.accumulate((bin_.size for bin_ in bins), initial=0))
        probes, splits = set(), []
        for target in (total * shard / num_shards for shard in range(1, num_shards)):
            index = bisect.bisect_right(offsets, target) - 1
            error, split = min(
                (abs(offsets[edge] - target), edge) for edge in (index, index + 1)
            )
            splits.append(split)
            bin_ = bins[index]
            max_error = max(
                tolerance * total / num_shards, largest_row / 2 * bin_.has_one_key
            )
            if error > max_error and bin_.first < bin_.last:
                probes |= bin_.probes(PROBES)
        for bin_ in bins:
            if bin_.size > task_bytes and bin_.first < bin_.last:
                probes |= bin_.probes(math.ceil(4 * bin_.size / task_bytes))
        if not probes:
            return _build_shard_ranges(bins, splits, task_bytes)
        bins = _compute_histogram(sizes, sorted(probes | {bin_.first for bin_ in bins}))


def _compute_histogram(
    sizes: DataFrame, boundaries: Sequence[int]
) -> list[HistogramBin]:
    """Return the non-empty bins, sorted by position."""
    grouped = _assign_bins(sizes, boundaries).groupBy("cell")
    bin_stats = grouped.agg(
        F.min("position"), F.max("position"), F.count("*"), F.sum("size"), F.max("size")
    )
    return sorted(
        HistogramBin(*map(int, row)) for row in bin_stats.drop("cell").collect()
    )


def _build_shard_ranges(
    cells: Sequence[HistogramBin], splits: Sequence[int], task_bytes: float
) -> list[ShardRange]:
    ranges = []
    for shard, (start, stop) in enumerate(itertools.pairwise([0, *splits, len(cells)])):
        slot, remaining_bytes = 0, 0.0
        for bin_ in cells[start:stop]:
            if bin_.size > remaining_bytes:
                ranges.append(ShardRange(bin_.first, shard, slot))
                remaining_bytes = task_bytes
            slot = slot + bin_.rows
            remaining_bytes = remaining_bytes - bin_.size
    return ranges


def _assign_bins(rows: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add the bin index ``cell`` (count of boundaries <= position) by unrolled binary search."""
    boundary_array = _array_literal(boundaries, _POSITION_TYPE)
    bin_index = F.col("cell")
    rows = rows.withColumn("cell", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        next_index = bin_index + (1 << bit)
        should_advance = F.get(boundary_array, next_index - 1) <= F.col("position")
        rows = rows.withColumn(
            "cell", F.when(should_advance, next_index).otherwise(bin_index)
        )
    return rows


def _array_literal(values: Iterable[int], kind: str) -> Column:
    """Build an array column that adds a single literal to the query plan, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
