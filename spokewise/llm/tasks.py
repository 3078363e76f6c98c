"""Helpers for running this package's Python code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise.sources.files import Folder
from spokewise.sources.outputs import resolve_output_dir

Batches = Iterable[pa.RecordBatch]
# Maps column names to arrays or lists of equal length.
Columns = Mapping[str, Any]
T = TypeVar("T")

CHUNK_BYTES = 4 << 20
# Estimated memory footprint of a row of small fields as Python objects.
_ROW_BYTES = 1000
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "spokewise-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors so they can import it without having it installed."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        folder = Folder(spark, resolve_output_dir(spark, None, "code"))
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.child(_ARCHIVE_NAME))


def in_tasks(
    rows: DataFrame,
    step: Callable[..., Iterable[Columns]],
    schema: str,
    **settings: Any,
) -> DataFrame:
    """Run the generator ``step(batches, **settings)`` on each non-empty partition.

    Schema columns missing from a yielded batch are filled with nulls.
    """
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            for columns in step(itertools.chain([first_batch], batches), **settings):
                num_rows = len(next(iter(columns.values())))
                nulls = {
                    field.name: pa.nulls(num_rows, field.type) for field in arrow_schema
                }
                yield pa.RecordBatch.from_pydict(nulls | dict(columns), arrow_schema)
            # Python workers are reused, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def chunk_slices(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split strings into slices that exceed ``max_bytes`` by less than their last value's size."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return run_slices((np.cumsum(sizes) - sizes) // max_bytes)


def split_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds at most about ``max_bytes`` of data in ``column``."""
    for batch in batches:
        for bounds in chunk_slices(batch[column], max_bytes):
            yield batch[bounds]


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    split_points = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    bounds = [0, *split_points, len(values)] if len(values) else []
    return itertools.starmap(slice, itertools.pairwise(bounds))


def group_batches(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group batches by a sorted integer column, without buffering groups in memory."""
    sub_batches = (
        batch[bounds]
        for batch in batches
        for bounds in run_slices(batch[column].to_numpy())
    )
    return itertools.groupby(
        sub_batches, lambda sub_batch: sub_batch[column][0].as_py()
    )


def as_rows(batches: Batches, chunk_size: int = 256) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def as_columns(
    rows: Iterable[Mapping[str, Any]], large: str | None = None
) -> Iterator[Columns]:
    """Convert rows to columnar batches. ``large`` names a binary field of unbounded length."""

    def estimate_size(row: Mapping[str, Any]) -> int:
        return _ROW_BYTES + (len(row[large] or b"") if large else 0)

    for chunk in chunk_by_size(rows, estimate_size, CHUNK_BYTES):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each once its total size reaches ``limit``."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk
