"""Immutable snapshots of previously seen texts, laid out to minimize reads for each new batch.

A snapshot's digests are hash-partitioned into buckets. Each bucket has a binary fuse filter and an
index, which is opened only if an incoming digest passes the filter. The index maps each digest to
the Parquet file containing its text, so texts are written without a shuffle. Lookups read only the
digest column and the small row groups that contain a match, and historical data is never shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.fuse_filter import CELL, FuseFilter
from spokewise.llm.storage import locate
from spokewise.llm.tasks import Batches, Columns, as_rows, group_batches, in_tasks
from spokewise.session import get_shuffle_partitions
from spokewise.sources.outputs import Outputs, get_current_outputs

MAX_BUCKET_BYTES = 256 << 20
ROW_GROUP_BYTES = 1 << 20
ENTRY_COLUMNS = ["digest", "text", "keep_id"]
_ENTRY_SCHEMA = "digest binary, text string, keep_id long"
_INDEX_SCHEMA = "digest binary, file string"
_TEXTS_PATH = "texts/indexed"


class Snapshot:
    """The texts one batch added to the corpus, and that batch's deduplication decisions."""

    def __init__(self, outputs: Outputs):
        self._outputs = outputs

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, ``kept``, digest and row count for each document in the batch."""
        return self._outputs.read("decisions")

    def entries_for(self, digests: DataFrame) -> DataFrame:
        """Look up the stored digest, text and keep_id for the given distinct digests."""
        num_partitions = get_shuffle_partitions(digests.sparkSession)
        keys = _hashed(digests.select("digest"), self._outputs.details["buckets"])
        # Range partitioning spreads a large batch over all tasks, even with only a few buckets.
        keys = keys.repartitionByRange(
            num_partitions, "bucket", "key"
        ).sortWithinPartitions("bucket")
        folder = self._outputs.folder.address()
        look_up = partial(in_tasks, keys, _probe_filters, folder=folder)
        if "index" not in self._outputs.datasets:
            # Legacy snapshots store the texts directly in their buckets.
            return look_up(_ENTRY_SCHEMA, table="texts", columns=ENTRY_COLUMNS)
        locations = look_up(_INDEX_SCHEMA, table="index", columns=["digest", "file"])
        # Set the partition count explicitly: AQE cannot see the size of the referenced texts.
        locations = locations.repartition(num_partitions, "file").sortWithinPartitions(
            "file"
        )
        return in_tasks(locations, _fetch_entries, _ENTRY_SCHEMA, folder=folder)


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    return Snapshot(get_current_outputs(spark, folder))


def write_buckets(outputs: Outputs, entries: DataFrame, size: int) -> None:
    """Write entries totalling about ``size`` bytes, plus an index and a filter per bucket."""
    spark = outputs.spark
    parallelism = min(get_shuffle_partitions(spark), size // ROW_GROUP_BYTES + 1)
    num_buckets = outputs.details["buckets"] = max(
        math.ceil(size / MAX_BUCKET_BYTES), parallelism
    )

    writer = entries.write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(outputs.path(_TEXTS_PATH), compression="zstd")
    texts = spark.read.schema(entries.schema).parquet(outputs.path(_TEXTS_PATH))
    locations = texts.select("digest", F.col("_metadata.file_name").alias("file"))
    index = (
        _hashed(locations, num_buckets)
        .drop("key")
        .repartitionById(num_buckets, "bucket")
    )
    outputs.write_parquet("index", index, ["bucket"])
    keys = _hashed(outputs.read("index"), num_buckets).select("bucket", "key")
    keys = keys.repartitionById(num_buckets, "bucket").sortWithinPartitions("bucket")
    filters = in_tasks(
        keys, _build_filters, "bucket int, seed int, segment_length int, cells binary"
    )
    outputs.write_parquet("filters", filters, ["bucket"])


def _hashed(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add each digest's ``bucket`` and fuse filter ``key``."""
    bucket = F.pmod(F.hash("digest"), F.lit(num_buckets))
    return rows.withColumns({"bucket": bucket, "key": F.xxhash64("digest")})


def _build_filters(batches: Batches) -> Iterator[Columns]:
    for bucket, group in group_batches(batches, "bucket"):
        fuse = FuseFilter.of(
            np.concatenate([batch["key"].to_numpy() for batch in group])
        )
        yield {
            "bucket": [bucket],
            "seed": [fuse.seed],
            "segment_length": [fuse.segment_length],
            "cells": [fuse.cells.tobytes()],
        }


def _probe_filters(
    batches: Batches, folder: str, table: str, columns: list[str]
) -> Iterator[Columns]:
    for bucket, group in group_batches(batches, "bucket"):
        fuse = _read_filter(f"{folder}/filters/bucket={bucket}")
        if fuse is None:
            continue
        candidates = pa.concat_arrays(
            [
                batch["digest"].filter(fuse.may_contain(batch["key"].to_numpy()))
                for batch in group
            ]
        )
        if len(candidates):
            for file in _parquet_files(f"{folder}/{table}/bucket={bucket}"):
                yield from _read_matching_entries(candidates, file, columns)


def _fetch_entries(batches: Batches, folder: str) -> Iterator[Columns]:
    filesystem, path = locate(f"{folder}/{_TEXTS_PATH}")
    for file_name, locations in itertools.groupby(as_rows(batches), itemgetter("file")):
        digests = pa.array([location["digest"] for location in locations], pa.binary())
        with pq.ParquetFile(
            f"{path}/{file_name}", filesystem=filesystem, pre_buffer=True
        ) as file:
            yield from _read_matching_entries(digests, file, ENTRY_COLUMNS)


def _read_matching_entries(
    digests: pa.Array, file: pq.ParquetFile, columns: list[str]
) -> Iterator[Columns]:
    is_match = pc.is_in(
        file.read(["digest"], use_threads=False)["digest"], digests
    ).to_numpy()
    row_counts = [
        file.metadata.row_group(group).num_rows for group in range(file.num_row_groups)
    ]
    for group, mask in enumerate(np.split(is_match, np.cumsum(row_counts)[:-1])):
        if mask.any():
            matches = file.read_row_group(group, columns, use_threads=False).filter(
                mask
            )
            yield {name: matches[name].combine_chunks() for name in columns}


def _read_filter(address: str) -> FuseFilter | None:
    """Read a bucket's fuse filter, or return None if the bucket is empty."""
    for file in _parquet_files(address):
        [row] = file.read(use_threads=False).to_pylist()
        return FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], CELL)
        )
    return None


def _parquet_files(address: str) -> Iterator[pq.ParquetFile]:
    filesystem, path = locate(address)
    for file_info in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(
                file_info.path, filesystem=filesystem, pre_buffer=True
            ) as file:
                yield file
