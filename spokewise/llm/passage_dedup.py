"""Suffix-array deduplication of long passages that occur more than once in a corpus.

1. Anchors (see ``anchors``) filter out text that cannot repeat; the rest is split into regions.
2. Similar regions are grouped into small shards. Each shard builds a suffix array and uses its
   longest common prefixes (LCP) to find the duplicate windows within the shard.
3. For anchors that occur in multiple shards, the per-shard sorted runs of windows are merged by
   binary search. Shards are therefore compared only on the windows they could have in common.

Hashes only determine where a window is compared. Every removal requires an exact byte match.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import alias_columns
from spokewise.llm.anchors import BLOCK_WINDOWS, find_segments
from spokewise.llm.arrays import bytes_and_offsets
from spokewise.llm.documents import KEY, pack_documents, unpack_documents
from spokewise.llm.passage_search import Shard, find_cross_shard_spans
from spokewise.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    as_rows,
    in_tasks,
    split_batches,
    chunk_by_size,
)
from spokewise.scaling.joins import join_salted
from spokewise.scaling.scratch import ScratchDirectory, materialize_and_clean_shuffles
from spokewise.session import get_shuffle_partitions

_SPAN_SCHEMA = "id long, version long, start long, stop long"
_EXCERPT_SCHEMA = "anchor long, part long, shard long, text binary, windows binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int,
    *,
    shard_bytes: int = 1 << 19,
    merge_bytes: int = 1 << 25,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. Matches are found in the original input; they
    may overlap or be in the same document, but never cross a document boundary. Adds ``n_bytes``,
    ``spans`` (the removed byte ranges), ``n_removed`` and ``kept`` (the remaining UTF-8 bytes).
    A span boundary may split a multi-byte character. ``shard_bytes`` and ``merge_bytes`` limit
    per-task memory and do not affect the result.

    Null text is treated as empty, and short texts are unchanged. IDs do not affect matching and may
    be null or duplicated. Duplicate rows are treated like any other repeated text. Existing columns
    with the output names are overwritten; all others pass through. Empty input gives empty output.
    """
    if min(min_bytes, shard_bytes, merge_bytes) < 1:
        raise InputError("min_bytes, shard_bytes and merge_bytes must be positive")
    packed_docs = pack_documents(docs)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    content = F.coalesce("row.text", F.lit("")).cast("binary")
    texts = packed_docs.select(*KEY, content.alias("text")).filter(
        F.length("text") >= min_bytes
    )

    with ScratchDirectory(docs.sparkSession) as scratch:
        regions = _regions(texts, min_bytes, shard_bytes, scratch)
        shard_results = in_tasks(
            regions.repartition(num_partitions, "home").sortWithinPartitions("home"),
            _search_shards,
            f"{_SPAN_SCHEMA}, {_EXCERPT_SCHEMA}",
            window=min_bytes,
            shard_bytes=shard_bytes,
            merge_windows=max(merge_bytes // min_bytes, 1),
        )
        shard_results = scratch.table(shard_results)
        local_spans = shard_results.filter("anchor IS NULL").select(
            *KEY, "start", "stop"
        )
        excerpts = shard_results.filter("anchor IS NOT NULL").repartition(
            num_partitions, "anchor", "part"
        )
        excerpts = excerpts.sortWithinPartitions("anchor", "part", "shard")
        cross_shard_spans = in_tasks(
            excerpts, _merge_excerpt_batches, _SPAN_SCHEMA, window=min_bytes
        )
        removed_spans = materialize_and_clean_shuffles(
            _to_byte_spans(local_spans.union(cross_shard_spans), min_bytes)
        )

    spans = F.coalesce("spans", F.array())
    return unpack_documents(
        packed_docs.join(removed_spans, KEY, "left"),
        n_bytes=F.length(content).cast("long"),
        spans=spans,
        n_removed=F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, s: acc + s.stop - s.start
        ),
        kept=F.coalesce(_remove_spans(content, F.col("spans")), content),
    )


def _regions(
    texts: DataFrame, window: int, shard_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the text regions with repeated anchors, each with a ``home`` partition key.

    Duplicates share a minimum anchor and therefore a partition key. The key is salted when they
    would fill multiple shards.
    """
    schema = f"{_SPAN_SCHEMA}, anchor long, recurs boolean"
    segments = scratch.table(in_tasks(texts, _segment_batches, schema, window=window))
    anchor_aggs = alias_columns(
        anchor_windows=F.sum(F.col("stop") - F.col("start")),
        count=F.count("*"),
        recurs=F.bool_or("recurs"),
    )
    repeated_anchors = (
        segments.groupBy("anchor").agg(*anchor_aggs).filter("count > 1 OR recurs")
    )
    candidates = join_salted(
        segments, scratch.table(repeated_anchors), ["anchor"], [*KEY, "start"]
    )
    candidates = candidates.select(
        *KEY, "start", "stop", "anchor", "anchor_windows"
    ).distinct()
    with_block = candidates.withColumn("block", F.floor(F.col("start") / BLOCK_WINDOWS))
    region_aggs = alias_columns(
        start=F.min("start"),
        length=(F.max("stop") - F.min("start") + window - 1).cast("int"),
        least=F.min(F.struct("anchor", "anchor_windows")),
        segments=F.collect_list(F.struct("start", "stop", "anchor", "anchor_windows")),
    )
    region_metadata = scratch.table(
        _group_contiguous_ranges(with_block, "block").agg(*region_aggs)
    )

    # One occurrence of an anchor covers at most about window / 2 windows.
    estimated_copies = F.col("least.anchor_windows") / (window // 2 + 1)
    salt = F.pmod(
        F.xxhash64(*KEY, "start"),
        F.ceil(estimated_copies * F.col("length") / shard_bytes),
    )
    text = F.col("text").substr(F.col("start").cast("int") + 1, F.col("length"))
    return texts.join(region_metadata, KEY).select(
        *KEY,
        "start",
        "segments",
        *alias_columns(text=text, home=F.xxhash64("least.anchor", salt)),
    )


def _to_byte_spans(window_spans: DataFrame, window: int) -> DataFrame:
    """Merge each document's duplicate windows into maximal byte ranges."""
    byte_ranges = window_spans.withColumn("stop", F.col("stop") + window - 1).distinct()
    merged = _group_contiguous_ranges(byte_ranges).agg(
        *alias_columns(start=F.min("start"), stop=F.max("stop"))
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return merged.groupBy(*KEY).agg(spans.alias("spans"))


def _group_contiguous_ranges(ranges: DataFrame, *partition_cols: str) -> GroupedData:
    """Group each document's overlapping or adjacent ranges (gaps and islands)."""
    window_spec = Window.partitionBy(*KEY, *partition_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("after_gap", F.col("start") > prev_max_stop)
    gap_count = F.count_if("after_gap").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("gaps", gap_count).groupBy(*KEY, *partition_cols, "gaps")


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the given byte ranges from ``content``. ``spans`` must be sorted."""
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.length(content))
    parts = F.zip_with(
        starts, stops, lambda start, stop: content.substr(start + 1, stop - start)
    )
    # Casting between binary and string preserves the bytes, even for partial UTF-8 characters.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _segment_batches(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        segments = find_segments(*bytes_and_offsets(batch["text"]), window)._asdict()
        row_indices = segments.pop("text")
        yield {name: batch[name].to_numpy()[row_indices] for name in KEY} | segments


def _search_shards(
    batches: Batches, window: int, shard_bytes: int, merge_windows: int
) -> Iterator[Columns]:
    """Yield each shard's local spans (with a null anchor) and excerpts for cross-shard merging."""
    shard_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for regions in chunk_by_size(
        as_rows(batches), lambda region: len(region["text"]), shard_bytes
    ):
        shard = Shard(regions, window)
        shard_id = next(shard_ids)
        yield shard.spans()
        for excerpts in as_columns(shard.excerpts(merge_windows), large="windows"):
            yield {**excerpts, "shard": np.full(len(excerpts["id"]), shard_id)}


def _merge_excerpt_batches(batches: Batches, window: int) -> Iterator[Columns]:
    return find_cross_shard_spans(as_rows(batches), window)
