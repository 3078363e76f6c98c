"""SimHash near-duplicate detection: find documents whose 64-bit fingerprints differ by a few bits.

Distinct fingerprints are bucketed by Golay key, and Hamming distances are verified within each
bucket. A bucket emits only enough edges to connect its components, rather than all matching pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import alias_columns
from spokewise.llm import golay
from spokewise.llm.arrays import as_list
from spokewise.llm.components import connected_components, union_components
from spokewise.llm.documents import KEY, doc_id, pack_documents, text_or_empty
from spokewise.llm.tasks import Batches, Columns, in_tasks, split_batches
from spokewise.scaling.joins import broadcast_if_small, join_salted
from spokewise.scaling.scratch import ScratchDirectory, materialize_and_clean_shuffles
from spokewise.session import get_shuffle_partitions

SEED = 42
# Fingerprints sampled per block to estimate bucket sizes. The estimate only determines which
# buckets are split; it does not affect which fingerprints are connected.
_SEEN_PER_BLOCK = 16
_SHINGLE_BATCH_SIZE = 65_535
_FINGERPRINT_BATCH_SIZE = 2_000
_KEY_BATCH_SIZE = 250_000


@dataclass(frozen=True)
class NearDuplicates:
    docs: DataFrame
    _members: DataFrame

    def groups(self) -> DataFrame:
        """Return doc_id, hex ``fingerprint``, ``component_id`` and ``component_size`` per row."""
        fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
        output_columns = alias_columns(
            fingerprint=fingerprint, component_id="first.doc_id"
        )
        return self._members.select("doc_id", *output_columns, "component_size")

    def kept_documents(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each group."""
        kept_keys = self._members.filter(
            "id = first.id AND version = first.version"
        ).select(*KEY)
        distinct_docs = pack_documents(self.docs).dropDuplicates(KEY)
        return distinct_docs.join(kept_keys.distinct(), KEY, "left_semi").select(
            "row.*"
        )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> NearDuplicates:
    """Group documents transitively connected by fingerprints at most ``max_distance`` bits apart.

    No matching pair is missed. Duplicate fingerprints are processed once, and a bucket with more
    than about ``block_size`` distinct fingerprints is split across multiple tasks.

    Each group is identified by its smallest id. Null and blank texts have fingerprint 0 and so
    form one group. Rows with a null id are included, but a group's id is null only if it has no
    non-null id. Duplicate rows are treated like any other duplicates. Other columns do not affect
    grouping, and an empty corpus produces no groups.
    """
    if (
        min(shingle_words, block_size) < 1
        or not 0 <= max_distance <= golay.MAX_DISTANCE
    ):
        raise InputError(
            f"sizes must be positive, and max_distance between 0 and {golay.MAX_DISTANCE}"
        )
    texts = pack_documents(
        docs, doc_id=doc_id(), text=text_or_empty().cast("binary")
    ).drop("row")
    schema = "id long, version long, doc_id long, fingerprint long"
    with ScratchDirectory(docs.sparkSession) as scratch:
        rows = scratch.table(
            in_tasks(texts, _compute_fingerprints, schema, shingle_words=shingle_words)
        )
        aggs = alias_columns(first=F.min(F.struct(*KEY, "doc_id")), count=F.count("*"))
        distinct = scratch.table(rows.groupBy("fingerprint").agg(*aggs))
        roots = _find_components(
            distinct.select("fingerprint"), max_distance, block_size, scratch
        )
        labelled = scratch.table(_with_group(_with_root(distinct, roots), scratch))
        return NearDuplicates(
            docs,
            materialize_and_clean_shuffles(
                join_salted(rows, labelled, ["fingerprint"], KEY)
            ),
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of lowercased shingle hashes) as a signed long."""
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = zip(
        *(itertools.islice(words, start, None) for start in range(length)), strict=False
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = 2 * bit_counts > len(words) - length + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _find_components(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find connected components within each bucket or block, then merge them across blocks."""
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    skewed_buckets = scratch.table(
        _find_skewed_buckets(fingerprints, max_distance, block_size)
    )
    keys = _keys(fingerprints.repartition(num_partitions, "fingerprint"), max_distance)
    keys = keys.join(broadcast_if_small(skewed_buckets), "key", "left")
    keys = keys.withColumn("block", F.pmod(F.xxhash64("key", "fingerprint"), "blocks"))

    buckets = keys.select(F.xxhash64("key", "block").alias("bucket"), "fingerprint")
    buckets = buckets.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    edges = in_tasks(
        buckets, _find_bucket_edges, "node long, root long", max_distance=max_distance
    )
    roots = connected_components(edges, scratch)
    if skewed_buckets.isEmpty():
        return roots
    members = scratch.table(_with_root(keys.filter(F.col("blocks").isNotNull()), roots))
    return connected_components(
        roots.union(_find_cross_block_edges(members, max_distance)), scratch
    )


def _keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    return in_tasks(
        fingerprints,
        _generate_bucket_keys,
        "key long, fingerprint long",
        max_distance=max_distance,
    )


def _find_skewed_buckets(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return the keys of buckets that need multiple ``blocks``, estimated from a sample."""
    sample_factor = max(1, block_size // _SEEN_PER_BLOCK)
    sample = _keys(
        fingerprints.filter(F.xxhash64("fingerprint") % sample_factor == 0),
        max_distance,
    )
    num_blocks = F.ceil(F.count("*") * sample_factor / block_size)
    return sample.groupBy("key").agg(num_blocks.alias("blocks")).filter("blocks > 1")


def _find_cross_block_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between components that may have been missed by splitting skewed buckets.

    At this point most of a skewed bucket belongs to one component. Any missing edge has an endpoint
    outside that component, so only those outliers are replicated to every block of the bucket.
    """
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sizes = members.groupBy("key", "blocks", "root").count().groupBy("key", "blocks")
    largest_components = sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    largest_components = largest_components.withColumn("block", all_blocks)
    outliers = members.join(
        largest_components, ["key", "block", "root"], "left_anti"
    ).select("key", *alias_columns(block=all_blocks, stray="fingerprint", node="root"))
    is_match = (
        F.bit_count(F.col("stray").bitwiseXOR(F.col("fingerprint"))) <= max_distance
    )
    matches = (
        outliers.join(members, ["key", "block"]).filter(is_match).filter("node != root")
    )
    return matches.select("node", "root")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _with_group(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Add the component's ``first`` document and total size to each distinct fingerprint."""
    aggs = alias_columns(
        first=F.min("first"), component_size=F.sum("count"), count=F.count("*")
    )
    groups = scratch.table(nodes.groupBy("root").agg(*aggs))
    fingerprint_counts = nodes.select(
        "root", "fingerprint", F.col("count").alias("copies")
    )
    joined = join_salted(fingerprint_counts, groups, ["root"], ["fingerprint"])
    return joined.select(
        "fingerprint", "first", "component_size", F.col("copies").alias("count")
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        fingerprints = [
            fingerprint(text, shingle_words) for text in as_list(batch["text"])
        ]
        yield {name: batch[name] for name in (*KEY, "doc_id")} | {
            "fingerprint": fingerprints
        }


def _generate_bucket_keys(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
            )
            keys, row_indices = golay.bucket_keys(fingerprints, max_distance)
            yield {"key": keys, "fingerprint": fingerprints[row_indices]}


def _find_bucket_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Compare all pairs in each bucket and yield node-to-root edges. Input is sorted by bucket."""
    for table in _rebatch_by_bucket(batches):
        buckets = table["bucket"].to_numpy()
        has_next = np.append(buckets[1:] == buckets[:-1], False)
        is_candidate = has_next | np.roll(has_next, 1)
        values, nodes = np.unique(
            table["fingerprint"].to_numpy()[is_candidate], return_inverse=True
        )
        has_next = has_next[is_candidate]
        roots = np.arange(len(values))
        positions = np.flatnonzero(has_next)
        left = nodes[positions]
        while len(positions):
            positions = positions + 1
            right = nodes[positions]
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            roots = union_components(roots, left[is_match], right[is_match])
            left = left[has_next[positions]]
            positions = positions[has_next[positions]]
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield {"node": values[non_roots], "root": values[roots[non_roots]]}


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.Table]:
    """Combine batches sorted by bucket into large tables aligned to bucket boundaries."""
    buffer = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start and sum(map(len, buffer)) >= _KEY_BATCH_SIZE:
            yield pa.Table.from_batches([*buffer, batch[:last_bucket_start]])
            buffer, batch = [], batch[last_bucket_start:]
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)
