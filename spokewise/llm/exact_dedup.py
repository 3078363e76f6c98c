"""Incremental exact deduplication of a corpus.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space.
Batch digests are checked against the membership filters of previous snapshots, and duplicates
within the batch are grouped separately. A digest match only identifies candidates: texts are
compared byte for byte before one is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import alias_columns
from spokewise.llm.documents import (
    SPACES,
    doc_id,
    pack_documents,
    nulls_last,
    text_or_empty,
)
from spokewise.llm.snapshots import ENTRY_COLUMNS, Snapshot, write_buckets
from spokewise.scaling.joins import broadcast_if_small, join_salted
from spokewise.scaling.scratch import (
    ScratchDirectory,
    materialize_and_clean_shuffles,
    releasing_shuffles,
)
from spokewise.sources.files import join_path
from spokewise.sources.outputs import find_outputs, publishing

# Storage overhead per bucket entry, excluding its text.
_ENTRY_BYTES = 256


def deduplicate_batch(
    docs: DataFrame, previous_snapshots: Sequence[Snapshot], output_dir: str
) -> Snapshot:
    """Deduplicate a batch and publish its keep/drop decisions and new texts as a snapshot.

    A text found in a previous snapshot keeps its existing canonical document. For a new text, the
    row with the smallest id is kept, with null ids ordered last. Null text is treated as empty.
    Rows with the same id and text share one decision and are counted in ``rows``. Other columns
    are ignored, and an empty batch produces an empty snapshot. Raises ``InputError`` if the output
    directory already contains a snapshot; a directory left by an interrupted run can be reused.
    """
    spark = docs.sparkSession
    if find_outputs(spark, output_dir):
        raise InputError(
            f"{output_dir} holds a snapshot already, and snapshots never change"
        )
    normalized = pack_documents(
        docs, doc_id=doc_id(), text=F.regexp_replace(text_or_empty(), SPACES, " ")
    )

    with ScratchDirectory(spark) as scratch, releasing_shuffles(spark):
        metadata_cols = alias_columns(
            digest=sha256_digest(F.col("text")), size=F.octet_length("text")
        )
        incoming = scratch.table(normalized.select("doc_id", "text", *metadata_cols))
        agg_exprs = alias_columns(
            count=F.count("*"), size=F.max("size").cast("long") + _ENTRY_BYTES
        )
        digests = scratch.table(incoming.groupBy("digest").agg(*agg_exprs))
        batch_entries = incoming.withColumn("keep_id", F.col("doc_id"))

        existing = batch_entries.select(*ENTRY_COLUMNS).limit(0)
        if previous_snapshots:
            matches = (snapshot.entries_for(digests) for snapshot in previous_snapshots)
            existing = scratch.table(reduce(DataFrame.union, matches))
        candidate_digests = broadcast_if_small(
            scratch.table(_find_candidate_digests(digests, existing))
        )
        unique = join_salted(
            batch_entries, candidate_digests, ["digest"], ["doc_id"], "left_anti"
        )
        candidates = scratch.table(
            join_salted(
                batch_entries, candidate_digests, ["digest"], ["doc_id"], "left_semi"
            )
        )
        groups = scratch.table(_verify_duplicate_groups(candidates, existing))

        with publishing(spark, output_dir) as outputs:
            outputs.write_parquet(
                "decisions", _build_decisions(unique, candidates, groups)
            )
            new_entries = unique.select(*ENTRY_COLUMNS).union(
                groups.filter("is_new").select(*ENTRY_COLUMNS)
            )
            write_buckets(
                outputs, new_entries, digests.agg(F.sum("size")).first()[0] or 0
            )
    return Snapshot(outputs)


def deduplicate_corpus(
    docs: DataFrame, output_dir: str, batches: int = 2
) -> list[Snapshot]:
    """Backfill an existing corpus into at most ``batches`` snapshots, split by ascending id range.

    Only one batch needs scratch space at a time. The smallest id is kept for each text regardless
    of the batch boundaries, and future batches can be deduplicated against the snapshots.
    """
    if batches < 1:
        raise InputError("batches must be positive")
    sort_key, boundaries = nulls_last(doc_id()), []
    if quantiles := [batch / batches for batch in range(1, batches)]:
        boundaries = sorted(
            set(
                pack_documents(docs)
                .agg(F.percentile_approx("id", quantiles))
                .first()[0]
                or ()
            )
        )
    batch_number = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    snapshots: list[Snapshot] = []
    for index in range(len(boundaries) + 1):
        snapshot_dir = join_path(output_dir, f"snapshot-{index:04d}")
        snapshots.append(
            deduplicate_batch(
                docs.filter(batch_number == index), snapshots, snapshot_dir
            )
        )
    return snapshots


def duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return keep_id, group_size, kept and text_sha256 per document in one or more snapshots."""
    decisions = reduce(
        DataFrame.union, (snapshot.decisions() for snapshot in snapshots)
    )
    decisions = decisions.withColumn("keeper", nulls_last(F.col("keep_id")))
    group_keys = ["digest", "keeper"]
    agg_exprs = alias_columns(group_size=F.sum("rows"), count=F.count("*"))
    sizes = materialize_and_clean_shuffles(
        decisions.groupBy(*group_keys).agg(*agg_exprs).filter("group_size > 1")
    )
    return (
        join_salted(decisions, sizes, group_keys, ["doc_id"], "left")
        .fillna(1, "group_size")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _find_candidate_digests(digests: DataFrame, existing: DataFrame) -> DataFrame:
    """Return digests repeated in the batch or found in a snapshot, with their batch row counts."""
    repeated = digests.filter("count > 1").select("digest", "count")
    combined = repeated.union(existing.select("digest", F.lit(1)))
    return combined.groupBy("digest").agg(F.max("count").alias("count"))


def _verify_duplicate_groups(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Group candidate and existing rows by digest and text to compute ``is_new`` and ``keep_id``."""
    entries = existing.withColumn("is_new", F.lit(False))
    entries = entries.union(candidates.select(*ENTRY_COLUMNS, F.lit(True)))
    is_new = F.bool_and("is_new")
    existing_keep_id = F.min(F.when(~F.col("is_new"), F.col("keep_id")))
    keep_id = F.when(is_new, F.min("keep_id")).otherwise(existing_keep_id)
    agg_exprs = alias_columns(keep_id=keep_id, is_new=is_new, count=F.count("*"))
    return entries.groupBy("digest", "text").agg(*agg_exprs)


def _build_decisions(
    unique: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    is_kept = F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    decision_cols = ["doc_id", "keep_id", is_kept.alias("kept"), "digest"]
    row_count = F.count("*").alias("rows")
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # Byte comparison found no hash collisions, so join on digest to avoid reshuffling the texts.
        counts = candidates.groupBy("doc_id", "digest").agg(row_count)
        decisions = join_salted(counts, groups, ["digest"], ["doc_id"]).select(
            *decision_cols, "rows"
        )
    else:
        matched = join_salted(
            candidates.drop("keep_id"), groups, ["digest", "text"], ["doc_id"]
        )
        decisions = matched.groupBy(*decision_cols).agg(row_count)
    return decisions.union(
        unique.select("doc_id", "keep_id", F.lit(True), "digest", F.lit(1))
    )
