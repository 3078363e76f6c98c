"""Corpus-wide removal of exact and near-duplicate lines.

Two lines within edit distance k become equal after deleting at most k characters from each. Each
line emits these deletion variants as hash keys, candidates are joined on those keys and verified by
edit distance, and the earliest line is kept. Four optimisations cut the cost without losing recall:

- Exact duplicates are collapsed first, so even a very frequent line is processed only once.
- k edits cannot affect all k + 1 segments of a line. A line that shares no segment with another
  has no near-duplicate, so no variants are generated for it.
- Lines from the same template do share segments. However, a single edit affects only one block, so
  deletions are limited to blocks where the rest of the line matches another line.
- A variant may replace a deleted character with a gap marker to represent a substitution. Lines
  matched on a key are then known to be close, so each is compared only with the key's earliest
  line rather than pairwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from os.path import commonprefix
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.functions import alias_columns
from spokewise.llm.arrays import BASE, INVERSE_BASE, as_list, powers, splitmix64
from spokewise.llm.documents import KEY, WORD, pack_documents, unpack_documents
from spokewise.llm.tasks import (
    Batches,
    Columns,
    as_rows,
    in_tasks,
    split_batches,
    chunk_by_size,
)
from spokewise.scaling.joins import join_salted
from spokewise.scaling.scratch import ScratchDirectory, materialize_and_clean_shuffles
from spokewise.session import get_shuffle_partitions

# (variant hashes, number of characters deleted, number of characters replaced by a gap marker)
Variants = tuple[np.ndarray, int, int]

_VARIANT_BATCH_SIZE = 100_000
_MAX_BLOCKS = 16
_MIN_BLOCK_LENGTH = 8
# Must be nonzero, or a trailing gap would hash the same as a missing character.
_GAP = 1


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, *, count_as: str | None = "n_removed_lines"
) -> DataFrame:
    """Remove and count the lines in ``text`` that are within ``max_edits`` of an earlier line.

    Lines are split on line feeds and ordered by doc_id, then line number. An edit inserts, deletes
    or replaces one code point. Lines are compared against the original input, so the earlier line
    may itself be removed. A line of n characters has about (2n) ** max_edits variants, so more than
    one edit is practical only for short lines.

    Every row is returned, even if its text becomes empty. Blank lines and null texts are preserved.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text are treated as one document and get the same result. An existing column named by
    ``count_as`` is overwritten; all other columns pass through. Empty input produces empty output.
    """
    if max_edits < 0:
        raise InputError("max_edits must not be negative")
    packed = pack_documents(docs)
    with ScratchDirectory(docs.sparkSession) as scratch:
        positions = _find_duplicate_positions(
            packed.select(*KEY, "row.text"), max_edits, scratch
        )
        by_document = positions.select("place.*").groupBy(*KEY)
        removed = materialize_and_clean_shuffles(
            by_document.agg(F.collect_set("line_no").alias("removed"))
        )

    lines = F.col("lines")
    removed_indices = F.col("removed")
    joined = packed.join(removed, KEY, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
    text = F.when(removed_indices.isNull(), F.col("row.text")).otherwise(deduped_text)
    count_cols = (
        {count_as: F.coalesce(F.array_size(removed_indices), F.lit(0))}
        if count_as
        else {}
    )
    return unpack_documents(joined, text=text, **count_cols)


def variant_keys(line: str, max_edits: int) -> Iterator[Variants]:
    """Yield hashes of the line and its variants. Single-deletion arrays have one hash per position."""
    char_hashes = splitmix64(np.frombuffer(line.encode("utf-32-le"), np.uint32))
    yield np.sum(char_hashes * powers(BASE, len(line)), keepdims=True), 0, 0
    yield from _hash_deletion_variants(char_hashes, 0, 0, 0, max_edits)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check for Levenshtein distance <= ``max_edits``. Spark's built-in is quadratic in line length."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    offset = len(commonprefix([left, right]))
    skips = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(left[offset + a :], right[offset + b :], max_edits - 1)
        for a, b in skips
    )


def _hash_deletion_variants(
    char_hashes: np.ndarray, start: int, deletions: int, gaps: int, max_edits: int
) -> Iterator[Variants]:
    """Yield polynomial hashes of the variants with further deletions or gaps at or after ``start``."""
    if deletions + gaps == max_edits:
        return
    weights = powers(BASE, len(char_hashes))
    terms = char_hashes * weights
    cumulative = np.cumsum(terms)
    prefix_hashes = (cumulative - terms)[start:]
    suffix_hashes = (cumulative[-1:] - cumulative)[start:]
    yield prefix_hashes + suffix_hashes * INVERSE_BASE, deletions + 1, gaps
    yield prefix_hashes + _GAP * weights[start:] + suffix_hashes, deletions, gaps + 1
    if deletions + gaps + 1 < max_edits:
        for pos in range(start, len(char_hashes)):
            with_gap = char_hashes.copy()
            with_gap[pos] = _GAP
            yield from _hash_deletion_variants(
                np.delete(char_hashes, pos), pos, deletions + 1, gaps, max_edits
            )
            yield from _hash_deletion_variants(
                with_gap, pos + 1, deletions, gaps + 1, max_edits
            )


def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the position of each line to remove, as a ``place`` struct (id, version, line_no)."""
    line = F.col("line")
    lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line_cols = alias_columns(
        place=F.struct(*KEY, "line_no"),
        digest=F.unhex(F.sha2(line, 256).substr(1, 32)),
        segments=_segment_keys(line, F.col("length"), max_edits),
    )
    lines = lines.filter(line.rlike(WORD)).withColumn("length", F.length(line))
    lines = scratch.table(lines.select(*line_cols))
    agg_exprs = alias_columns(
        first=F.min("place"), count=F.count("*"), segments=F.first("segments")
    )
    distinct_lines = scratch.table(lines.groupBy("digest").agg(*agg_exprs))

    repeated_digests = distinct_lines.filter("count > 1").drop("segments")
    exact_duplicates = join_salted(
        lines, repeated_digests, ["digest"], ["place"]
    ).filter("place != first")
    if max_edits == 0:
        return exact_duplicates.select("place")
    candidates = _find_candidate_lines(texts, distinct_lines, scratch)
    near_duplicates = candidates.join(
        _find_near_duplicate_ranks(candidates, max_edits, scratch), "rank", "left_semi"
    )
    return exact_duplicates.select("place").union(near_duplicates.select("place"))


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    The keys hash the segments of any near-duplicate of equal or shorter length, at each offset that
    edits before and after a segment could have shifted it to (Li et al., Pass-Join, 2011).
    """
    num_segments, keys = max_edits + 1, []
    for length_diff, index in itertools.product(range(num_segments), repeat=2):
        other_length = length - length_diff
        start, stop = (
            (other_length * boundary / num_segments).cast("int")
            for boundary in (index, index + 1)
        )
        edits_after = max_edits - index
        for shift in range(
            max(-index, length_diff - edits_after),
            min(index, length_diff + edits_after) + 1,
        ):
            segment = line.substr(start + shift + 1, stop - start)
            keys.append(F.xxhash64(other_length, F.lit(index), segment))
    return F.array(*keys)


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each distinct ``line`` sharing a segment, its first ``place`` and a ``rank`` in that order."""
    segments = distinct_lines.select(
        "first", F.explode(F.array_distinct("segments")).alias("segment")
    )
    shared_segments = scratch.table(
        segments.groupBy("segment").count().filter("count > 1")
    )
    positions = join_salted(
        segments, shared_segments, ["segment"], ["first"], "left_semi"
    ).select("first.*")
    line_numbers = scratch.table(
        positions.groupBy(*KEY).agg(F.collect_set("line_no").alias("wanted"))
    )

    line_structs = F.transform(
        "wanted", lambda n: F.struct(*alias_columns(line_no=n, line=F.col("lines")[n]))
    )
    lines = texts.join(line_numbers, KEY).withColumn("lines", F.split("text", "\n"))
    lines = lines.select(*KEY, F.inline(line_structs))
    lines = lines.select(F.struct(*KEY, "line_no").alias("place"), "line").distinct()
    return scratch.table(
        lines.orderBy("place").withColumn("rank", F.monotonically_increasing_id())
    )


def _find_candidate_blocks(lines: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return, per line ``rank``, the ``blocks`` where a single edit could produce another line.

    Near-duplicates use the block boundaries of the shorter line, so each line is split twice: once
    as is, and once assuming the block has one extra character (``surplus``).
    """
    line, length, start, surplus = map(F.col, ("line", "length", "start", "surplus"))
    block_length = F.greatest(
        F.ceil(length / _MAX_BLOCKS), F.lit(_MIN_BLOCK_LENGTH)
    ).cast("int")
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), block_length)
    stop = F.least(start + block_length, length)
    block_cols = alias_columns(
        outside=F.xxhash64(
            length, start, F.left(line, start), F.right(line, length - stop)
        ),
        block=F.struct(*alias_columns(start=start, stop=stop + surplus)),
    )
    exploded = lines.withColumn("surplus", F.explode(F.lit([0, 1])))
    exploded = exploded.withColumn("length", F.length(line) - surplus).withColumn(
        "start", F.explode(starts)
    )
    blocks = scratch.table(exploded.select("rank", *block_cols))
    shared_contexts = scratch.table(
        blocks.groupBy("outside").count().filter("count > 1")
    )
    matched_blocks = join_salted(
        blocks, shared_contexts, ["outside"], ["rank"], "left_semi"
    )
    return scratch.table(
        matched_blocks.groupBy("rank").agg(F.collect_list("block").alias("blocks"))
    )


def _find_near_duplicate_ranks(
    candidates: DataFrame, max_edits: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ranks of candidate lines that are within ``max_edits`` of an earlier line."""
    lines = candidates.select("rank", "line")
    variant_input = (
        lines.join(_find_candidate_blocks(lines, scratch), "rank")
        if max_edits == 1
        else lines
    )
    repartitioned = variant_input.repartition(
        get_shuffle_partitions(lines.sparkSession), "rank"
    )
    schema = "key long, closed byte, gaps byte, rank long"
    variants = in_tasks(
        repartitioned, _generate_variant_batches, schema, max_edits=max_edits
    )
    all_targets = variants.select(
        "key", *alias_columns(also_closed="closed", earlier="rank")
    )
    is_candidate_pair = F.expr(
        f"earlier < rank AND closed + also_closed + gaps <= {max_edits}"
    )

    def verify_matches(probes: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = (
            probes.join(targets, "key")
            .filter(is_candidate_pair)
            .select("rank", "earlier")
            .distinct()
        )
        line_pairs = pairs.join(lines.toDF("earlier", "earlier_line"), "earlier").join(
            lines, "rank"
        )
        compared = in_tasks(
            line_pairs,
            _verify_candidate_pairs,
            "rank long, is_near boolean",
            max_edits=max_edits,
        )
        return compared.groupBy("rank").agg(F.bool_or("is_near").alias("is_near"))

    results = scratch.table(
        verify_matches(variants, scratch.table(_earliest_per_key(variants, max_edits)))
    )
    # Only hash collisions fail verification. They can mask a true match, so retry against all targets.
    false_positives = results.filter("NOT is_near")
    if not false_positives.isEmpty():
        results = results.union(
            verify_matches(
                variants.join(false_positives, "rank", "left_semi"), all_targets
            )
        )
    return results.filter("is_near")


def _earliest_per_key(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return the lowest rank per deletion count for each key shared by multiple lines."""
    min_ranks = (
        F.min(F.when(F.col("closed") == deletions, F.col("rank")))
        for deletions in range(max_edits + 1)
    )
    agg_exprs = alias_columns(
        firsts=F.array(*min_ranks), is_shared=F.min("rank") < F.max("rank")
    )
    shared_keys = variants.groupBy("key").agg(*agg_exprs).filter("is_shared")
    return shared_keys.select(
        "key", F.posexplode("firsts").alias("also_closed", "earlier")
    ).dropna()


def _candidate_variants(row: Mapping[str, Any], max_edits: int) -> Iterator[Variants]:
    """Yield variants of the row's ``line``, restricting deletions to its ``blocks`` if present."""
    position_mask = slice(None)
    if "blocks" in row:
        position_mask = np.zeros(len(row["line"]), bool)
        for block in row["blocks"]:
            position_mask[block["start"] : block["stop"]] = True
    for keys, deletions, gaps in variant_keys(row["line"], max_edits):
        yield keys[position_mask] if deletions + gaps else keys, deletions, gaps


def _generate_variant_batches(batches: Batches, max_edits: int) -> Iterator[Columns]:
    ranked_variants = (
        (keys, deletions, gaps, row["rank"])
        for row in as_rows(batches)
        for keys, deletions, gaps in _candidate_variants(row, max_edits)
    )
    for chunk in chunk_by_size(
        ranked_variants, lambda variants: len(variants[0]), _VARIANT_BATCH_SIZE
    ):
        keys, deletions, gaps, ranks = zip(*chunk, strict=True)
        counts = list(map(len, keys))
        yield {
            "key": np.concatenate(keys).view(np.int64),
            "closed": np.array(deletions, np.int8).repeat(counts),
            "gaps": np.array(gaps, np.int8).repeat(counts),
            "rank": np.array(ranks).repeat(counts),
        }


def _verify_candidate_pairs(batches: Batches, max_edits: int) -> Iterator[Columns]:
    for batch in split_batches(batches, "line"):
        pairs = zip(as_list(batch["line"]), as_list(batch["earlier_line"]), strict=True)
        yield {
            "rank": batch["rank"],
            "is_near": [is_within_edit_distance(*pair, max_edits) for pair in pairs],
        }
