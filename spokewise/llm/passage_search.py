"""Executor-side search for duplicate windows, within one shard and across shards.

Both searches return spans: rows with a document key and the ``start`` and ``stop`` of a range of
consecutive byte offsets at which duplicate windows begin.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np

from spokewise.llm.anchors import substring_hashes
from spokewise.llm.arrays import (
    concat_aranges,
    lengths_to_offsets,
    splitmix64,
    run_start_mask,
)
from spokewise.llm.suffix_array import lcp_array, suffix_array
from spokewise.llm.tasks import Columns, chunk_by_size, run_slices

Row = Mapping[str, Any]

_POSITION_BATCH_SIZE = 200_000


class Shard:
    """Concatenated document regions, indexed with a suffix array.

    Each region has a document key, a ``start`` offset in that document, ``text`` and ``segments``.
    """

    def __init__(self, regions: Sequence[Row], window: int):
        self._regions, self._window = regions, window
        text = b"".join(region["text"] for region in regions)
        lengths = np.array([len(region["text"]) for region in regions])
        self._offsets = lengths_to_offsets(lengths)

        order = suffix_array(text, window)
        group_ids = np.cumsum(lcp_array(text, order, window) < window)
        # Exclude windows that cross a region boundary; they are artifacts of concatenation.
        is_valid = (concat_aranges(lengths) <= (lengths - window).repeat(lengths))[
            order
        ]
        order = order[is_valid]
        is_first = run_start_mask(group_ids[is_valid])
        self._is_repeated = np.zeros(len(text), bool)
        self._is_repeated[order] = ~(is_first & np.roll(is_first, -1))
        # Rank one representative per group of identical windows; the others get -1.
        self._ranks = np.full(len(text), -1, np.int32)
        self._ranks[order[is_first]] = np.arange(is_first.sum())

    def spans(self) -> Columns:
        """Return the spans of windows that are duplicated within this shard."""
        is_boundary = run_start_mask(self._is_repeated)
        is_boundary[self._offsets[:-1]] = True
        boundaries = np.append(np.flatnonzero(is_boundary), len(is_boundary))
        is_span = self._is_repeated[boundaries[:-1]]
        starts = boundaries[:-1][is_span]
        stops = boundaries[1:][is_span]
        region_indices = np.searchsorted(self._offsets, starts, "right") - 1
        ids, versions, region_starts = np.array(
            list(map(_get_position, self._regions))
        )[region_indices].T
        shifts = region_starts - self._offsets[region_indices]
        return {
            "id": ids,
            "version": versions,
            "start": starts + shifts,
            "stop": stops + shifts,
        }

    def excerpts(self, merge_windows: int) -> Iterator[Row]:
        """Yield excerpts of the distinct windows whose anchor also occurs in another shard.

        Excerpts are the input to ``find_cross_shard_spans``. Each holds a slice of ``text`` and the
        offsets and ranks of its ``windows``. An anchor with more than ``merge_windows`` windows in
        total is hash-partitioned by window content.
        """
        local_counts = Counter()
        for region in self._regions:
            for segment in region["segments"]:
                local_counts[segment["anchor"]] += segment["stop"] - segment["start"]
        for region, offset in zip(self._regions, self._offsets, strict=False):
            for segment in region["segments"]:
                if local_counts[segment["anchor"]] < segment["anchor_windows"]:
                    num_parts = -(-segment["anchor_windows"] // merge_windows)
                    yield from self._excerpts_of(region, offset, segment, num_parts)

    def _excerpts_of(
        self, region: Row, offset: int, segment: Row, num_parts: int
    ) -> Iterator[Row]:
        start = segment["start"] - region["start"]
        stop = segment["stop"] - region["start"]
        ranks = self._ranks[offset + start : offset + stop]
        positions = np.flatnonzero(ranks >= 0)
        if not len(positions):
            return
        text = region["text"][start : stop + self._window - 1]
        part_ids = np.zeros(len(positions), np.int64)
        if num_parts > 1:
            hashes = substring_hashes(np.frombuffer(text, np.uint8), self._window)[
                positions
            ]
            part_ids = splitmix64(hashes) % num_parts
            positions = positions[np.argsort(part_ids, kind="stable")]
            part_ids = np.sort(part_ids)
        for part_slice in run_slices(part_ids):
            part_positions = positions[part_slice]
            yield {
                "id": region["id"],
                "version": region["version"],
                "start": segment["start"] + int(part_positions[0]),
                "anchor": segment["anchor"],
                "part": int(part_ids[part_slice.start]),
                "text": text[part_positions[0] : part_positions[-1] + self._window],
                "windows": np.array(
                    [part_positions - part_positions[0], ranks[part_positions]],
                    np.int32,
                ).tobytes(),
            }


class _SortedRun(NamedTuple):
    """Distinct windows in suffix order, each with its document key and start offset."""

    windows: np.ndarray
    places: np.ndarray


def find_cross_shard_spans(excerpts: Iterable[Row], window: int) -> Iterator[Columns]:
    """Yield the spans of windows that occur in more than one shard.

    ``excerpts`` must be sorted by ``anchor``, ``part`` and ``shard``.
    """

    def iter_match_positions() -> Iterator[np.ndarray]:
        for _, part_excerpts in itertools.groupby(
            excerpts, itemgetter("anchor", "part")
        ):
            by_shard = itertools.groupby(part_excerpts, itemgetter("shard"))
            yield from _merge_all(
                _build_sorted_run(group, window) for _, group in by_shard
            )

    for batch in chunk_by_size(
        filter(len, iter_match_positions()), len, _POSITION_BATCH_SIZE
    ):
        positions = np.concatenate(batch)
        positions = positions[np.lexsort(positions.T[::-1])]
        is_first = np.append(
            True, (np.diff(positions, axis=0) != (0, 0, 1)).any(axis=1)
        )
        ids, versions, starts = positions[is_first].T
        stops = positions[np.roll(is_first, -1), 2] + 1
        yield {"id": ids, "version": versions, "start": starts, "stop": stops}


def _get_position(row: Row) -> tuple[int, int, int]:
    return row["id"], row["version"], row["start"]


def _build_sorted_run(excerpts: Iterable[Row], window: int) -> _SortedRun:
    """Sort one shard's windows for an anchor by their rank in that shard's suffix array."""
    chunks = []
    for excerpt in excerpts:
        offsets, ranks = np.frombuffer(excerpt["windows"], np.int32).reshape(2, -1)
        all_windows = np.ndarray(
            offsets[-1] + 1, f"S{window}", excerpt["text"], strides=1
        )
        chunks.append(
            (
                all_windows[offsets],
                offsets[:, None] * (0, 0, 1) + _get_position(excerpt),
                ranks,
            )
        )
    windows, positions, ranks = map(np.concatenate, zip(*chunks, strict=True))
    order = np.argsort(ranks)
    return _SortedRun(windows[order], positions[order])


def _merge_all(runs: Iterable[_SortedRun]) -> Iterator[np.ndarray]:
    """Merge sorted runs and yield the positions of matching windows.

    Runs of similar size are merged as they arrive, so duplicates do not stay in memory for long.
    """
    stack: list[_SortedRun] = []
    for run in runs:
        while stack and len(stack[-1].windows) <= 2 * len(run.windows):
            run, matches = _merge(stack.pop(), run)
            yield matches
        stack.append(run)
    run = stack.pop()
    while stack:
        run, matches = _merge(stack.pop(), run)
        yield matches


def _merge(left: _SortedRun, right: _SortedRun) -> tuple[_SortedRun, np.ndarray]:
    """Merge two runs by binary search. Return their union and both sides' match positions."""
    indices = np.searchsorted(left.windows, right.windows)
    is_new = np.searchsorted(left.windows, right.windows, "right") == indices
    matches = np.concatenate([left.places[indices[~is_new]], right.places[~is_new]])
    if not is_new.any():
        return left, matches
    windows = np.insert(left.windows, indices[is_new], right.windows[is_new])
    return (
        _SortedRun(
            windows, np.insert(left.places, indices[is_new], right.places[is_new], 0)
        ),
        matches,
    )
