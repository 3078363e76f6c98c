"""Anchor hashes, which identical text windows always share (winnowing, Schleimer et al., 2003).

A window's anchor is the minimum hash over its half-length substrings. Adjacent windows usually
share an anchor, so a text splits into segments of about a quarter of the window size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spokewise.llm.arrays import (
    BASE,
    INVERSE_BASE,
    concat_aranges,
    powers,
    run_start_mask,
)

# Segments are split at multiples of this offset in each text, bounding the size of derived data.
BLOCK_WINDOWS = 1 << 14
# Small enough for the arrays to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


class Segments(NamedTuple):
    """Runs of windows sharing an anchor. ``start`` and ``stop`` bound their starting byte offsets."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    # Whether the anchor repeats within the segment. Only then can it contain duplicate windows.
    recurs: np.ndarray


def substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling hash of every substring of ``length`` bytes."""
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * powers(INVERSE_BASE, len(content)), out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers(
        BASE, len(content) + 1
    )[length:]


def find_segments(
    content: np.ndarray, offsets: np.ndarray, window_size: int
) -> Segments:
    """Split concatenated texts into segments. Each text must be at least one window long."""
    change_offsets, anchors, expiry_offsets = _find_anchor_changes(content, window_size)
    window_counts = np.diff(offsets) - window_size + 1
    block_counts = -(-window_counts // BLOCK_WINDOWS)
    block_starts = (
        offsets[:-1].repeat(block_counts) + concat_aranges(block_counts) * BLOCK_WINDOWS
    )
    starts = np.union1d(change_offsets, block_starts)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(content)),
        (offsets[:-1] + window_counts)[text_indices],
    )
    text_indices, starts, stops = (
        values[starts < stops] for values in (text_indices, starts, stops)
    )
    return Segments(
        text=text_indices,
        start=starts - offsets[text_indices],
        stop=stops - offsets[text_indices],
        anchor=anchors[np.searchsorted(change_offsets, starts, "right") - 1].view(
            np.int64
        ),
        recurs=np.searchsorted(expiry_offsets, stops - 1)
        > np.searchsorted(expiry_offsets, starts),
    )


def _find_anchor_changes(
    content: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return anchor change offsets, the new anchors, and offsets of windows starting at their anchor."""
    shingle_size, batches = (window_size + 1) // 2, []
    for start in range(0, len(content) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = substring_hashes(
            content[start : start + _WINDOW_BATCH_SIZE + window_size - 1], shingle_size
        )
        anchors = _sliding_minimum(hashes, window_size - shingle_size + 1)
        change_offsets = np.flatnonzero(run_start_mask(anchors))
        expiry_offsets = np.flatnonzero(hashes[: len(anchors)] == anchors)
        batches.append(
            (start + change_offsets, anchors[change_offsets], start + expiry_offsets)
        )
    change_offsets, anchors, expiry_offsets = map(
        np.concatenate, zip(*batches, strict=True)
    )
    is_change = run_start_mask(anchors)
    return change_offsets[is_change], anchors[is_change], expiry_offsets


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
