"""NumPy suffix array and longest common prefix (LCP) array construction for one shard's bytes.

Both are limited to ``depth`` bytes, since a match's exact length is irrelevant beyond that point.
"""

from __future__ import annotations

import numpy as np

from spokewise.llm.arrays import run_start_mask

# The initial sort key holds seven bytes of text; the eighth encodes the capped suffix length.
_INITIAL_DEPTH = 7
_LANE_LENGTH = 256


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses Larsson and Sadakane's prefix doubling (2007): a suffix's rank is the first index of its
    group, each pass sorts a group by the ranks at a later offset, and singleton groups are skipped.
    """
    size = len(text)
    order, indices = np.arange(size), np.arange(size)
    # Ranks are 1-based so that the end of the text (rank 0) sorts first.
    ranks = np.zeros(size + 1, np.int32)
    remaining = np.minimum(size - indices, _INITIAL_DEPTH).astype(np.uint64)
    keys = _words(text, ">u8")[:size] >> 8 << 8 | remaining
    sorted_depth = _INITIAL_DEPTH
    while True:
        permutation = np.argsort(keys, kind="stable")
        order[indices] = suffixes = order[indices][permutation]
        is_group_start = run_start_mask(keys[permutation])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        if sorted_depth >= depth or not is_tied.any():
            return order
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            (indices + 1) * is_group_start
        )
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[is_tied] << 32 | ranks[suffixes + step]
        sorted_depth += step


def lcp_array(text: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``depth``.

    Kasai's algorithm (2001) visits suffixes in text order, resuming from the previous match length
    minus one. This version is vectorized over text segments (lanes), eight bytes per step.
    """
    size, words = len(text), _words(text, "<u8")
    predecessors = np.full(size + 1, size)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.int64)
    positions = np.arange(0, size, _LANE_LENGTH)
    stops = np.minimum(positions + _LANE_LENGTH, size)
    matched = np.zeros(len(positions), np.int64)
    while len(positions):
        prev_suffixes = predecessors[positions]
        max_length = np.minimum(size - np.maximum(positions, prev_suffixes), depth)
        diff_bits = words[positions + matched] ^ words[prev_suffixes + matched]
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        lcp[positions] = matched = np.minimum(matched + equal_bytes, max_length)
        is_done = (equal_bytes < 8) | (matched == max_length)
        positions = positions + is_done
        # Order is arbitrary past the depth, so reuse a full match only for the same pair shifted.
        needs_reset = (
            is_done
            & (matched == depth)
            & (predecessors[positions] != prev_suffixes + 1)
        )
        matched = np.maximum(matched - is_done, 0) * ~needs_reset
        if not (is_active := positions < stops).all():
            positions = positions[is_active]
            stops = stops[is_active]
            matched = matched[is_active]
    return lcp[order]


def _words(text: bytes, dtype: str) -> np.ndarray:
    """Return the zero-padded 64-bit word at each byte offset, including the end of the text."""
    return np.ndarray(len(text) + 1, dtype, text + bytes(8), strides=1).astype(
        np.uint64
    )
