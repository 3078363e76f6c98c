"""Bucket keys for near-duplicate 64-bit fingerprints, based on the binary Golay code.

Any two fingerprints within the maximum Hamming distance share at least one key.

The Golay code is a perfect code: every 23-bit word is within distance 3 of exactly one of 4,096
codewords. Decoding a word and its one-bit neighbours yields either one or six codewords. Two words
within distance 2 are both within one bit of some word, so they yield a common codeword.

Each fingerprint is split into three segments. However the differing bits are distributed, some
segments contain few of them, and a key combines those segments. Distance 4 produces about 125 keys
of 33 to 36 bits. Standard banding would give 13-bit keys, whose buckets would grow with the corpus.
"""

from __future__ import annotations

import itertools
from functools import cache

import numpy as np

# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Its multiples are the codewords.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
SEGMENT_BITS = (21, 21, 22)
# Above this Hamming distance, all three segments could exceed the two-bit matching radius.
MAX_DISTANCE = 8

# Number of bit errors a key tolerates per segment: 0 (EXACT), 1, 2 or unlimited (ANY).
EXACT, ANY = 0, 3
ErrorBudget = tuple[int, int, int]


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word: the nearest, then those at distance 4, padded with -1."""
    error_patterns = _errors_by_syndrome()[_syndromes(words)]
    return np.where(
        error_patterns < 0, -1, (words[:, None] ^ error_patterns) >> CHECK_BITS
    )


def bucket_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all bucket keys for signed 64-bit fingerprints, and each key's fingerprint index."""
    shifts = itertools.accumulate(SEGMENT_BITS, initial=0)
    segments = [
        _Segment((fingerprints >> shift) & ((1 << bits) - 1), bits, axis)
        for axis, (bits, shift) in enumerate(zip(SEGMENT_BITS, shifts, strict=False))
    ]
    keys, fingerprint_indices = [], []
    by_layout = itertools.groupby(
        sorted(allowances(max_distance), key=_key_layout), _key_layout
    )
    for layout_id, (layout, budgets) in enumerate(by_layout):
        key, mask = layout_id, False
        for segment, max_errors in zip(segments, layout, strict=True):
            key = segment.appended_to(key, max_errors)
        for budget in budgets:
            first_mask, second_mask, third_mask = map(_Segment.needed, segments, budget)
            mask = mask | (first_mask & second_mask & third_mask)
        keys.append(key[mask])
        fingerprint_indices.append(
            np.repeat(np.arange(len(fingerprints)), mask.sum(axis=(1, 2, 3)))
        )
    return np.concatenate(keys), np.concatenate(fingerprint_indices)


@cache
def allowances(max_distance: int) -> frozenset[ErrorBudget]:
    """Return error budgets covering every split of ``max_distance`` bit errors across segments."""
    budgets = set()
    for error_counts in itertools.product(range(max_distance + 1), repeat=3):
        if sum(error_counts) == max_distance:
            budget = [min(count, ANY) for count in error_counts]
            if EXACT in budget:
                # An exact segment match is selective enough to omit the segment with the most errors.
                budget[budget.index(max(budget))] = ANY
            budgets.add(tuple(budget))

    def is_covered(budget: ErrorBudget) -> bool:
        return any(all(map(int.__le__, budget, other)) for other in budgets - {budget})

    return frozenset(itertools.filterfalse(is_covered, budgets))


class _Segment:
    """One segment of a fingerprint array, with candidate codewords on a separate broadcast axis."""

    def __init__(self, values: np.ndarray, bits: int, axis: int):
        self.bits = bits
        self.values = values[:, None, None, None]
        nearby = nearby_codewords(values)
        self.nearest = nearby[:, 0, None, None, None]
        self.nearby = np.moveaxis(nearby[:, :, None, None], 1, axis + 1)

    def appended_to(self, key: np.ndarray | int, max_errors: int) -> np.ndarray | int:
        if max_errors == EXACT:
            return key << self.bits | self.values
        return key if max_errors == ANY else key << INDEX_BITS | self.nearby

    def needed(self, max_errors: int) -> np.ndarray:
        """Return a mask of the candidates needed to match all segments within ``max_errors`` bits."""
        if max_errors in (EXACT, ANY):
            return np.ones(self.values.shape, bool)
        # One-bit neighbours yield each other's nearest codeword, so the lower of the two suffices.
        return (self.nearby >= 0) & ((max_errors == 2) | (self.nearby <= self.nearest))


def _key_layout(allowance: ErrorBudget) -> ErrorBudget:
    """Map one- and two-bit error budgets to their shared key layout to avoid duplicate keys."""
    return tuple(2 if max_errors == 1 else max_errors for max_errors in allowance)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build the syndrome table of error patterns of up to four bits, lowest Hamming weight first."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in itertools.combinations(range(WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns)), strict=True):
        table[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in table])
