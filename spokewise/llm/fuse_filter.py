"""Static binary fuse filter (Graf and Lemire, 2022): about 18 bits per key, no false negatives.

Each key maps to three cells in adjacent segments of an array, which is populated so that those
cells XOR to the key's 16-bit fingerprint. The false positive rate is 1 in 65,536.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from spokewise.llm.arrays import splitmix64

CELL = np.dtype("<u2")


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        # Sizing parameters recommended by the paper for a 3-wise filter.
        log_num_keys = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_num_keys / math.log(3.33) + 2.25), 18)
        cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_num_keys)
        num_segments = max(math.ceil(len(keys) * cells_per_key / segment_length), 3)
        for seed in itertools.count():
            # Construction rarely fails. Add a segment every four attempts to ensure it succeeds.
            cells = np.zeros((num_segments + seed // 4) * segment_length, CELL)
            fuse_filter = cls(seed, segment_length, cells)
            if fuse_filter._solve(keys):
                return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._hashed(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _hashed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hash1 = splitmix64(keys, 2 * self.seed)
        hash2 = splitmix64(keys, 2 * self.seed + 1)
        probes = np.arange(3, dtype=np.uint64)
        segments = (hash1[:, None] >> 16) % (
            len(self.cells) // self.segment_length - 2
        ) + probes
        offsets = (hash2[:, None] >> (20 * probes)) % self.segment_length
        return (segments * self.segment_length + offsets).astype(
            np.int64
        ), hash1.astype(CELL)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells and assign those cells in reverse. Return True on success."""
        cell_indices, fingerprints = self._hashed(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        # When a cell has only one key left, its sum of key indices equals that key's index.
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, cell_indices.ravel(), np.arange(len(keys)).repeat(3))
        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled.repeat(3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        for peeled, assigned_cells in reversed(layers):
            current_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ current_xor
        return not key_counts.any()
