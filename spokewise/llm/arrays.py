"""NumPy and Arrow helpers shared by several operators."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# The multiplier is odd so that it is invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)


def splitmix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash integers to uint64 with SplitMix64. Collision-free for a given seed."""
    mixed = (
        values.astype(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + 1) * BASE
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return _power_table(base, count.bit_length())[:count]


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each count, e.g. [2, 0, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(content or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array by slicing a contiguous array at the given offsets."""
    buffers = [None, pa.py_buffer(offsets * content.itemsize), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert an Arrow string array to a Python list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=32)
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))
