"""Minimal perfect hashing using hash-and-displace: maps n keys to slots 0 to n - 1.

Keys are hashed into buckets of about two keys each. Each bucket stores a pilot, the seed that
hashes its keys to free slots, so a lookup takes one read and two hashes.
"""

from __future__ import annotations

import itertools

import numpy as np

from spokewise.llm.arrays import splitmix64

PILOT = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def assign_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket index in a hash function built for ``size`` keys."""
    return (splitmix64(keys) % bucket_count(size)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Compute each key's slot from its pilot. A negative pilot encodes the slot as ``~slot``."""
    return np.where(
        pilots < 0, ~pilots, (splitmix64(keys, pilots) % size).astype(np.int64)
    )


def build_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, placing the largest buckets first while most slots are free."""
    size = len(keys)
    if len(np.unique(keys)) < size:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = assign_buckets(keys, size)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(size), PILOT)
    is_free = np.ones(size, bool)
    slot_owners = np.empty(size, np.int64)

    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending_keys = keys[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        pending_buckets = buckets[bucket_sizes == bucket_size][::bucket_size]
        for pilot in itertools.takewhile(
            lambda _: len(pending_buckets), itertools.count(1)
        ):
            slots = compute_slots(pending_keys, np.array([pilot]), size)
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            # Detect collisions: when keys hash to the same slot, only one of their writes is kept.
            key_ids = np.arange(len(candidates) * bucket_size).reshape(-1, bucket_size)
            slot_owners[slots[candidates]] = key_ids
            placed = candidates[(slot_owners[slots[candidates]] == key_ids).all(axis=1)]
            is_free[slots[placed]] = False
            pilots[pending_buckets[placed]] = pilot
            pending_keys, pending_buckets = np.delete(
                pending_keys, placed, axis=0
            ), np.delete(pending_buckets, placed)
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
    return pilots
