"""Token store file format and Spark-free lookups by key for training jobs.

``ids/*.ids``
    Shards of raw little-endian 16- or 32-bit token ids, suitable for memory mapping.
``index/*.mph``
    The index, partitioned by fingerprint. Each part contains the pilots of a minimal perfect hash
    function, followed by one ``ENTRY`` per slot.
``manifest.json``
    The token id dtype, and the names and sizes of the committed files.

A key's fingerprint is its XXH64 hash. XXH64 is bijective on 64-bit keys, so checking the stored
fingerprint never produces a false positive.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from spokewise.llm import perfect_hash
from spokewise.llm.perfect_hash import PILOT
from spokewise.llm.storage import open_input_file

MANIFEST = "manifest.json"
# Offsets and lengths are measured in tokens.
ENTRY = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i4")]
)


class Shard(NamedTuple):
    file: str
    # Total number of tokens in all preceding shards.
    start: int
    n_tokens: int


class IndexPart(NamedTuple):
    file: str
    n_keys: int

    @property
    def entries_at(self) -> int:
        return perfect_hash.bucket_count(self.n_keys) * PILOT.itemsize


@dataclass(frozen=True)
class Manifest:
    id_type: str
    part_count: int
    # Shards and index parts with no documents are omitted.
    shards: dict[int, Shard]
    parts: dict[int, IndexPart]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str | bytes) -> Manifest:
        data = json.loads(text)
        shards = {
            int(shard_id): Shard(*shard) for shard_id, shard in data["shards"].items()
        }
        parts = {
            int(part_id): IndexPart(*part) for part_id, part in data["parts"].items()
        }
        return cls(data["id_type"], data["part_count"], shards, parts)


def serialize_index_part(entries: np.ndarray) -> bytes:
    """Serialize entries to the index file format. Fingerprints must be unique."""
    pilots = perfect_hash.build_pilots(entries["fingerprint"])
    by_slot = np.empty_like(entries)
    by_slot[_lookup_slots(entries["fingerprint"], pilots, len(entries))] = entries
    return pilots.tobytes() + by_slot.tobytes()


class LoadedIndexPart:
    """An index part loaded into memory for batch lookups."""

    def __init__(self, folder: str, part: IndexPart):
        with open_input_file(f"{folder}/{part.file}") as file:
            self._pilots = np.frombuffer(file.read(part.entries_at), PILOT)
            self._entries = np.frombuffer(file.read(), ENTRY)

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints found in the index, and their entries."""
        entries = self._entries[
            _lookup_slots(fingerprints, self._pilots, len(self._entries))
        ]
        is_stored = entries["fingerprint"] == fingerprints
        return is_stored, entries[is_stored]


class TokenReader:
    """``reader[doc_id]`` returns a document's token ids in three small reads at any store size."""

    def __init__(self, folder: str):
        self._folder = folder
        with open_input_file(f"{folder}/{MANIFEST}") as file:
            self.manifest = Manifest.from_json(file.read())

    def __getitem__(self, doc_id: int) -> np.ndarray:
        key = int(doc_id).to_bytes(8, "little", signed=True)
        fingerprint = np.frombuffer(xxhash.xxh64_digest(key, seed=42), ">i8")
        part = self.manifest.parts.get(int(fingerprint[0]) % self.manifest.part_count)
        if part is None:
            raise KeyError(doc_id)
        [bucket] = perfect_hash.assign_buckets(fingerprint, part.n_keys)
        pilot = self._read(part.file, bucket * PILOT.itemsize, PILOT, 1)
        [slot] = perfect_hash.compute_slots(fingerprint, pilot, part.n_keys)
        [entry] = self._read(
            part.file, part.entries_at + slot * ENTRY.itemsize, ENTRY, 1
        )
        if entry["fingerprint"] != fingerprint[0]:
            raise KeyError(doc_id)
        shard = self.manifest.shards[entry["shard"]]
        dtype = np.dtype(self.manifest.id_type)
        return self._read(
            shard.file, entry["offset"] * dtype.itemsize, dtype, entry["n_tokens"]
        )

    def _read(
        self, file_name: str, offset: int, dtype: np.dtype, count: int
    ) -> np.ndarray:
        with open_input_file(f"{self._folder}/{file_name}") as file:
            return np.frombuffer(
                file.read_at(int(count) * dtype.itemsize, int(offset)), dtype
            )


def _lookup_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    key_pilots = pilots[perfect_hash.assign_buckets(fingerprints, n_keys)]
    return perfect_hash.compute_slots(fingerprints, key_pilots, n_keys)
