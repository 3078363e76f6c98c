"""Array representation of a SentencePiece model, and BPE validity checks for adjacent pieces."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from spokewise.errors import InputError
from spokewise.llm.arrays import BASE

SPACE = "▁"
# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX, _ADD_DUMMY_PREFIX = 3, 3, 24, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10
_MEMO_BITS = 20


class PieceModel:
    """A unigram or BPE model. ``pieces`` maps each normal (text-matching) piece to its ID."""

    def __init__(self, model_proto: bytes):
        try:
            self.library = SentencePieceProcessor(model_proto=model_proto)
        except RuntimeError as error:
            raise InputError("not a SentencePiece model") from error
        fields = list(_parse_protobuf_fields(model_proto))
        trainer_spec = dict(
            _parse_protobuf_fields(dict(fields).get(_TRAINER_SPEC, b""))
        )
        normalizer_spec = dict(
            _parse_protobuf_fields(dict(fields).get(_NORMALIZER_SPEC, b""))
        )
        piece_types = [
            dict(_parse_protobuf_fields(piece_proto)).get(_PIECE_TYPE, _NORMAL)
            for field_number, piece_proto in fields
            if field_number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        is_unsupported = trainer_spec.get(_SPACE_AS_SUFFIX) or {
            _USER_DEFINED,
            _UNUSED,
        } & set(piece_types)
        if model_type not in (_UNIGRAM, _BPE) or is_unsupported:
            raise InputError(
                "only unigram and BPE models with leading spaces and without user-defined or "
                "unused pieces are supported"
            )
        self.is_bpe = model_type == _BPE
        self.adds_space = bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True))
        self.size = len(piece_types)
        self.unknown = self.library.unk_id()
        self.spellings = self.library.id_to_piece(list(range(self.size)))
        self.pieces = {
            self.spellings[piece_id]: piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        self.scores = np.array(
            [self.library.get_score(piece_id) for piece_id in range(self.size)]
        )
        self.scores[self.unknown] = self.scores.min() - _UNKNOWN_PENALTY
        byte_ids = self.library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        # Byte-fallback IDs for encoding unknown characters as UTF-8, if the model has them.
        self.byte_pieces = (
            None if self.unknown in byte_ids else np.array(byte_ids, np.int32)
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece ID."""
        surfaces = [b""] * self.size
        for piece, piece_id in self.pieces.items():
            surfaces[piece_id] = piece.replace(SPACE, " ").encode()
        for byte, piece_id in enumerate(
            () if self.byte_pieces is None else self.byte_pieces
        ):
            surfaces[piece_id] = bytes([byte])
        surfaces[self.unknown] = self.library.decode([self.unknown]).encode()
        return surfaces


class SortedKeyMap:
    """A map from 64-bit keys to values, with vectorized lookup by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self._keys = np.append(
            keys[order], np.array([np.iinfo(keys.dtype).max], keys.dtype)
        )
        self._values = np.append(values[order], default)
        self._missing = default

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._missing
        )


class _MergeStep(NamedTuple):
    """An intermediate BPE state: a piece's first and last symbols, and the next merge's score."""

    first: int
    last: int
    score: float


class MergeRule:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    BPE produces the unique segmentation in which each adjacent pair, encoded in isolation, yields
    the same two pieces. BPE scores are merge ranks, so maximizing their sum would select a
    different segmentation.
    """

    def __init__(self, model: PieceModel):
        vocab, self._size = model.pieces, model.size
        if not set("".join(vocab)) <= vocab.keys():
            raise InputError("the model has pieces whose characters are no pieces")
        scores = {
            piece: float(model.scores[piece_id]) for piece, piece_id in vocab.items()
        }
        merges = {
            vocab[piece[:split]] * model.size + vocab[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        keys = np.fromiter(merges, np.int64)
        values = np.fromiter(merges.values(), np.float64)
        self._merge_scores = SortedKeyMap(keys, values, -np.inf)

        shape = model.size, max(map(len, vocab))
        self._firsts = np.full(shape, model.unknown, np.int32)
        self._lasts = np.full(shape, model.unknown, np.int64)
        self._next_scores = np.full(shape, -np.inf)
        self.is_reachable = np.arange(model.size) == model.unknown
        for piece, piece_id in vocab.items():
            first_ids, last_ids, next_scores = zip(
                *_merge_steps(piece, vocab, scores), strict=True
            )
            self._firsts[piece_id, : len(first_ids)] = first_ids
            self._lasts[piece_id, : len(last_ids)] = last_ids
            self._next_scores[piece_id, : len(next_scores)] = next_scores
            self.is_reachable[piece_id] = first_ids[-1] == piece_id
        # Each cache entry is 2 * pair_key, plus 1 if the two pieces can be adjacent.
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (pair_keys.view(np.uint64) * BASE >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and return True where none crosses the piece boundary.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(active):
            left_state = (left[active], left_step)
            right_state = (right[active], right_step)
            boundary_keys = (
                self._lasts[left_state] * self._size + self._firsts[right_state]
            )
            boundary_scores = self._merge_scores[boundary_keys]
            left_scores = self._next_scores[left_state]
            right_scores = self._next_scores[right_state]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid[active[crosses_boundary]] = False
            still_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_step = (left_step + (left_scores >= right_scores))[still_active]
            right_step = (right_step + (left_scores < right_scores))[still_active]
            active = active[still_active]
        return is_valid


def _merge_steps(
    piece: str, vocab: dict[str, int], scores: dict[str, float]
) -> Iterator[_MergeStep]:
    symbols = list(piece)
    while True:
        pair_scores = [
            scores.get(pair, -np.inf) for pair in map(str.__add__, symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield _MergeStep(vocab[symbols[0]], vocab[symbols[-1]], best_score)
        if best_score == -np.inf:
            return
        merge_index = pair_scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
