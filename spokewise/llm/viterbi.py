"""Batched subword segmentation using the Viterbi algorithm, vectorized with NumPy.

Words of equal length are stacked into a matrix and processed one character position at a time.
Substring hashes are looked up in the sorted piece hashes, and a single argmax per step selects each
word's best final piece, which is stored as its backpointer.

A unigram model scores pieces, while a BPE model accepts or rejects each pair of adjacent pieces
(see ``MergeRule``). Both produce the same token ids as the SentencePiece library.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokewise.llm.arrays import BASE, as_list, binary_array, lengths_to_offsets
from spokewise.llm.piece_model import MergeRule, PieceModel, SortedKeyMap

# Used as an index, this selects the -inf sentinel appended to the scores.
NO_PIECE = -1
_CHARACTER_BATCH_SIZE = 1 << 16


class Segmenter:
    def __init__(self, model: PieceModel):
        self._model = model
        self._rule = MergeRule(model) if model.is_bpe else None
        scores = (
            np.where(self._rule.is_reachable, 0.0, -np.inf)
            if self._rule
            else model.scores
        )
        self._scores = np.append(scores, -np.inf)
        self._width = max(map(len, model.pieces))
        self._lengths = np.ones(model.size, np.int64)
        self._spellings = np.zeros((model.size, self._width), np.uint32)
        self._by_hash: dict[int, SortedKeyMap] = {}
        for length, pieces in _group_by_length(model.pieces).items():
            piece_ids = np.array([model.pieces[piece] for piece in pieces])
            code_points = _code_point_matrix(pieces)
            self._lengths[piece_ids], self._spellings[piece_ids, :length] = (
                length,
                code_points,
            )
            *_, piece_hashes = _substring_hashes(code_points, length)
            self._by_hash[length] = SortedKeyMap(
                piece_hashes[:, 0], piece_ids, NO_PIECE
            )

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed 32-bit token ids. Words must be non-empty and normalized."""
        encoded = {}
        for length, group in _group_by_length(words).items():
            batch_size = max(_CHARACTER_BATCH_SIZE // length, 1)
            for start in range(0, len(group), batch_size):
                batch = group[start : start + batch_size]
                code_points = _code_point_matrix(batch)
                ids, offsets = self._trace_back(
                    code_points, self._backpointers(code_points)
                )
                encoded.update(
                    zip(batch, as_list(binary_array(ids, offsets)), strict=True)
                )
        return [encoded[word] for word in words]

    def _backpointers(self, code_points: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path ending at each position of each word."""
        (num_words, length), width = code_points.shape, self._width
        word_idx = np.arange(num_words)
        # Left-pad both arrays by ``width`` columns so every step has the same lookback window.
        best_scores = np.zeros((num_words, width + length))
        backpointers = np.full(
            (num_words, width + length), self._model.unknown, np.int32
        )
        for position, piece_ids in enumerate(self._pieces_ending(code_points)):
            lookback = slice(position, position + width)
            path_scores = best_scores[:, lookback] + self._scores[piece_ids]
            if self._rule:
                reachable = path_scores > -np.inf
                allowed = self._rule.stay_apart(
                    backpointers[:, lookback][reachable], piece_ids[reachable]
                )
                path_scores[reachable] = np.where(allowed, 0.0, -np.inf)
            # Break ties by choosing the longest piece.
            best_idx = path_scores.argmax(axis=1)
            best_scores[:, position + width] = path_scores[word_idx, best_idx]
            backpointers[:, position + width] = piece_ids[word_idx, best_idx]
        return backpointers[:, width:]

    def _pieces_ending(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every word's candidate pieces ending at each position, longest first."""
        chunk_size = max(_CHARACTER_BATCH_SIZE // len(code_points), 1)
        for start in range(0, code_points.shape[1], chunk_size):
            overlap = min(start, self._width - 1)
            yield from self._lattice(
                code_points[:, start - overlap : start + chunk_size]
            )[overlap:]

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        lattice = np.full(
            (code_points.shape[1], len(code_points), self._width), NO_PIECE, np.int32
        )
        lattice[:, :, -1] = self._model.unknown
        for length, hashes in enumerate(_substring_hashes(code_points, self._width), 1):
            if length in self._by_hash:
                candidates = self._by_hash[length][hashes]
                word_idx, starts = np.nonzero(candidates != NO_PIECE)
                piece_ids = candidates[word_idx, starts]
                substrings = sliding_window_view(code_points, length, axis=1)[
                    word_idx, starts
                ]
                is_match = (substrings == self._spellings[piece_ids, :length]).all(
                    axis=1
                )
                lattice[starts[is_match] + length - 1, word_idx[is_match], -length] = (
                    piece_ids[is_match]
                )
        return lattice

    def _trace_back(
        self, code_points: np.ndarray, backpointers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers and return the concatenated token ids and per-word offsets."""
        num_words, length = backpointers.shape
        is_end = np.zeros(backpointers.shape, bool)
        word_idx = np.arange(num_words)
        positions = np.full(num_words, length - 1)
        while len(word_idx):
            is_end[word_idx, positions] = True
            positions = positions - self._lengths[backpointers[word_idx, positions]]
            word_idx = word_idx[positions >= 0]
            positions = positions[positions >= 0]
        ids = backpointers[is_end]
        offsets = lengths_to_offsets(is_end.sum(axis=1))
        if self._model.byte_pieces is None:
            return ids, offsets

        is_unknown = ids == self._model.unknown
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[is_end][is_unknown].tolist()
        ]
        repeats = np.ones(len(ids), np.int64)
        repeats[is_unknown] = list(map(len, fallback_bytes))
        ids = ids.repeat(repeats)
        ids[is_unknown.repeat(repeats)] = self._model.byte_pieces[
            list(b"".join(fallback_bytes))
        ]
        return ids, lengths_to_offsets(repeats)[offsets]


def _group_by_length(words: Iterable[str]) -> dict[int, list[str]]:
    groups = defaultdict(list)
    for word in words:
        groups[len(word)].append(word)
    return groups


def _code_point_matrix(words: list[str]) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(
        len(words), -1
    )


def _substring_hashes(code_points: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the substring hashes at every start position, for lengths 1 to ``max_length``."""
    hashes = np.zeros((len(code_points), code_points.shape[1] + 1), np.uint64)
    for length in range(1, min(max_length, code_points.shape[1]) + 1):
        hashes = hashes[:, :-1] * BASE + code_points[:, length - 1 :]
        yield hashes
