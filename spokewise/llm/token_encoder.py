"""Encode texts as token ids using a serialized Hugging Face ``tokenizers`` definition."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokewise.errors import InputError
from spokewise.llm.arrays import as_list, binary_array, lengths_to_offsets
from spokewise.llm.vocabularies import WordCache

_WORD_BATCH_SIZE = 128
_MARKER = "~"
_WHITESPACE_SAMPLE = " One  word,\tthen\nothers. "


class TokenEncoder:
    """Encodes texts without truncating them or adding special tokens.

    With ``by_word``, each distinct word is encoded once and cached, which is many times faster.
    This requires a tokenizer that discards whitespace and encodes each word independently;
    tokenizers that preserve whitespace are rejected.
    """

    def __init__(self, definition: bytes, by_word: bool):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words) if by_word else None
        marker_ids, _ = self._encode_texts([_MARKER])
        self._mark = marker_ids[0] if len(marker_ids) == 1 else -1
        if by_word:
            encoded_by_word = b"".join(self._encode_words(_WHITESPACE_SAMPLE.split()))
            if encoded_by_word != self._encode_texts([_WHITESPACE_SAMPLE])[0].tobytes():
                raise InputError(
                    "this tokenizer keeps white space, so it cannot go word by word"
                )

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        if self._cache is None:
            return self._encode_texts(as_list(texts))
        words = pc.ascii_split_whitespace(texts)
        return self._cache.encode(words.values, words.offsets.to_numpy())

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = itertools.chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, np.int32), lengths_to_offsets(
            np.fromiter(map(len, encodings), np.int64)
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode each batch as one marker-delimited text, a third cheaper than a text per word."""
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            ids, _ = self._encode_texts([f" {_MARKER} ".join([*batch, ""])])
            marker_positions = np.flatnonzero(ids == self._mark)
            if len(marker_positions) == len(batch):
                ids = ids[ids != self._mark]
                offsets = np.append(0, marker_positions - np.arange(len(batch)))
            else:
                # A word contains the marker itself, so encode each word separately.
                ids, offsets = self._encode_texts(batch)
            yield from as_list(binary_array(ids, offsets))


@lru_cache(maxsize=1)
def shared_encoder(definition: bytes, by_word: bool) -> TokenEncoder:
    """Return an encoder cached per Python worker, so that its tasks share one word cache."""
    # Each task is allocated one core, regardless of how many the machine has.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(definition, by_word)
