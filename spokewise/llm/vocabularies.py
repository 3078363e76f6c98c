"""Locate tokenizer files and cache token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.errors import InputError
from spokewise.llm.arrays import as_list, bytes_and_offsets
from spokewise.llm.storage import open_input_file

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InputError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{folder}/{file_name}"


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. The bytes are sent to tasks, so executors do not need the file."""
    try:
        with open_input_file(str(path)) as file:
            return file.read()
    except FileNotFoundError as error:
        raise InputError(f"there is no tokenizer at {path}") from error


class WordCache:
    """A word-level encoding cache that is cleared once it exceeds ``max_bytes``.

    ``encode_words`` returns each word's token ids as packed 32-bit integers. The cache uses Arrow
    arrays, which fit four times as many words as a dict in the same memory.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token offset, given its word offset."""
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        data, byte_offsets = bytes_and_offsets(ids_per_word)
        return data.view(np.int32), byte_offsets[word_offsets] // 4

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._known.nbytes > self._max_bytes:
            self._known = _CACHE_SCHEMA.empty_table()
        indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)

        new_words = distinct_words.take(misses)
        new_ids = pa.array(list(self._encode_words(as_list(new_words))), pa.binary())
        if len(misses):
            new_entries = pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).cast(pa.large_binary())
        return ids.take(np.argsort(np.concatenate([hits, misses])))
