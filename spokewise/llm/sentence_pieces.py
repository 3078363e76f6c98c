"""SentencePiece encoding and decoding of a corpus. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import alias_columns
from spokewise.llm.arrays import (
    as_list,
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
)
from spokewise.llm.documents import unpack_documents, text_or_empty
from spokewise.llm.piece_model import PieceModel
from spokewise.llm.tasks import chunk_slices, ship_package
from spokewise.llm.viterbi import Segmenter
from spokewise.llm.vocabularies import WordCache, read_tokenizer
from spokewise.sources.tables import require_columns

# Python workers are reused, so memory they retain is unavailable to later jobs on the executor.
_CHUNK_BYTES = 1 << 20
_CACHE_BYTES = 16 << 20


def encode_pieces(
    docs: DataFrame, model_path: str, *, decode_again: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, without BOS or EOS tokens.

    If ``decode_again`` is set, the same task also adds ``decoded`` for detecting lossy encoding.

    Null or empty text produces no token IDs. Out-of-vocabulary characters use byte fallback if the
    model supports it, and the unknown token otherwise. Rows are encoded independently, so document
    IDs, duplicates and ties have no effect. Empty input gives empty output. Existing columns with
    the output names are overwritten; all others pass through.
    """
    require_columns(docs.columns, ["text"], "the corpus")
    model_proto = _read_validated_model(docs, model_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in chunk_slices(texts, _CHUNK_BYTES):
                ids = _get_codec(model_proto).encode(texts[chunk_slice])
                decoded = (
                    _get_codec(model_proto).decode(ids)
                    if decode_again
                    else pa.nulls(len(ids), "string")
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
                pa.default_memory_pool().release_unused()

    packed_docs = docs.select(
        *alias_columns(row=F.struct("*"), result=encode_udf(text_or_empty()))
    )
    output_cols = ["ids", "decoded"] if decode_again else ["ids"]
    return unpack_documents(
        packed_docs, **{name: f"result.{name}" for name in output_cols}
    )


def decode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null array is treated as empty. Control tokens decode to an empty string, null or out-of-range
    IDs decode as the unknown token, and invalid UTF-8 is replaced with U+FFFD. An existing
    ``decoded`` column is overwritten.
    """
    require_columns(docs.columns, ["ids"], "the encoded corpus")
    model_proto = _read_validated_model(docs, model_path)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _get_codec(model_proto).decode(ids)

    packed_docs = docs.select(
        *alias_columns(row=F.struct("*"), result=decode_udf("ids"))
    )
    return unpack_documents(packed_docs, decoded="result")


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = PieceModel(content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalize = self._model.library.normalize
        normalized = pa.array(
            [normalize(text) for text in as_list(texts)], pa.large_string()
        )
        content, text_offsets = bytes_and_offsets(normalized)
        # Split at boundaries that no piece can span, so each word can be encoded independently.
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._separates[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(content, boundaries)
        ids, offsets = self._words.encode(
            words, np.searchsorted(boundaries, text_offsets)
        )
        if self._model.byte_pieces is None:
            ids, offsets = self._with_unknowns_joined(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._model.size), ids, self._model.unknown)
        content, offsets = bytes_and_offsets(self._surfaces.take(ids))
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        dummy_prefix = b" " if self._model.adds_space else b""
        raw_texts = as_list(binary_array(content, offsets[row_offsets]))
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(Segmenter(self._model).encode_words, _CACHE_BYTES)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces(), pa.large_binary())

    @cached_property
    def _separates(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split.

        A split is safe if the second byte starts a character and no piece contains the pair.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self._model.pieces)), np.uint8
        )
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split.ravel()

    def _with_unknowns_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into a single token."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._model.unknown) | (
            ids[:-1] != self._model.unknown
        )
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    """Return the codec, cached per Python worker so tasks share its tables and word cache."""
    return PieceCodec(content)


def _read_validated_model(docs: DataFrame, model_path: str) -> bytes:
    """Read and validate the model file, so an invalid model fails before any task starts."""
    content = read_tokenizer(model_path)
    _get_codec(content)
    ship_package(docs.sparkSession)
    return content
