"""Encode a corpus into binary shards of token ids, indexed by a minimal perfect hash.

See ``token_files`` for the file format. Shards and index parts are written and read on executors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.llm.arrays import binary_array, lengths_to_offsets
from spokewise.llm.documents import KEY, doc_id, pack_documents, text_or_empty
from spokewise.llm.storage import attempt_file_name, created, read_ranges
from spokewise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    as_rows,
    group_batches,
    in_tasks,
    split_batches,
    chunk_by_size,
)
from spokewise.llm.token_encoder import TokenEncoder, shared_encoder
from spokewise.llm.token_files import (
    ENTRY,
    MANIFEST,
    IndexPart,
    LoadedIndexPart,
    Manifest,
    Shard,
    serialize_index_part,
)
from spokewise.llm.vocabularies import read_tokenizer
from spokewise.scaling.scratch import materialize_and_clean_shuffles, releasing_shuffles
from spokewise.session import get_shuffle_partitions
from spokewise.sources.outputs import Outputs, get_current_outputs, publishing

MAX_KEYS_PER_PART = 1_000_000


class TokenStore:
    """A published token store. Pass ``folder`` to ``TokenReader`` to read it without Spark."""

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self.folder = outputs.folder.address()
        self.manifest = Manifest.from_json(outputs.read_text(MANIFEST))

    def catalog(self) -> DataFrame:
        """Return doc_id, shard, file, offset and n_tokens for every stored document."""
        return self._outputs.read("catalog")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in the index. Unknown and null ids are dropped."""
        distinct_keys = keys.select(doc_id().alias("doc_id")).dropna().distinct()
        schema = "doc_id long, shard int, offset long, n_tokens int"
        by_part = _repartition_by_part(distinct_keys, self.manifest.part_count)
        return in_tasks(
            by_part,
            _lookup_entries,
            schema,
            folder=self.folder,
            parts=self.manifest.parts,
        )

    def read(self, keys: DataFrame, *, packed: bool = False) -> DataFrame:
        """Return doc_id, ``start`` (the global token offset), ``n_tokens`` and ``ids`` by key.

        ``ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is set.
        """
        num_partitions = get_shuffle_partitions(keys.sparkSession)
        locations = materialize_and_clean_shuffles(
            self.locate(keys)
        ).repartitionByRange(num_partitions, "shard", "offset")
        return in_tasks(
            locations.sortWithinPartitions("shard", "offset"),
            _fetch_tokens,
            f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
            folder=self.folder,
            manifest=self.manifest,
            packed=packed,
        )


def open_token_store(spark: SparkSession, output_dir: str) -> TokenStore:
    return TokenStore(get_current_outputs(spark, output_dir))


def write_token_store(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    by_word: bool = False,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and publish the token ids in doc_id order.

    See ``TokenEncoder`` for ``by_word``. Writes at most ``shards`` shards, by default one per
    shuffle partition. Null or empty text is stored as just ``end_id``. Every row is stored and
    listed in the catalog. Rows with a null doc_id sort last and are not indexed. A duplicate doc_id
    resolves to its first row, ordered by text hash. Other columns are ignored, and an empty corpus
    produces a store with no shards.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    shards = get_shuffle_partitions(spark) if shards is None else shards
    if shards < 1 or not 0 <= end_id < 2**31:
        raise InputError("shards must be positive, and end_id a valid id")
    max_token_id = max(TokenEncoder(definition, by_word).largest_id(), end_id)
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    texts = pack_documents(docs, doc_id=doc_id(), text=text_or_empty()).drop("row")

    with publishing(spark, output_dir) as outputs, releasing_shuffles(spark):
        folder = outputs.folder.address()
        catalog = in_tasks(
            texts.repartitionByRange(shards, *KEY)
            .sortWithinPartitions(*KEY)
            .drop(*KEY),
            _write_shard,
            "doc_id long, shard int, file string, offset long, n_tokens long",
            folder=folder,
            definition=definition,
            by_word=by_word,
            end_id=end_id,
            id_type=id_type,
        )
        outputs.write_parquet("catalog", catalog)
        manifest = _write_index(outputs.read("catalog"), folder, id_type)
        outputs.write_text(MANIFEST, manifest.to_json())
    return TokenStore(outputs)


def _write_index(catalog: DataFrame, folder: str, id_type: str) -> Manifest:
    """Write the index and build the manifest, collecting one row per shard and index part."""
    totals = F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("documents")
    shard_stats = sorted(catalog.groupBy("shard", "file").agg(*totals).collect())
    starts = itertools.accumulate((row.n_tokens for row in shard_stats), initial=0)
    shards = {
        row.shard: Shard(row.file, start, row.n_tokens)
        for row, start in zip(shard_stats, starts, strict=False)
    }
    doc_count = sum(row.documents for row in shard_stats)
    part_count = max(math.ceil(doc_count / MAX_KEYS_PER_PART), len(shards), 1)

    first_location = F.min(F.struct("shard", "offset", "n_tokens")).alias("place")
    locations = catalog.dropna(subset="doc_id").groupBy("doc_id").agg(first_location)
    by_part = _repartition_by_part(locations.select("doc_id", "place.*"), part_count)
    part_files = in_tasks(
        by_part, _write_index_parts, "part int, file string, n_keys long", folder=folder
    )
    parts = {
        part: IndexPart(file, n_keys) for part, file, n_keys in part_files.collect()
    }
    return Manifest(id_type, part_count, shards, parts)


def _repartition_by_part(keys: DataFrame, part_count: int) -> DataFrame:
    """Fingerprint the keys and repartition them into one partition per index part."""
    fingerprint = F.xxhash64("doc_id")
    part = F.pmod(fingerprint, F.lit(part_count)).cast("int")
    hashed = keys.withColumns({"fingerprint": fingerprint, "part": part})
    return hashed.repartitionById(part_count, "part").sortWithinPartitions("part")


def _write_shard(
    batches: Batches,
    folder: str,
    definition: bytes,
    by_word: bool,
    end_id: int,
    id_type: str,
) -> Iterator[Columns]:
    encoder = shared_encoder(definition, by_word)
    shard = TaskContext.get().partitionId()
    file_name = f"ids/{attempt_file_name('.ids')}"
    tokens_written = 0
    with created(f"{folder}/{file_name}") as file:
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            file.write(np.insert(ids.astype(id_type), offsets[1:], end_id).tobytes())
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written = offsets[-1]
            yield {
                "doc_id": batch["doc_id"],
                "shard": [shard] * len(batch),
                "file": [file_name] * len(batch),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }


def _write_index_parts(batches: Batches, folder: str) -> Iterator[Columns]:
    for part, part_batches in group_batches(batches, "part"):
        table = pa.Table.from_batches(part_batches)
        entries = np.empty(len(table), ENTRY)
        for field in ENTRY.names:
            entries[field] = table[field].to_numpy()
        file_name = f"index/{attempt_file_name('.mph')}"
        with created(f"{folder}/{file_name}") as file:
            file.write(serialize_index_part(entries))
        yield {"part": [part], "file": [file_name], "n_keys": [len(entries)]}


def _lookup_entries(
    batches: Batches, folder: str, parts: dict[int, IndexPart]
) -> Iterator[Columns]:
    for part, part_batches in group_batches(batches, "part"):
        if part in parts:
            index = LoadedIndexPart(folder, parts[part])
            for batch in part_batches:
                is_stored, entries = index.find(batch["fingerprint"].to_numpy())
                locations = {
                    field: entries[field].copy()
                    for field in ("shard", "offset", "n_tokens")
                }
                yield {"doc_id": batch["doc_id"].to_numpy()[is_stored], **locations}


def _fetch_tokens(
    batches: Batches, folder: str, manifest: Manifest, packed: bool
) -> Iterator[Columns]:
    bytes_per_token = np.dtype(manifest.id_type).itemsize
    ranges = (
        {
            "doc_id": location["doc_id"],
            "start": manifest.shards[location["shard"]].start + location["offset"],
            "file": manifest.shards[location["shard"]].file,
            "offset": location["offset"] * bytes_per_token,
            "length": location["n_tokens"] * bytes_per_token,
        }
        for location in as_rows(batches)
    )
    for chunk in chunk_by_size(
        read_ranges(folder, ranges), lambda result: len(result[1]), CHUNK_BYTES
    ):
        locations, payloads = zip(*chunk, strict=True)
        ids = np.frombuffer(b"".join(payloads), manifest.id_type).astype("<i4")
        lengths = np.fromiter(map(len, payloads), np.int64) // bytes_per_token
        offsets = lengths_to_offsets(lengths)
        yield {
            "doc_id": [location["doc_id"] for location in locations],
            "start": [location["start"] for location in locations],
            "n_tokens": lengths,
            "ids": (
                binary_array(ids, offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            ),
        }
