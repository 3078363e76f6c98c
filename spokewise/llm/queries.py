"""Queries that run each operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import alias_columns
from spokewise.llm import exact_dedup, quality
from spokewise.llm.documents import text_or_empty
from spokewise.llm.line_dedup import remove_repeated_lines
from spokewise.llm.mixing import mix_sources
from spokewise.llm.passage_dedup import remove_repeated_passages
from spokewise.llm.sentence_pieces import encode_pieces
from spokewise.llm.sharding import shard_by_bytes
from spokewise.llm.simhash import find_near_duplicates
from spokewise.llm.token_store import write_token_store
from spokewise.llm.vocabularies import resolve_tokenizer_path
from spokewise.llm.warc import write_archives
from spokewise.sources.outputs import resolve_output_dir
from spokewise.sources.tables import locate_table

SHARDS = 16
SIMHASH = {"shingle_words": 4, "max_distance": 4}
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
LINE_EDITS = 1
PIECE_MODEL = "piece_bpe_32k.model"
PASSAGE_BYTES = 400
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}

# Equivalent DuckDB queries, for the operators that can be expressed in SQL.
SQL_FOLDER = Path(__file__).with_name("sql")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(locate_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of roughly equal byte size.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard would move every
    shard boundary.
    """
    sharded = shard_by_bytes(
        read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    )
    metadata_cols = alias_columns(
        text_crc32=F.crc32(text_or_empty().cast("binary")), law=F.lit("bytes")
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", *metadata_cols, "shard", "slot", grown_shard
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts, rule votes, quality probability and filter decision."""
    scores = quality.assess_quality(read_documents(spark, data_dir)).scores()
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return scores.select(*leading_cols, *scores.drop(*leading_cols).columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and group (Hamming distance <= 4)."""
    return find_near_duplicates(read_documents(spark, data_dir), **SIMHASH).groups()


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token store, then read each document by key and return its offset and checksum."""
    store = write_token_store(
        read_documents(spark, data_dir),
        resolve_output_dir(spark, output_dir, "token-store"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=END_ID,
        by_word=True,
    )
    records = store.read(store.catalog(), packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the corpus snapshots in order and return each document's exact-duplicate group."""
    snapshot_dir = resolve_output_dir(spark, output_dir, "snapshots")
    snapshots = exact_dedup.deduplicate_corpus(
        read_documents(spark, data_dir), snapshot_dir
    )
    return exact_dedup.duplicate_groups(snapshots)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(docs, LINE_EDITS)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read every record back through the index."""
    pages = spark.read.parquet(locate_table(spark, data_dir, "pages"))
    archives = write_archives(pages, resolve_output_dir(spark, output_dir, "archives"))
    return archives.pages(archives.index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to the original text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), decode_again=True
    )
    check_cols = alias_columns(
        n_tokens=F.size("ids").cast("long"),
        round_trip=F.col("decoded") == text_or_empty(),
    )
    return encoded.select("doc_id", "ids", *check_cols)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and report the removals per document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, PASSAGE_BYTES)
    summary_cols = alias_columns(
        n_spans=F.size("spans").cast("long"), kept_sha256=F.sha2("kept", 256)
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols, "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a data mixture 1.5 times the size of the corpus."""
    return mix_sources(read_documents(spark, data_dir), **MIX).usage()
