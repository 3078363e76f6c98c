"""Read and write indexed web archives (WARC).

A Parquet index lists the file, offset, length, URL and digest of every record. Readers filter the
index, and tasks fetch the selected byte ranges in sorted order, coalescing nearby ranges into one
request. This avoids full scans for a few pages and lets many tasks read one large archive.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import alias_columns
from spokewise.llm import warc_records
from spokewise.llm.documents import nulls_last
from spokewise.llm.storage import (
    attempt_file_name,
    created,
    read_ranges,
    open_input_stream,
)
from spokewise.llm.tasks import Batches, Columns, as_columns, as_rows, in_tasks
from spokewise.llm.warc_records import Record
from spokewise.scaling.joins import join_salted
from spokewise.scaling.scratch import (
    ScratchDirectory,
    materialize_and_clean_shuffles,
    releasing_shuffles,
)
from spokewise.scaling.small import create_local_df
from spokewise.session import get_shuffle_partitions
from spokewise.sources.files import Folder
from spokewise.sources.outputs import Outputs, get_current_outputs, publishing
from spokewise.sources.tables import require_columns

# Archive size recommended by the WARC standard.
MAX_ARCHIVE_BYTES = 10**9
_METADATA_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, original_id string, "
    "payload_digest string"
)
_INDEX_SCHEMA = f"file string, offset long, length long, {_METADATA_SCHEMA}"


@dataclass(frozen=True)
class Archives:
    """A folder of WARC files and their index. ``selected`` can be any subset of the index rows."""

    folder: str
    index: DataFrame

    def records(self, selected: DataFrame) -> DataFrame:
        """Read the selected records as stored. Revisit records have an empty ``payload``.

        A corrupt record or a response with a digest mismatch fails the job.
        """
        num_partitions = get_shuffle_partitions(selected.sparkSession)
        ranges = selected.select("file", "offset", "length")
        ranges = ranges.repartitionByRange(num_partitions, "file", "offset")
        ranges = ranges.sortWithinPartitions("file", "offset")
        return in_tasks(
            ranges, _read, f"{_METADATA_SCHEMA}, payload binary", folder=self.folder
        )

    def pages(self, selected: DataFrame) -> DataFrame:
        """Read the selected responses and revisits with their full payloads.

        A revisit takes its payload from the response it ``refers_to``, even if that response is
        not selected. ``payload`` and ``refers_to`` are null if the response is not in the index.
        """

        def read_by_type(index_rows: DataFrame, record_type: str) -> DataFrame:
            records = self.records(
                index_rows.filter(F.col("record_type") == record_type)
            )
            return records.withColumn(
                "payload_bytes", F.octet_length("payload").cast("long")
            )

        ref_counts = materialize_and_clean_shuffles(
            selected.groupBy(F.col("original_id").alias("record_id")).count().dropna()
        )
        originals = read_by_type(
            self.index.join(ref_counts, "record_id", "left_semi"), "response"
        )
        aliased_cols = alias_columns(
            original_id="record_id", refers_to="page_id", count="count"
        )
        originals = originals.join(ref_counts, "record_id").select(
            *aliased_cols, "payload", "payload_bytes"
        )
        revisits = read_by_type(selected, "revisit").drop("payload", "payload_bytes")
        key_counts = ref_counts.withColumnRenamed("record_id", "original_id")
        resolved = join_salted(
            revisits, originals, ["original_id"], ["record_id"], "left", key_counts
        )
        all_pages = read_by_type(selected, "response").unionByName(
            resolved, allowMissingColumns=True
        )
        return all_pages.drop("record_id", "original_id", "count")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> Archives:
    """Publish one WARC record per page (page_id, url, html), along with the record index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits of it. Only written payloads are shuffled.

    Null html becomes an empty payload. Null or empty URLs are read back as null, and spaces and
    control characters in URLs are percent-encoded. Null ids sort last, and ties are broken by URL.
    Rows identical in all three columns count as one capture and produce one record. Other columns
    are ignored. Empty input produces no archives and an empty index.
    """
    spark = pages.sparkSession
    require_columns(pages.columns, ["page_id", "url", "html"], "the pages")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchDirectory(spark) as scratch, publishing(spark, output_dir) as outputs:
        captures = _prepare_captures(pages, min_revisit_bytes, scratch)
        write_options = {
            "folder": _archive_folder(outputs),
            "date": date,
            "level": compression_level,
        }
        with releasing_shuffles(spark):
            outputs.write_parquet(
                "index", in_tasks(captures, _written, _INDEX_SCHEMA, **write_options)
            )
    return Archives(_archive_folder(outputs), outputs.read("index"))


def open_archives(spark: SparkSession, output_dir: str) -> Archives:
    outputs = get_current_outputs(spark, output_dir)
    return Archives(_archive_folder(outputs), outputs.read("index"))


def index_archives(spark: SparkSession, folder: str) -> Archives:
    """Index a folder of externally written ``*.warc.gz`` files, scanning each file once."""
    archive_dir = Folder(spark, folder)
    files = create_local_df(
        spark, ([name] for name in archive_dir.names("*.warc.gz")), "file string"
    )
    files = files.repartition(get_shuffle_partitions(spark))
    index = materialize_and_clean_shuffles(
        in_tasks(files, _scan_archives, _INDEX_SCHEMA, folder=archive_dir.address())
    )
    return Archives(archive_dir.address(), index)


def _archive_folder(outputs: Outputs) -> str:
    return f"{outputs.folder.address()}/archives"


def _prepare_captures(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Deduplicate payloads, pairing each ``page`` with its ``payload`` or its ``original`` page."""
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(*alias_columns(order=nulls_last(page_id), url="url", id=page_id))
    size = F.octet_length(payload)
    # Payloads below the revisit threshold also group by page, so each page keeps its own copy.
    # Group by SHA-256 because SHA-1 is vulnerable to collision attacks.
    sha256 = F.unhex(F.sha2(payload, 256))
    small_page_key = F.when(size < min_revisit_bytes, page)
    hashed_pages = pages.select(
        *alias_columns(
            sha256=sha256, alone=small_page_key, page=page, payload=payload, size=size
        )
    )

    first_capture = F.min(F.struct("page", "payload")).alias("first")
    responses = (
        hashed_pages.groupBy("sha256", "alone")
        .agg(first_capture)
        .select("sha256", "first.*")
    )
    large_pages = hashed_pages.filter(F.col("size") >= min_revisit_bytes)
    page_digests = large_pages.select(
        "sha256", "page", "size", F.unhex(F.sha1("payload")).alias("sha1")
    )
    page_digests = scratch.table(page_digests.distinct())
    originals = page_digests.groupBy("sha256").agg(
        *alias_columns(original=F.min("page"), count=F.count("*"))
    )
    originals = scratch.table(originals.filter("count > 1"))
    revisits = join_salted(page_digests, originals, ["sha256"], ["page"]).filter(
        "page != original"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_record(capture: Mapping[str, Any], date: str) -> Record:
    def make_record_id(page: Mapping[str, Any]) -> str:
        name = repr((date, page["id"], page["url"], capture["sha256"].hex()))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page = capture["page"]
    original = capture["original"]
    payload = capture["payload"]
    if original:
        digest = warc_records.base32(capture["sha1"])
        block = warc_records.http_header(capture["size"])
    else:
        digest = warc_records.digest(payload)
        block = warc_records.http_header(len(payload)) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = str(page["id"])
    if original:
        fields["WARC-Profile"] = warc_records.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = warc_records.target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return Record(fields, block)


def _extract_metadata(record: Record) -> dict[str, Any]:
    page_id = record.get("Page-ID")
    digest = record.get("WARC-Payload-Digest")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": record.url,
        "record_type": record.get("WARC-Type"),
        "record_id": record.get("WARC-Record-ID"),
        "original_id": record.get("WARC-Refers-To"),
        "payload_digest": digest and digest.removeprefix("sha1:"),
    }


def _written(batches: Batches, folder: str, date: str, level: int) -> Iterator[Columns]:
    def write_records() -> Iterator[dict[str, Any]]:
        records = (_build_record(capture, date) for capture in as_rows(batches))
        record = next(records, None)
        while record:
            file_name = attempt_file_name(".warc.gz")
            offset = 0
            with created(f"{folder}/{file_name}") as file:
                while record and offset < MAX_ARCHIVE_BYTES:
                    length = file.write(record.compress(level))
                    yield {
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                        **_extract_metadata(record),
                    }
                    record, offset = next(records, None), offset + length

    return as_columns(write_records())


def _scan_archives(batches: Batches, folder: str) -> Iterator[Columns]:
    def iter_index_entries() -> Iterator[dict[str, Any]]:
        for row in as_rows(batches):
            with open_input_stream(f"{folder}/{row['file']}") as file:
                for offset, length, record in warc_records.scan_records(file):
                    yield {
                        **row,
                        "offset": offset,
                        "length": length,
                        **_extract_metadata(record),
                    }

    return as_columns(iter_index_entries())


def _read(batches: Batches, folder: str) -> Iterator[Columns]:
    def parse_and_validate(
        location: Mapping[str, Any], gzip_member: bytes
    ) -> dict[str, Any]:
        try:
            record = Record.decompress(gzip_member)
            record.check_digest()
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{location['file']} at byte {location['offset']}: {error}"
            ) from error
        return {**_extract_metadata(record), "payload": record.payload}

    rows = (
        parse_and_validate(*result) for result in read_ranges(folder, as_rows(batches))
    )
    return as_columns(rows, large="payload")
