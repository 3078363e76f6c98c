"""Helpers for reading and writing files on shared storage from Spark tasks."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from operator import itemgetter
from typing import Any
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Reading through a gap of up to this size is cheaper than another object store request.
MAX_GAP_BYTES = 256 << 10
MAX_REQUEST_BYTES = 8 << 20

# A row with the fields ``file``, ``offset`` and ``length``.
ByteRange = Mapping[str, Any]


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Spark-style URI to a PyArrow filesystem and path."""
    if not urlsplit(address).scheme:
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(
        quote(address.replace("s3a://", "s3://", 1), safe="/:@")
    )


def open_input_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(address)
    return filesystem.open_input_file(path)


def open_input_stream(address: str) -> pa.NativeFile:
    """Open a file for sequential reads."""
    filesystem, path = locate(address)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=MAX_REQUEST_BYTES
    )


def attempt_file_name(suffix: str) -> str:
    """Return a file name unique to this task attempt.

    Files are referenced only by rows from the attempt that Spark commits, so a lost executor can
    leave an orphaned file but cannot corrupt the result.
    """
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"


@contextmanager
def created(address: str) -> Iterator[pa.NativeFile]:
    filesystem, path = locate(address)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream


def coalesce_ranges(
    ranges: Iterable[ByteRange],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_REQUEST_BYTES,
) -> Iterator[tuple[int, int, list[ByteRange]]]:
    """Coalesce one file's sorted byte ranges into ``(start, stop, ranges)`` read requests."""
    start, stop, request_ranges = 0, 0, []
    for byte_range in ranges:
        range_start = byte_range["offset"]
        range_stop = byte_range["offset"] + byte_range["length"]
        if request_ranges and (
            range_start - stop > max_gap or range_stop - start > max_bytes
        ):
            yield start, stop, request_ranges
            request_ranges = []
        start, stop = (
            (start, max(stop, range_stop))
            if request_ranges
            else (range_start, range_stop)
        )
        request_ranges.append(byte_range)
    if request_ranges:
        yield start, stop, request_ranges


def read_ranges(
    folder: str, ranges: Iterable[ByteRange]
) -> Iterator[tuple[ByteRange, bytes]]:
    """Yield each byte range with its content. Ranges must be sorted by file and offset."""
    for file_name, file_ranges in itertools.groupby(ranges, itemgetter("file")):
        with open_input_file(f"{folder}/{file_name}") as file:
            for start, stop, request_ranges in coalesce_ranges(file_ranges):
                content = file.read_at(stop - start, start)
                if len(content) < stop - start:
                    raise OSError(f"{folder}/{file_name} ends before byte {stop}")
                for byte_range in request_ranges:
                    offset = byte_range["offset"] - start
                    yield byte_range, content[offset : offset + byte_range["length"]]
