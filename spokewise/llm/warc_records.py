"""Parse and serialize WARC 1.1 (ISO 28500) records, each compressed as a gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for a missing URL, since WARC requires a target URI.
UNKNOWN_URL = "about:unknown"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 16 << 10


@dataclass(frozen=True)
class Record:
    """A WARC record: named header fields followed by a content block."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> Record:
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        pairs = (line.partition(":") for line in lines)
        record = cls({name: value.strip(" \t") for name, _, value in pairs}, body[:-4])
        length_matches = record.get("Content-Length") == str(len(record.block))
        if not (
            version.startswith("WARC/")
            and length_matches
            and body.endswith(_BLANK_LINE)
        ):
            raise ValueError("not exactly one WARC record")
        return record

    @classmethod
    def decompress(cls, gzip_member: bytes) -> Record:
        return cls.parse(zlib.decompress(gzip_member, _GZIP_WBITS))

    def compress(self, level: int) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            header.encode() + _BLANK_LINE + self.block + _BLANK_LINE, level, _GZIP_WBITS
        )

    def get(self, name: str) -> str | None:
        """Return the value of a header field, matching its name case-insensitively."""
        matches = (
            value for key, value in self.fields.items() if key.lower() == name.lower()
        )
        return self.fields.get(name) or next(matches, None)

    def check_digest(self) -> None:
        """Validate a response's payload against its digest. Only base32 SHA-1 is checked."""
        declared = re.fullmatch(
            r"sha1:([A-Z2-7]{32})", self.get("WARC-Payload-Digest") or ""
        )
        if (
            declared
            and self.get("WARC-Type") == "response"
            and declared[1] != digest(self.payload)
        ):
            raise ValueError("the payload does not match its digest")

    @property
    def url(self) -> str | None:
        url = self.get("WARC-Target-URI")
        return None if url == UNKNOWN_URL else url

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = (self.get("Content-Type") or "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def http_header(content_length: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _BLANK_LINE
    )


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_URL
    )


def base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def digest(content: bytes) -> str:
    return base32(hashlib.sha1(content).digest())


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each gzip member in an archive."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length
