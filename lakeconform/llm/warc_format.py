"""Serialize and parse WARC 1.1 ``response`` and ``revisit`` records (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# WARC profile for a revisit whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps column names to WARC header fields. Page-ID is an extension specific to this library.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "declared_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}


class BrokenArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def serialize_record(record: Mapping[str, Any]) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to it, recomputing its length and block digest."""
    block = record["http_headers"] + (record["payload"] or b"")
    fields = {field: record[column] for column, field in FIELDS.items()} | {
        "WARC-Profile": (
            _REVISIT_PROFILE if record["record_type"] == "revisit" else None
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{field}: {_escape_header_value(str(value))}\r\n"
        for field, value in fields.items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=5,
        mtime=0,
    )


def parse_archive(archive: bytes) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records in a plain or gzipped archive, skipping other record types."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise BrokenArchiveError(
                f"expected the start of a record, found {line[:40]!r}"
            )
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise BrokenArchiveError(
                f"record {fields.get('warc-record-id')} is cut short"
            )
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    record: dict[str, Any] = {
        column: fields.get(field.lower()) for column, field in FIELDS.items()
    }
    blank_line = (
        re.search(rb"\r?\n\r?\n|\Z", block) if block.startswith(b"HTTP/") else None
    )
    payload_start = blank_line.end() if blank_line else 0
    return record | {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_headers": block[:payload_start],
        "payload": (
            block[payload_start:] if record["record_type"] == "response" else None
        ),
    }


def _escape_header_value(value: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)
