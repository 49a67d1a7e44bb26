"""Serialization and parsing of individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Unpadded base32 digest length for each hash algorithm.
_BASE32_LENGTHS = {"md5": 26, "sha1": 32, "sha256": 52, "sha512": 103}


class WarcRecord(NamedTuple):
    """A response or revisit record. A revisit has no payload and references the response that stores it."""

    record_type: str
    record_id: str
    page_id: int | None
    url: str | None
    date: str
    payload_digest: (
        str | None
    )  # lowercase hex; algorithms other than SHA-1 keep their prefix
    original_id: str | None
    original_url: str | None
    original_date: str | None
    http_headers: bytes  # includes the terminating blank line
    payload: bytes | None


RECORD_SCHEMA = (
    "record_type string, record_id string, page_id long, url string, date string, payload_digest string, "
    "original_id string, original_url string, original_date string, http_headers binary, payload binary"
)


def serialize_record(record: WarcRecord) -> bytes:
    """Serialize a record. The page id is stored in an extension field, and a missing URL becomes ``about:blank``."""
    fields = {
        "WARC-Target-URI": _escape_target_uri(record.url),
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "WARC-Page-Number": record.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if record.record_type == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record.original_id,
            "WARC-Refers-To-Target-URI": _escape_target_uri(record.original_url),
            "WARC-Refers-To-Date": record.original_date,
            "WARC-Truncated": "length",
        }
    block = record.http_headers + (record.payload or b"")
    return _serialize_warc_record(
        record.record_type, record.record_id, record.date, fields, block
    )


def serialize_warcinfo(record_id: str, date: str, file_name: str) -> bytes:
    """Serialize the ``warcinfo`` record written at the start of an archive."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _serialize_warc_record(
        "warcinfo",
        record_id,
        date,
        fields,
        b"software: paxlake\r\nformat: WARC File Format 1.1\r\n",
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the response and revisit records of an archive. Raises ``ValueError`` if the archive is corrupt."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        fields = _read_header_fields(stream)
        content_length = fields.get("content-length", "")
        if not content_length.isdigit() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        if fields.get("warc-type") not in ("response", "revisit"):
            continue

        payload_start = 0
        if fields.get("content-type", "").startswith("application/http"):
            payload_start = (
                match.end() if (match := _END_OF_HEADERS.search(block)) else len(block)
            )
        yield WarcRecord(
            fields["warc-type"],
            fields.get("warc-record-id"),
            int(fields["warc-page-number"]) if "warc-page-number" in fields else None,
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            _digest_to_hex(fields.get("warc-payload-digest", "")),
            fields.get("warc-refers-to"),
            fields.get("warc-refers-to-target-uri"),
            fields.get("warc-refers-to-date"),
            block[:payload_start],
            block[payload_start:] if fields["warc-type"] == "response" else None,
        )


def _serialize_warc_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _escape_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    lines: list[bytes] = []
    while line := stream.readline().rstrip(b"\r\n"):
        if lines and line.startswith((b" ", b"\t")):
            lines[-1] += b" " + line.strip()
        else:
            lines.append(line)
    pairs = (line.partition(b":") for line in lines)
    return {
        name.lower().decode(errors="replace"): value.strip().decode(errors="replace")
        for name, _, value in pairs
    }


def _digest_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, digest = labelled_digest.lower().rstrip("=").partition(":")
    algorithm = algorithm.replace("-", "")
    if not digest:
        return None
    if len(digest) == _BASE32_LENGTHS.get(algorithm):
        digest = b32decode(digest + "=" * (-len(digest) % 8), casefold=True).hex()
    return digest if algorithm == "sha1" else f"{algorithm}:{digest}"
