"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

from touchline.llm.zip_directory import GZIP_WBITS, CorruptArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:\d*)?/?([^#]*)"
)


class Capture(NamedTuple):
    """An archived page. `content` is the hex-encoded SHA-256 hash of its payload."""

    page_id: int | None
    url: str | None
    content: str

    @property
    def target(self) -> str:
        return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), self.url or NO_URL)

    @property
    def record_id(self) -> str:
        """Deterministic record ID, so a task can reference a record written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.content} {self.target}').urn}>"


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no payload and take their digest from the header."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    captured_at: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    capture: Capture,
    payload: bytes,
    digest: str,
    original: Capture | None,
    captured_at: datetime,
) -> bytes:
    """Serialize a response record as a gzip member, or a revisit record if `original` already stores the payload."""
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Source-Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": warc_date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level=3, wbits=GZIP_WBITS
    )


def parse_record(raw_record: bytes) -> Record:
    """Parse a plain or gzipped record, validating its length and, if declared, its SHA-1 payload digest."""
    content = (
        zlib.decompress(raw_record, GZIP_WBITS)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise CorruptArchiveError("The index points to no whole WARC record.")
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    payload, digest = None, declared_digest
    if fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        digest = payload_digest(payload)
    if declared_digest not in (None, digest):
        raise CorruptArchiveError(
            "The payload does not have the digest that its record states."
        )
    return Record(
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(fields["source-page-id"]) if "source-page-id" in fields else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        digest,
        payload,
    )


def format_index_line(url: str, captured_at: datetime, **fields: object) -> str:
    """Format a CDXJ line: SURT key (host labels reversed), timestamp, and JSON fields locating the record."""
    surt_key = url.lower()
    if parts := _URL_PARTS.match(surt_key):
        surt_key = (
            f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"
        )
    return f"{surt_key} {captured_at.astimezone(UTC):%Y%m%d%H%M%S} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into the record's URL, WARC filename, and byte offset and length in that file."""
    fields = json.loads(line.split(b" ", 2)[2])
    return (
        fields.get("url"),
        fields["filename"],
        int(fields["offset"]),
        int(fields["length"]),
    )
