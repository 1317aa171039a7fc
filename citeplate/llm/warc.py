"""Read and write WARC 1.1 records (ISO 28500), and convert ARC captures to WARC."""

import functools
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from citeplate.llm import arc

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

# Placeholder values that ARC files use for an unknown IP address or content type.
UNKNOWN_ADDRESSES = ("0.0.0.0", "0", "-")
UNKNOWN_TYPES = ("no-type", "unknown", "-", "")

# Lookup table mapping each 10-bit value to two Base32 characters (RFC 4648).
_BASE_32_PAIRS = list(
    map("".join, itertools.product("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", repeat=2))
)
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHARS = re.compile(r'[\x00-\x20\x7f"<>]')


class Record(NamedTuple):
    headers: dict[str, str]
    """Header values keyed by lowercase name."""
    block: bytes


class OriginalResponse(NamedTuple):
    """The response that a revisit record refers to."""

    record_id: str
    url: str
    date: datetime


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, without the ``sha1:`` prefix used in headers."""
    # Use a lookup table because ``base64.b32encode`` takes longer than hashing a typical page.
    bits = int.from_bytes(hashlib.sha1(data).digest())
    return "".join(
        [_BASE_32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


@functools.lru_cache(maxsize=16)
def record_id(*name: object) -> str:
    """Derive a deterministic record ID from ``name``, so rerunning a conversion produces the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, name)))}>"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (including the trailing blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _END_OF_HEADERS.search(block)
    payload_offset = blank_line.end() if blank_line else len(block)
    return block[:payload_offset], block[payload_offset:]


def capture_id(archive_name: str, capture: arc.Record) -> str:
    return record_id(
        archive_name, capture.number, _format_timestamp(capture.date), capture.url
    )


def build_warcinfo_record(archive_name: str, filename: str, date: datetime) -> bytes:
    """Build the ``warcinfo`` record written at the start of a converted ARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(archive_name),
        "WARC-Date": _format_timestamp(date),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fields = {
        "format": "WARC File Format 1.1",
        "description": f"converted from {archive_name}",
    }
    return serialize(headers, _serialize_fields(fields))


def build_capture_record(
    archive_name: str, capture: arc.Record, original: OriginalResponse | None = None
) -> bytes:
    """Convert an ARC capture to a response (HTTP) or resource record, or to a revisit record if ``original`` is given."""
    http_headers, payload = split_http(capture.block)
    declared_type = (
        "application/octet-stream"
        if capture.content_type in UNKNOWN_TYPES
        else capture.content_type
    )
    headers = {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Record-ID": capture_id(archive_name, capture),
        "WARC-Date": _format_timestamp(capture.date),
        "WARC-Target-URI": _escape_uri(capture.url),
        "WARC-IP-Address": None if capture.ip in UNKNOWN_ADDRESSES else capture.ip,
        "WARC-Warcinfo-ID": record_id(archive_name),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE if http_headers else declared_type,
    }
    if original is None:
        return serialize(headers, capture.block)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": _escape_uri(original.url),
        "WARC-Refers-To-Date": _format_timestamp(original.date),
    }
    return serialize(headers | revisit_headers, http_headers)


def serialize(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length and omitting headers set to ``None``."""
    computed_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    return b"".join(
        [
            f"{VERSION}\r\n".encode(),
            _serialize_fields({**headers, **computed_headers}),
            b"\r\n",
            block,
            b"\r\n\r\n",
        ]
    )


def read(stream: BinaryIO) -> Iterator[Record]:
    """Yield records in order from a decompressed WARC stream. Raises ``ValueError`` on a malformed record."""
    while line := stream.readline(arc.MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers, name = {}, ""
        while (field := stream.readline().decode(errors="replace")).strip():
            if field[0] in " \t" and name:
                headers[name] += f" {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", "-1"))
        block = arc.read_up_to(stream, length)
        if len(block) != length:
            raise ValueError(
                f"record {headers.get('warc-record-id')} doesn't have its declared length"
            )
        yield Record(headers, block)


def _serialize_fields(fields: Mapping[str, str | None]) -> bytes:
    non_null_fields = (
        (name, value) for name, value in fields.items() if value is not None
    )
    return "".join(
        f"{name}: {value.replace('\r', ' ').replace('\n', ' ')}\r\n"
        for name, value in non_null_fields
    ).encode()


@functools.lru_cache(maxsize=16)
def _format_timestamp(date: datetime) -> str:
    return "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}Z".format(*date.utctimetuple())


def _escape_uri(url: str) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
