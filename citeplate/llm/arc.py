"""Reader for the legacy ARC web crawl format, versions 1 and 2 (Burner and Kahle, "Arc file format", 1996).

A file starts with a ``filedesc://`` record that declares the version. Each record has one header line of
space-separated fields, the last of which is the length in bytes of the payload that follows.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

_HEADER_PREFIX = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<content_type>.*?)"
_VERSION_2_FIELDS = rb" (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+)"
_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
# Old crawlers wrote spaces in URLs and content types, so headers can't simply be split on spaces.
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _VERSION_2_FIELDS + _HEADER_SUFFIX),
}

FILEDESC_PREFIX = b"filedesc:"
MAX_LINE_BYTES = 1024 * 1024
READ_CHUNK_BYTES = 16 * 1024 * 1024


class Record(NamedTuple):
    number: int
    """Zero-based position in the file, counting both records and corrupt sections."""
    url: str
    ip: str
    date: datetime
    content_type: str
    block: bytes


class CorruptRecord(NamedTuple):
    number: int
    reason: str


class _PushbackStream:
    """Wraps a non-seekable stream so that bytes can be pushed back and read again."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()

    def put_back(self, data: bytes) -> None:
        self._returned = io.BytesIO(data + self._returned.read())

    def read(self, size: int) -> bytes:
        return self._returned.read(size) or self._stream.read(size)

    def readline(self, size: int) -> bytes:
        line = self._returned.readline(size)
        return (
            line
            if line.endswith(b"\n")
            else line + self._stream.readline(size - len(line))
        )


def read(file: BinaryIO) -> Iterator[Record | CorruptRecord]:
    """Yield the records of a decompressed ARC file in order.

    Consecutive invalid header lines yield one ``CorruptRecord`` and are skipped. A record whose declared length
    runs past EOF or doesn't end at a record boundary also yields a ``CorruptRecord``. Parsing then resumes right
    after its header, so an overstated length doesn't skip later records. The stream may contain several
    concatenated files, each with its own format version.
    """
    stream = _PushbackStream(file)
    version = None
    record_number = 0
    is_resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        is_filedesc = line.startswith(FILEDESC_PREFIX)
        pattern = HEADER_PATTERNS.get(1 if is_filedesc else version)
        header = pattern and pattern.fullmatch(line)
        date = header and _parse_date(header["date"])
        if not date:
            if not is_resyncing:
                yield CorruptRecord(
                    record_number,
                    (
                        "no header line"
                        if pattern
                        else "no description of a known version"
                    ),
                )
                record_number = record_number + 1
                is_resyncing = True
            continue
        block = read_up_to(stream, int(header["length"]))
        if is_filedesc:
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            is_resyncing = False
            continue
        terminator = stream.read(1)
        is_resyncing = len(block) < int(header["length"]) or terminator not in b"\r\n"
        if is_resyncing:
            stream.put_back(block + terminator)
            yield CorruptRecord(record_number, "wrong declared length")
        else:
            url, ip, content_type = (
                _decode_field(header[name]) for name in ("url", "ip", "content_type")
            )
            yield Record(record_number, url, ip, date, content_type, block)
        record_number += 1


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt header can't trigger a huge upfront allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_date(digits: bytes) -> datetime | None:
    """Parse a YYYYMMDDhhmmss GMT timestamp, or return None if invalid. Some files omit the time or the seconds."""
    padded = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:]}").replace(tzinfo=UTC)
    except ValueError:
        return None


def _decode_field(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")
