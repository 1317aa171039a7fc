"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files as a DataFrame.

A conversion streams every file twice. The first pass lists the captures and their digests to identify
revisits. The second writes one WARC file per ARC file. Payloads are never shuffled, and a task holds one
record at a time. Record IDs and file names are deterministic, and each file is renamed to its final path
only once it is complete, so task retries are idempotent.
"""

import io
import itertools
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from citeplate.llm import arc, warc
from citeplate.llm.corpus import store, materialize_and_count
from citeplate.operators.joins import lookup_join
from citeplate.sources import filesystem
from citeplate.sources.folders import list_files, resolve_executor_filesystem

CAPTURES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "number": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
CONVERSIONS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "n_revisits": pa.int64(),
        "n_damaged": pa.int64(),
        "first_damage": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
BUFFER_BYTES = 1024 * 1024
BYTES_PER_BATCH = 8 * 1024 * 1024
ROWS_PER_BATCH = 2_000
# Archives are large and not splittable, so use one task per archive, up to this many tasks per core.
TASKS_PER_CORE = 16


def convert_arc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file in a folder to ``.warc.gz``, returning a ``CONVERSIONS_SCHEMA`` report.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the first keeps the payload
    and the others become revisit records. Captures are ordered by ascending ``precedence``, an expression
    over ``CAPTURES_SCHEMA`` that defaults to the date. Nulls sort last, and ties are broken by file name
    and position in the file.

    Empty and very long payloads get no special handling, and a duplicate capture becomes a revisit. Corrupt
    sections are skipped and counted, and an empty folder produces no files. ``warc_folder`` must not exist.
    """
    filesystem.fail_if_exists(spark, warc_folder)
    filesystem.make_folder(spark, warc_folder)
    files, n_tasks = _list_archives(spark, arc_folder, "arc")
    captures = store(_read_archives(files, n_tasks, _read_captures, CAPTURES_SCHEMA))

    rank = col("date") if precedence is None else precedence
    dedup_key = ["payload_digest", "payload_bytes"]
    eligible = captures.where(col("payload_bytes") >= min_revisit_bytes)
    first_capture = min_by(
        struct("record_id", "url", "date"),
        struct(rank.isNull(), rank, "path", "number"),
    )
    grouped = eligible.groupBy(*dedup_key).agg(
        first_capture.alias("original"), count("*").alias("n_captures")
    )
    originals = store(grouped.where("n_captures > 1"))
    duplicates = lookup_join(
        eligible.select(*dedup_key, "path", "number", "record_id"), originals, dedup_key
    )
    revisits = duplicates.where("record_id != original.record_id").select(
        "path", "number", "original"
    )

    # Each file has one marker row, which sorts before its revisit rows.
    work_items = files.unionByName(revisits, allowMissingColumns=True).repartition(
        n_tasks, "path"
    )
    convert = partial(
        _convert_files,
        folder=filesystem.qualify_path(spark, warc_folder),
        level=compression_level,
    )
    return store(
        work_items.sortWithinPartitions("path", "number").mapInArrow(
            convert, from_arrow_schema(CONVERSIONS_SCHEMA)
        )
    )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as ``RECORDS_SCHEMA`` rows. A corrupt file fails the job.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored content, so for a revisit they
    describe an empty payload. The declared values are in ``headers``, keyed by lowercase header name.
    """
    return _read_archives(
        *_list_archives(spark, folder, "warc"),
        partial(_read_warc_records, with_payloads=with_payloads),
        RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the referenced record's ``columns``, or null. Materialize ``records`` first."""
    originals = records.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    resolved = lookup_join(
        records.where("refers_to IS NOT NULL"), originals, "refers_to", "left"
    )
    return records.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_headers`` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("http_headers", rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1),
        lit(""),
    )


def _list_archives(
    spark: SparkSession, folder: str, extension: str
) -> tuple[DataFrame, int]:
    """Return the ``path`` of each archive and the number of tasks to read them with."""
    files = (
        list_files(spark, folder)
        .where(col("path").rlike(rf"\.{extension}(\.gz)?$"))
        .select("path")
    )
    paths, n_files = materialize_and_count(files)
    return paths, max(
        1, min(n_files, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )


def _read_archives(
    files: DataFrame,
    n_tasks: int,
    read_file: Callable[[str], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_file(path)
        ):
            rows.append(row)
            n_bytes += len(row[-1] or b"")
            if len(rows) == ROWS_PER_BATCH or n_bytes > BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return files.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members, skipping any zero padding between them.

    An archive has one member per record. ``gzip.GzipFile`` parses each member header in Python; this
    reader delegates that to zlib.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._unread or self._file.read(io.DEFAULT_BUFFER_SIZE)
            if self._member is None:
                if not compressed:
                    return 0
                self._unread = compressed.lstrip(b"\0")
                self._member = (
                    zlib.decompressobj(GZIP_WINDOW_BITS) if self._unread else None
                )
                continue
            decompressed = self._member.decompress(compressed, len(buffer))
            if self._member.eof:
                self._member, self._unread = None, self._member.unused_data
            elif compressed or decompressed:
                self._unread = self._member.unconsumed_tail
            else:
                raise EOFError("the file ends inside a gzip member")
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


@contextmanager
def _open_decompressed(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = resolve_executor_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None) as file:
        stream = io.BufferedReader(file, BUFFER_BYTES)
        if stream.peek(2).startswith(GZIP_MAGIC):
            stream = io.BufferedReader(_MultiMemberGzipReader(stream), BUFFER_BYTES)
        yield stream


def _read_arc_entries(path: str) -> Iterator[arc.Record | arc.CorruptRecord]:
    """Yield a file's entries, ending with a ``CorruptRecord`` if decompression fails. File access errors propagate."""
    last_number = -1
    with _open_decompressed(path) as stream:
        try:
            for entry in arc.read(stream):
                last_number = entry.number
                yield entry
        except (EOFError, zlib.error):
            yield arc.CorruptRecord(last_number + 1, "broken compression")


def _read_captures(path: str) -> Iterator[tuple]:
    for entry in _read_arc_entries(path):
        if isinstance(entry, arc.Record):
            http_headers, payload = warc.split_http(entry.block)
            metadata = (
                warc.capture_id(_basename(path), entry),
                entry.url,
                entry.date,
                http_headers.decode("latin-1"),
            )
            yield path, entry.number, *metadata, len(payload), warc.digest(payload)


def _read_warc_records(path: str, with_payloads: bool) -> Iterator[tuple]:
    with _open_decompressed(path) as stream:
        for headers, block in warc.read(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_headers, payload = warc.split_http(block) if is_http else (b"", block)
            header_fields = map(
                headers.get,
                ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"),
            )
            payload_fields = (
                len(payload),
                warc.digest(payload),
                payload if with_payloads else None,
            )
            yield path, *header_fields, list(headers.items()), http_headers.decode(
                "latin-1"
            ), *payload_fields


def _convert_files(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for source_path, file_rows in itertools.groupby(rows, lambda row: row["path"]):
        revisits = (
            (row["number"], warc.OriginalResponse(**row["original"]))
            for row in file_rows
            if row["original"]
        )
        yield pa.RecordBatch.from_pylist(
            [_convert_file(source_path, revisits, folder, level)], CONVERSIONS_SCHEMA
        )


def _convert_file(
    source_path: str,
    revisits: Iterator[tuple[int, warc.OriginalResponse]],
    folder: str,
    level: int,
) -> dict:
    """Convert one ARC file, writing each record as a separate gzip member so that readers can seek to it."""
    source_name = _basename(source_path)
    path = f"{folder}/{source_name}.warc.gz"
    report = {
        "source": source_path,
        "path": path,
        "n_records": 0,
        "n_revisits": 0,
        "n_damaged": 0,
    }
    fs, fs_path = resolve_executor_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:

        def write_record(record: bytes) -> None:
            file.write(zlib.compress(record, level, GZIP_WINDOW_BITS))

        revisit_number, original = next(revisits, (None, None))
        for entry in _read_arc_entries(source_path):
            if isinstance(entry, arc.CorruptRecord):
                report["n_damaged"] += 1
                report.setdefault(
                    "first_damage", f"entry {entry.number}: {entry.reason}"
                )
                continue
            if not report["n_records"]:
                write_record(
                    warc.build_warcinfo_record(source_name, _basename(path), entry.date)
                )
            write_record(
                warc.build_capture_record(
                    source_name,
                    entry,
                    original if entry.number == revisit_number else None,
                )
            )
            report["n_records"] += 1
            if entry.number == revisit_number:
                report["n_revisits"] += 1
                revisit_number, original = next(revisits, (None, None))
        if not report["n_records"]:
            write_record(
                warc.build_warcinfo_record(
                    source_name, _basename(path), datetime.fromtimestamp(0, UTC)
                )
            )
    fs.move(temp_path, fs_path)
    return report


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
