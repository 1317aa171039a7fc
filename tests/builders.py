"""Test data builders. All plates, photos and coordinates built with them are synthetic."""

import json
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeplate import schemas

START_TIME = datetime(2025, 3, 30, tzinfo=UTC)
PNG = b"\x89PNG\r\n\x1a\n" + bytes(8)
BYTE = 1
TEXT = 2
SHORT = 3
LONG = 4
FRACTION = 5
SIGNED_FRACTION = 10


def at(**offset):
    return START_TIME + timedelta(**offset)


def report(*vehicles):
    """Build a recognizer's JSON report. Each vehicle is a list of (plate, confidence); None values are omitted."""

    def make_candidate(plate, confidence):
        return {
            name: value
            for name, value in (("plate", plate), ("confidence", confidence))
            if value is not None
        }

    return json.dumps(
        {
            "results": [
                {"candidates": [make_candidate(*pair) for pair in vehicle]}
                for vehicle in vehicles
            ]
        }
    )


def gps(lat, lon):
    """Build GPS tags for the given coordinates, rounded to 1e-7 degrees."""

    def to_rationals(degrees):
        return [(round(abs(degrees) * 10**7), 10**7), (0, 1), (0, 1)]

    return (
        to_rationals(lat),
        "N" if lat >= 0 else "S",
        to_rationals(lon),
        "E" if lon >= 0 else "W",
    )


def make_scan(
    seq,
    *candidates,
    digest=None,
    filename=None,
    text=None,
    uploaded_at=START_TIME,
    taken_at=START_TIME,
    tags=None,
):
    """Build a scan log row whose first vehicle has the given (plate, confidence) candidates."""
    text = report(candidates) if text is None else text
    return (
        seq,
        uploaded_at,
        filename or f"{seq}.jpg",
        digest or f"d{seq}",
        text,
        taken_at,
        tags,
    )


def make_patent(ipatent, country="US", postate=None, **extra_fields):
    values = {
        "ipatent": ipatent,
        "country": country,
        "postate": postate,
        **extra_fields,
    }
    return tuple(values.get(name) for name in schemas.PATENT_FIELDS)


def make_patent_line(*args, **kwargs):
    return ",".join(
        "" if value is None else str(value) for value in make_patent(*args, **kwargs)
    )


def make_numbered_lines(files):
    """Build line table rows from {file name: lines}, with non-consecutive line numbers."""
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    return [(3 * i + 2, name, line) for i, (name, line) in enumerate(file_lines)]


def make_jpeg_segment(marker, data):
    return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data


def jpeg(*segments, comment=None):
    """Wrap the given segments in a minimal JPEG container with no real pixel data."""
    comments = [] if comment is None else [make_jpeg_segment(0xFE, comment.encode())]
    return b"".join(
        [
            b"\xff\xd8",
            *segments,
            *comments,
            make_jpeg_segment(0xDA, bytes(6)),
            b"\x12\xff\x00\x34\xff\xd9",
        ]
    )


def make_exif_segment(main=(), exif=None, gps_tags=None, order="<"):
    """Build an EXIF segment. Each image file directory (IFD) is a list of (tag, type, value)."""
    body = bytearray({"<": b"II", ">": b"MM"}[order] + struct.pack(order + "HI", 42, 0))

    def append_ifd(tags):
        entries = b""
        for tag, tag_type, value in tags:
            if tag_type == TEXT:
                data = value.encode() + b"\0"
                count = len(data)
            else:
                numbers = (
                    [n for pair in value for n in pair]
                    if tag_type in (FRACTION, SIGNED_FRACTION)
                    else value
                )
                format_char = {BYTE: "B", SHORT: "H", SIGNED_FRACTION: "i"}.get(
                    tag_type, "I"
                )
                data = struct.pack(f"{order}{len(numbers)}{format_char}", *numbers)
                count = len(value)
            if len(data) > 4:
                offset = len(body)
                body.extend(data)
                data = struct.pack(order + "I", offset)
            entries += struct.pack(order + "HHI", tag, tag_type, count) + data.ljust(
                4, b"\0"
            )
        ifd_offset = len(body)
        body.extend(struct.pack(order + "H", len(tags)) + entries + bytes(4))
        return ifd_offset

    sub_ifds = {34665: exif, 34853: gps_tags}
    pointers = [
        (tag, LONG, [append_ifd(tags)])
        for tag, tags in sub_ifds.items()
        if tags is not None
    ]
    main_ifd_offset = append_ifd([*main, *pointers])
    body[4:8] = struct.pack(order + "I", main_ifd_offset)
    return make_jpeg_segment(0xE1, b"Exif\0\0" + bytes(body))


def make_gps_directory(latitude, latitude_ref, longitude, longitude_ref):
    tags = [
        (1, TEXT, latitude_ref),
        (2, FRACTION, latitude),
        (3, TEXT, longitude_ref),
        (4, FRACTION, longitude),
    ]
    return [tag for tag in tags if tag[2] is not None]


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    """Write rows to a single Parquet file and return its path as a string."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_text_files(folder, files):
    """Write {file name: lines} to a directory and return its path as a string."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (Path(folder) / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)
