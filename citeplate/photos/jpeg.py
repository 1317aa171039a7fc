"""Parse JPEG header metadata. This code runs on executors and never decodes pixel data."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# JPEG segment markers. Standalone markers have no length field or payload.
APPLICATION_1, COMMENT = 0xE1, 0xFE
END_OF_METADATA = {0xD9, 0xDA}
STANDALONE_MARKERS = {0x01, *range(0xD0, 0xD9)}

EXIF_HEADER = b"Exif\0\0"
BYTE_ORDERS = {b"II": "<", b"MM": ">"}
EXIF_POINTER, GPS_POINTER = 34665, 34853
# TIFF field types, mapped to the struct format of a single value.
ASCII_TYPE = 2
VALUE_FORMATS = {
    1: "B",  # byte
    2: "B",  # ASCII
    3: "H",  # short
    4: "I",  # long
    5: "II",  # rational
    6: "b",  # signed byte
    7: "B",  # undefined
    8: "h",  # signed short
    9: "i",  # signed long
    10: "ii",  # signed rational
    11: "f",  # float
    12: "d",  # double
    13: "I",  # image file directory (IFD) offset
}


class DamagedFile(ValueError):
    """Raised when the requested segment exists but can't be parsed."""


class Tag(NamedTuple):
    """A raw tag value, decoded only on demand."""

    kind: int
    layout: str
    data: memoryview

    def text(self) -> str:
        """Return text up to the first NUL, or space-separated decimal numbers or ``num/den`` fractions."""
        if self.kind == ASCII_TYPE:
            return bytes(self.data).partition(b"\0")[0].decode(errors="replace")
        if len(self.layout) == 2:
            return " ".join(
                str(number) for (number,) in struct.iter_unpack(self.layout, self.data)
            )
        return " ".join(f"{num}/{den}" for num, den in self.fractions())

    def fractions(self) -> list[tuple[int | None, int | None]]:
        """Return the values as ``(num, den)`` pairs. Both elements are None for non-rational types."""
        return [
            value if len(value) == 2 else (None, None)
            for value in struct.iter_unpack(self.layout, self.data)
        ]


class Tags(NamedTuple):
    """A file's tags, keyed by tag ID. Tags from the Exif IFD are included in ``main``."""

    main: dict[int, Tag]
    gps: dict[int, Tag]
    skipped: list[int]
    """IDs of tags whose values can't be located because their type is unknown."""


def find_first_segment(
    content: bytes, marker: int, prefix: bytes = b""
) -> bytes | None:
    """Return the payload after ``prefix`` in the first segment matching ``marker`` and ``prefix``, or None.

    The scan advances by segment length, so marker-like bytes in a payload are never mistaken for a new segment.
    """
    offset = 2
    while (
        offset + 1 < len(content)
        and content[offset] == 0xFF
        and content[offset + 1] not in END_OF_METADATA
    ):
        current_marker = content[offset + 1]
        if current_marker == 0xFF or current_marker in STANDALONE_MARKERS:
            offset += 1 if current_marker == 0xFF else 2
            continue
        end = (
            offset + 2 + max(2, int.from_bytes(content[offset + 2 : offset + 4], "big"))
        )
        if current_marker == marker and content[offset + 4 : end].startswith(prefix):
            if end > len(content):
                raise DamagedFile("the segment is cut short")
            return content[offset + 4 + len(prefix) : end]
        offset = end
    return None


def parse_exif_tags(content: bytes) -> Tags:
    """Parse the tags in the first EXIF segment, checking that each lies within the segment's bounds."""
    segment = find_first_segment(content, APPLICATION_1, EXIF_HEADER)
    if segment is None:
        return Tags({}, {}, [])
    byte_order = BYTE_ORDERS.get(segment[:2])
    skipped_ids = []
    if byte_order is None:
        raise DamagedFile("the segment has no byte order")

    def read_tags(offset: int) -> dict[int, Tag]:
        entries = list(_read_ifd(memoryview(segment), byte_order, offset))
        skipped_ids.extend(tag_id for tag_id, tag in entries if tag is None)
        return {tag_id: tag for tag_id, tag in entries if tag is not None}

    def read_sub_ifd(tags: dict[int, Tag], pointer_id: int) -> dict[int, Tag]:
        return read_tags(int(tags[pointer_id].text())) if pointer_id in tags else {}

    try:
        main = read_tags(*struct.unpack_from(byte_order + "I", segment, 4))
        groups = main | read_sub_ifd(main, EXIF_POINTER), read_sub_ifd(
            main, GPS_POINTER
        )
    except (struct.error, ValueError, OverflowError) as error:
        raise DamagedFile("the segment points outside itself") from error
    return Tags(
        *(
            {tag: tags[tag] for tag in tags.keys() - {EXIF_POINTER, GPS_POINTER}}
            for tags in groups
        ),
        skipped_ids,
    )


def _read_ifd(
    segment: memoryview, byte_order: str, ifd_offset: int
) -> Iterator[tuple[int, Tag | None]]:
    (n_entries,) = struct.unpack_from(byte_order + "H", segment, ifd_offset)
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_entries, 12):
        tag_id, field_type, n_values, value_offset = struct.unpack_from(
            byte_order + "HHII", segment, entry_offset
        )
        if field_type not in VALUE_FORMATS:
            yield tag_id, None
            continue
        value_format = byte_order + VALUE_FORMATS[field_type]
        size = n_values * struct.calcsize(value_format)
        data = segment[entry_offset + 8 if size <= 4 else value_offset :][:size]
        if len(data) < size:
            raise ValueError(f"tag {tag_id} ends after the segment")
        yield tag_id, Tag(field_type, value_format, data)
