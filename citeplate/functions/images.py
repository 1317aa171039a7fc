"""Detect image formats from file signatures and extensions."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, md5, startswith, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from citeplate.functions import ColumnOrName, as_column

# File signatures (magic bytes) for each format.
JPEG_SIGNATURE = b"\xff\xd8\xff"
SIGNATURES = {
    JPEG_SIGNATURE: "JPEG",
    b"\x89PNG\r\n\x1a\n": "PNG",
    b"GIF87a": "GIF",
    b"GIF89a": "GIF",
}
# Formats that the upload service rejects, but that a producer may publish directly.
EXTRA_SIGNATURES = {
    b"II*\0": "TIFF",
    b"MM\0*": "TIFF",
    b"BM": "BMP",
    b"\0\0\0\x0cjP  ": "JPEG 2000",
}
# File extension patterns for each format (ASCII case-insensitive).
EXTENSION_PATTERNS = {
    "JPEG": r"(?i)\.jpe?g\z",
    "PNG": r"(?i)\.png\z",
    "GIF": r"(?i)\.gif\z",
}


def content_digest(content: ColumnOrName) -> Column:
    """Return the content hash that identifies a file, as a lower-case hex MD5 digest."""
    return md5(content)


def image_format(content: ColumnOrName, include_extra: bool = False) -> Column:
    """Detect ``JPEG``, ``PNG`` or ``GIF`` from the file signature, or return null if none matches.

    With ``include_extra``, also detect the formats in ``EXTRA_SIGNATURES``.
    """
    signatures = SIGNATURES | EXTRA_SIGNATURES if include_extra else SIGNATURES
    return coalesce(
        *(
            when(startswith(content, lit(magic)), name)
            for magic, name in signatures.items()
        )
    )


def apply_content_udf(
    func: Callable[[bytes], object], result_type: str, condition: Column
) -> Column:
    """Apply ``func`` to the ``content`` column of rows matching ``condition``.

    Other rows return null, and their bytes never leave the JVM.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def read_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(content.as_py()) if content.is_valid else None
                for content in contents
            ],
            arrow_type,
        )

    # Marked non-deterministic so that the optimizer can't duplicate the call and process a file twice.
    return arrow_udf(read_batch, result_type).asNondeterministic()(
        when(condition, col("content"))
    )


def named_format(filename: ColumnOrName) -> Column:
    """Infer the image format from the file extension, or return null if it is unrecognized."""
    filename = as_column(filename)
    return coalesce(
        *(
            when(filename.rlike(pattern), name)
            for name, pattern in EXTENSION_PATTERNS.items()
        )
    )
