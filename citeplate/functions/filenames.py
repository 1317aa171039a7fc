"""Validate and sanitize client-supplied file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    ifnull,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from citeplate.functions import ColumnOrName, as_column

# File extensions accepted by the upload service (case-sensitive).
ALLOWED_EXTENSIONS = ("txt", "pdf", "png", "jpg", "jpeg", "gif")


def file_extension(filename: ColumnOrName) -> Column:
    """Return the text after the last dot, or null if the file name has no dot."""
    return when(as_column(filename).contains("."), substring_index(filename, ".", -1))


def has_allowed_extension(
    filename: ColumnOrName, extensions: Sequence[str] = ALLOWED_EXTENSIONS
) -> Column:
    """Check whether the file extension is in ``extensions``. Returns false, not null, for a null file name."""
    return ifnull(file_extension(filename).isin(*extensions), lit(False))


def clean_filename(filename: ColumnOrName) -> Column:
    """Sanitize a name for use as a file name and index key: ``../lot 7 (2).jpg`` becomes ``lot_7_2.jpg``."""
    underscored = regexp_replace(filename, r"[/\s]+", "_")
    return btrim(regexp_replace(underscored, r"[^A-Za-z0-9_.-]", ""), lit("._"))


def filename_from_uri(uri: ColumnOrName) -> Column:
    """Return the decoded base name of a percent-encoded file URI. A ``+`` is kept, not decoded to a space."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))
