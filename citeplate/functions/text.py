"""Split, clean, parse and join the fields of comma-separated lines."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat_ws,
    get,
    ifnull,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    split,
    when,
)

from citeplate.functions import ColumnOrName, as_column

# Spark's casts also accept padding, type suffixes and literals such as NaN; the file formats don't.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
}

# ASCII control characters and space (U+0000 to U+0020). A no-break space is not padding.
PADDING_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on commas, keeping empty fields."""
    return split(line, ",")


def split_fields_drop_trailing_empty(line: ColumnOrName) -> Column:
    """Split a line on commas, dropping trailing empty fields.

    A line of only commas yields no fields. An empty line has no separator, so it yields one empty field.
    """
    trimmed = rtrim(line, lit(","))
    return when(
        (trimmed != "") | (as_column(line) == ""), split_fields(trimmed)
    ).otherwise(array())


def split_key_value(line: ColumnOrName) -> tuple[Column, Column]:
    """Split a line into key and value at the first comma. With no comma, the line is the key and the value is null."""
    parts = split(line, ",", 2)
    return get(parts, 0), get(parts, 1)


def strip(text: ColumnOrName) -> Column:
    return btrim(text, lit(PADDING_CHARS))


def unquote_fields(line: ColumnOrName) -> Column:
    """Remove the enclosing pair of double quotes from each quoted field in a line."""
    return regexp_replace(line, '(?<![^,])"([^,]*)"(?![^,])', "$1")


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regular expression matches the entire string; ``rlike`` alone matches substrings."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return null_if_empty(text)
    text = as_column(text)
    number = text.try_cast(data_type)
    is_wellformed = text.rlike(NUMBER_PATTERNS[data_type])
    # Integer overflow fails the cast, but float overflow produces infinity.
    return when(
        (
            is_wellformed & (F.abs(number) < math.inf)
            if data_type == "float"
            else is_wellformed
        ),
        number,
    )


def join_fields(fields: Sequence[ColumnOrName], separator: str = ",") -> Column:
    """Join fields into a delimited line. Nulls become empty fields; ``concat_ws`` alone would skip them."""
    empty = lit("")
    return concat_ws(
        separator, *(ifnull(as_column(field).cast("string"), empty) for field in fields)
    )
