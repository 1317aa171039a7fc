"""Helpers for comparing results."""

import io
import math
import sys
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from citeplate import schemas
from citeplate.sources import filesystem
from citeplate.sources.tables import table_path


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table_name):
    """Return a context manager that makes updates to the table fail after writing data but before committing."""
    original_publish = filesystem.publish_text

    def publish_or_crash(spark, path, text):
        if f"/{table_name}/_versions/" in path:
            raise Stopped(path)
        original_publish(spark, path, text)

    return patch.object(filesystem, "publish_text", publish_or_crash)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def connect(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def get_reference_sql(plan):
    """Return the plan's reference SQL from its module, or None if it is not defined."""
    return getattr(sys.modules[plan.__module__], f"{plan.__name__.upper()}_SQL", None)


def rows(df):
    """Collect a DataFrame's rows as a sorted list of plain tuples."""
    return _sorted_rows(df.toArrow().to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order and allowing a floating-point tolerance."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _is_close(actual_row, expected_row)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's column names, types and rows match the SQL result, and return the row count."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())
    return expected.num_rows


def read_output_lines(folder):
    """Read the lines of all part files in ``folder``, in filename order."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(folder).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def _sorted_rows(records):
    return sorted(map(_plain, records), key=_sort_key)


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (tuple, list)):
        return (tuple if isinstance(value, tuple) else list)(map(_plain, value))
    return value


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (
        (0, 0)
        if value is None
        else (1, value.timestamp() if isinstance(value, datetime) else value)
    )


def _is_close(left, right):
    if left == right:
        return True
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
