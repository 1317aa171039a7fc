"""Column expressions composed from Spark's built-in functions, for both batch and streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]
