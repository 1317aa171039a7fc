"""Ratios and percentages. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from citeplate.functions import ColumnOrName


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(numerator, denominator)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return share(numerator, denominator) * 100
