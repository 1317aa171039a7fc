"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

from citeplate.functions import ColumnOrName


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of intervals since the Unix epoch, rounded down. Negative before the epoch."""
    epoch_micros = unix_micros(timestamp)
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
