"""Epoch arithmetic and UTC timestamp parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    make_dt_interval,
    unix_seconds,
    when,
)

from clickloom.functions.columns import (
    ColumnOrName,
    as_column,
    integer_divide,
    floor_to,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch values at or above this are milliseconds; as seconds they would be past the year 5000.
MILLISECONDS_THRESHOLD = 10**11

TIME_UNITS = ("s", "ms", "auto")

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"


def is_milliseconds(epoch: ColumnOrName, unit: str = "auto") -> Column:
    """Check whether ``epoch`` is in milliseconds; ``unit="auto"`` infers this by magnitude."""
    if unit not in TIME_UNITS:
        raise ValueError(f"time unit must be one of {TIME_UNITS}, not {unit!r}")
    return (
        as_column(epoch) >= MILLISECONDS_THRESHOLD
        if unit == "auto"
        else lit(unit == "ms")
    )


def to_seconds(epoch: ColumnOrName, unit: str = "auto") -> Column:
    """Convert an epoch value in seconds or milliseconds to whole seconds."""
    epoch = as_column(epoch)
    return when(is_milliseconds(epoch, unit), integer_divide(epoch, 1000)).otherwise(
        epoch
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, truncating each timestamp to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def period_start(timestamp: ColumnOrName, length_s: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, in epoch seconds."""
    return floor_to(unix_seconds(timestamp), length_s)


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(integer_divide(floor_to(seconds, DAY), DAY).cast("int"))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + make_dt_interval(secs=unix_seconds(timestamp))).cast("string")


def parse_utc(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` as UTC; ``T`` may replace the space.

    Return null for other formats, including the date-only strings and time zone suffixes that a
    cast would accept.
    """
    text = as_column(text)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
