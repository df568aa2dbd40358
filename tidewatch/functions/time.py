"""Helpers for durations and epoch-millisecond timestamps, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    translate,
)

type Duration = int | str
"""A duration in milliseconds, or a string such as ``"5 seconds"``."""

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MIN_TIME_MS = -(2**63)
MAX_TIME_MS = 2**63 - 1

_UNITS = {
    "millisecond": 1,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
}
_DURATION_PATTERN = re.compile(rf"([0-9]+)(?: +({'|'.join(_UNITS)})s?)?")


def millis(duration: Duration) -> int:
    """Convert a duration to milliseconds."""
    match = _DURATION_PATTERN.fullmatch(str(duration))
    if not match:
        raise ValueError(f"{duration!r} is not a duration such as 5000 or '5 seconds'")
    return int(match[1]) * _UNITS[match[2] or "millisecond"]


def floor_to(time_ms: Column, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``, including timestamps before 1970."""
    return time_ms - pmod(time_ms, lit(step_ms))


def utc_day(time_ms: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date((floor_to(time_ms, DAY) / DAY).cast("int"))


def format_utc(time_ms: Column) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MILLISECOND", floor_to(time_ms, SECOND), epoch).cast("string")


def window_label(time_ms: Column) -> Column:
    """Format a timestamp in UTC as ``yyyy/MM/dd-HH:mm:ss``, the window label used by dashboards."""
    return translate(format_utc(time_ms), "- ", "/-")
