"""Date and time expressions. Timestamps are UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, length, lit, pmod, substring, when

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

_RELEASE_DATE_PATTERN = r"\A(?!0000)\d{4}(-\d{2}){0,2}\z"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def time_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; plain `lit` would interpret the value in the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def release_year(text: Column) -> Column:
    """Parse the first four characters as a year if they are digits. The range is not validated."""
    return when(text.rlike(r"\A\d{4}"), substring(text, 1, 4).try_cast("int"))


def release_date(text: Column) -> Column:
    """Parse YYYY, YYYY-MM or YYYY-MM-DD, defaulting a missing month or day to 1. Other input returns null."""
    return when(text.rlike(_RELEASE_DATE_PATTERN), text.try_cast("date"))


def release_precision(text: Column) -> Column:
    """Return 'year', 'month' or 'day' for strings that `release_date` accepts, otherwise null."""
    precision = (
        when(length(text) == 4, "year")
        .when(length(text) == 7, "month")
        .otherwise("day")
    )
    return when(release_date(text).isNotNull(), precision)


def utc_time(text: Column) -> Column:
    """Parse a valid UTC timestamp of the form 2025-10-12T01:29:06Z. Other input returns null."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return call_function("div", timestamp - time_literal(EPOCH), lit(MICROSECOND))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch."""
    return timestamp - lit(MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(interval // MICROSECOND)
    )
