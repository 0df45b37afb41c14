"""Time arithmetic with microsecond precision, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_datetime(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    days = truncating_divide(micros - pmod(micros, lit(MICROS_PER_DAY)), MICROS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return timestamp_micros(unix_date(date).cast("bigint") * MICROS_PER_DAY)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in whole milliseconds, truncated toward zero."""
    return truncating_divide(unix_micros(end) - unix_micros(start), 1000)


def format_duration(seconds: Column) -> Column:
    """Format a duration as ``H:MM:SS``. Hours can exceed 23."""
    whole_seconds = floor(seconds)
    formatted = format_string(
        "%d:%02d:%02d",
        truncating_divide(whole_seconds, 3600),
        truncating_divide(whole_seconds, 60) % 60,
        whole_seconds % 60,
    )
    return when(seconds.isNotNull(), formatted)
