"""UTC date and time helpers that use epoch seconds to be independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Microseconds in a second.
MICROS_PER_SECOND = 1_000_000


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. Rejects naive datetimes, which would imply local time."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return lit(moment.isoformat()).cast("timestamp")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC year."""
    return year(utc_day(timestamp))


def month_number(date: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(date) * 12 + month(date)


def looks_like_epoch_seconds(timestamp: Column | str) -> Column:
    """Check for a January 1970 timestamp, a sign of epoch seconds parsed as milliseconds."""
    return unix_seconds(timestamp).between(0, 31 * SECONDS_PER_DAY - 1)
