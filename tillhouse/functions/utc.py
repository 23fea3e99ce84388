"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without converting to floating point."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), period // MICROSECOND)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, such as its hour."""
    return F.timestamp_micros(period_index(timestamp, period) * (period // MICROSECOND))


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count the whole periods between two timestamps; negative if ``end`` is before ``start``."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), period // MICROSECOND)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration; unlike an interval, this ignores daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def ceil_to_date(timestamp: Column | str) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    return utc_date(shift_timestamp(timestamp, DAY - MICROSECOND))


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def in_year(date_column: str, year: int) -> Column:
    """Return whether a date is in a year, using a range predicate to allow partition pruning."""
    return F.col(date_column).between(date(year, 1, 1), date(year, 12, 31))
