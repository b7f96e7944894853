"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    timestamp_micros,
    unix_date,
    unix_micros,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return timestamp.astimezone(UTC).date()


def start_of_day(day: date) -> datetime:
    """Return 00:00 UTC on the given date."""
    return datetime.combine(day, time.min, UTC)


def period_index(timestamp_col: str, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    micros_sql = f"unix_micros({timestamp_col})"
    period_micros = to_micros(period)
    return expr(
        f"({micros_sql} - pmod({micros_sql}, {period_micros})) div {period_micros}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(period_index(timestamp_col, DAY).cast("int"))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    return timestamp_micros(period_index(timestamp_col, HOUR) * to_micros(HOUR))


def after_midnight(date_col: str, offset: timedelta) -> Column:
    """Return the timestamp at 00:00 UTC of a date column plus ``offset``."""
    return timestamp_micros(
        unix_date(date_col).cast("bigint") * to_micros(DAY) + to_micros(offset)
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed microseconds from ``start_col`` to ``end_col``."""
    return unix_micros(end_col) - unix_micros(start_col)
