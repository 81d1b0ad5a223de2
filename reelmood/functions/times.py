"""UTC date helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, trunc, unix_seconds

SECONDS_PER_DAY = 24 * 60 * 60


def to_utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the first day of the UTC week containing the timestamp."""
    return trunc(to_utc_date(timestamp), "week")


def utc_day_start(day: date) -> Column:
    """Return midnight UTC on the given day as a literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, UTC))
