"""Date arithmetic that is independent of the session time zone and the current date."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    lit,
    month,
    sequence,
    to_date,
    trunc,
    when,
    year,
)


def as_date(col_name: str) -> Column:
    """Cast the staging timestamp column ``col_name`` to a date, keeping its name."""
    return to_date(col_name).alias(col_name)


def calendar_day(value: date) -> Column:
    """Return ``value`` as a date literal. Unlike ``lit``, this also works for years before 1000."""
    return lit(value.isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal. ``lit`` would interpret it in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def explode_range(end: Column) -> Column:
    """Generate one row per integer from 0 to ``end`` inclusive, or no rows if ``end`` is negative or null."""
    return explode(when(end >= 0, sequence(lit(0), end)))


def last_month_end(as_of: date) -> date:
    """Return the latest month end on or before ``as_of``."""
    return (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)
