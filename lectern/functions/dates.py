"""Date helpers for days, Monday-based weeks, months and elapsed time."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, trunc

# The serving layer's rolling window covers the current month plus this many preceding months.
WINDOW_MONTHS = 2


def _to_column(value: Column | str | date) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def day_of(timestamp: Column | str | date) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(timestamp), "month")


def days_between(start: Column | str | date, end: Column | str | date) -> Column:
    """Return the number of calendar days from `start` to `end`; negative if `end` is on an earlier date."""
    return datediff(day_of(end), day_of(start))


def weeks_between(start_monday: Column | str, end_monday: Column | str) -> Column:
    """Return the signed number of weeks from one Monday to another."""
    return (days_between(start_monday, end_monday) / 7).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def window_start(as_of: date, months: int = WINDOW_MONTHS) -> date:
    """Return the start of the rolling window: the first day of the month `months` months before `as_of`."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return date(year, month + 1, 1)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
