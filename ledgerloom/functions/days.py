"""Calendar date helpers and date filters that support Parquet predicate pushdown."""

import calendar
import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit, sequence

ONE_DAY = timedelta(days=1)
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(text: str) -> date:
    """Parse ``text`` as a YYYY-MM-DD date, raising ``ValueError`` for anything else."""
    if not re.fullmatch(f" *{DATE_PATTERN} *", text):
        raise ValueError(f"{text!r} is not a date written as YYYY-MM-DD")
    return date.fromisoformat(text.strip())


def week_start(day: date) -> date:
    """Return the Monday of ``day``'s week."""
    return day - timedelta(days=day.weekday())


def month_start(day: date) -> date:
    """Return the first day of ``day``'s month."""
    return day.replace(day=1)


def month_end(day: date) -> date:
    """Return the last day of ``day``'s month."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before its start on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def days_of_month(day: date) -> list[date]:
    """Return all dates in ``day``'s month."""
    return days_between(month_start(day), month_end(day))


def _format_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in days)


def to_calendar_date(column: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return expr(f"CAST({column} AS DATE)")


def in_date_range(column: str, start: date, end: date) -> Column:
    """Return a predicate matching ``start`` to ``end`` inclusive, ignoring the time of day."""
    return expr(
        f"CAST({column} AS DATE) BETWEEN {_format_date_literals([start])} AND {_format_date_literals([end])}"
    )


def in_dates(column: str, days: Iterable[date]) -> Column:
    """Return a predicate matching any of ``days``, ignoring the time of day."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return lit(False)
    in_range = in_date_range(column, sorted_days[0], sorted_days[-1])
    if len(sorted_days) == (sorted_days[-1] - sorted_days[0]).days + 1:
        return in_range
    return in_range & expr(
        f"CAST({column} AS DATE) IN ({_format_date_literals(sorted_days)})"
    )


def explode_dates(days: Iterable[date]) -> Column:
    """Explode each row into one row per date in ``days``."""
    return expr(f"explode(CAST(array({_format_date_literals(days)}) AS array<date>))")


def each_day(start: Column | str, end: Column | str) -> Column:
    """Explode each row into one row per date from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end))


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds between two TIMESTAMP_NTZ values, regardless of session time zone."""
    return expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def time_bucket(column: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    seconds = int(width.total_seconds())
    return expr(
        f"({column} - TIMESTAMP_NTZ'0001-01-01') DIV INTERVAL '{seconds}' SECOND"
    )
