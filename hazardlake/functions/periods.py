"""Date and time expressions. All timestamps are timezone-naive Korean local time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    expr,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    trunc,
    when,
)

SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
OTHER_SEASON = "Fall"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal without time zone conversion."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Create an interval of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def start_of_day(column: str) -> Column:
    """Truncate a date or timestamp column to a midnight timestamp."""
    return day_of(column).cast("timestamp_ntz")


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def is_on_hour(column: str, *hours_of_day: int) -> Column:
    """Check whether a timestamp falls exactly on one of the given hours."""
    return (col(column) - start_of_day(column)).isin(*map(hours, hours_of_day))


def format_compact_date(column: str) -> Column:
    """Format a date or timestamp column as ``yyyyMMdd``."""
    return date_format(day_of(column), "yyyyMMdd")


def format_timestamp(column: str) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(col(column).cast("string"), ".", 1)


def season(month: Column) -> Column:
    """Map a month number to its season; null or unmapped months default to ``OTHER_SEASON``."""
    season_name = lit(OTHER_SEASON)
    for label, months in SEASON_MONTHS.items():
        season_name = when(month.isin(*months), label).otherwise(season_name)
    return season_name


def in_month_to_date(day: Column, run_day: Column) -> Column:
    """Check whether ``day`` is in the month-to-date range ending on ``run_day``, inclusive."""
    return day.between(trunc(run_day, "month"), run_day)


def in_previous_week(day: Column, run_day: Column) -> Column:
    """Check whether ``day`` is in the last complete Monday-to-Sunday week before ``run_day``."""
    week_start = trunc(run_day, "week")
    return day.between(date_sub(week_start, 7), date_sub(week_start, 1))
