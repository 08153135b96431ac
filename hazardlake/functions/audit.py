"""Expressions for the three audit timestamp columns on stored rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from hazardlake.functions.periods import day_of, hours, start_of_day, start_of_hour


def audit_columns(
    data_key: Column | str,
    created_at: Column | str,
    updated_at: Column | str | None = None,
) -> dict[str, Column]:
    """Build audit columns for ``withColumns``; ``updated_at`` defaults to ``created_at``.

    ``data_key`` identifies the load that wrote a row; the other two describe the row's content.
    """
    columns = {
        "data_key": data_key,
        "created_at": created_at,
        "updated_at": created_at if updated_at is None else updated_at,
    }
    return {
        name: F.col(col) if isinstance(col, str) else col
        for name, col in columns.items()
    }


def issue_hour(run_at: str) -> Column:
    """Return the issue time fetched by a short-range run: the start of the previous hour."""
    return start_of_hour(F.col(run_at) - hours(1))


def reading_audit_columns() -> dict[str, Column]:
    """Build audit columns for daily readings; only same-day loads advance ``updated_at``."""
    created_at = start_of_day("obs_date")
    is_same_day = day_of("data_key") == F.col("obs_date")
    updated_at = when(is_same_day, F.col("data_key")).otherwise(created_at)
    return audit_columns("data_key", created_at, updated_at)


def last_seen_time(last_report_at: Column, run_at: Column) -> Column:
    """Return the run time if the last report is less than an hour old, else the report time."""
    is_recent = (last_report_at <= run_at) & (last_report_at > run_at - hours(1))
    return when(is_recent, run_at).otherwise(last_report_at)
