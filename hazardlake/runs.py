"""Run and date ranges for jobs. Jobs never read the system clock, so every run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazardlake.functions.periods import timestamp_ntz_literal


@dataclass(frozen=True)
class RunRange:
    """Inclusive range of run times from ``since`` to ``until``; either end may be unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    @classmethod
    def from_day(cls, day: date) -> RunRange:
        """Create a range covering all runs from the start of ``day`` onward."""
        return cls(since=datetime.combine(day, time.min))

    def covers(self, column: str) -> Column:
        """Build a range predicate on a timestamp column that Spark pushes down to the scan."""
        predicate = lit(True)
        if self.since is not None:
            predicate &= col(column) >= timestamp_ntz_literal(self.since)
        if self.until is not None:
            predicate &= col(column) <= timestamp_ntz_literal(self.until)
        return predicate

    def from_midnight(self) -> RunRange:
        """Return this range extended to the start of its first day."""
        if self.since is None:
            return self
        return replace(self, since=datetime.combine(self.since.date(), time.min))

    def to_midnight(self) -> RunRange:
        """Return this range extended to the end of its last day."""
        if self.until is None:
            return self
        return replace(self, until=datetime.combine(self.until.date(), time.max))


ALL_RUNS = RunRange()


def get_latest_date(df: DataFrame, column: str) -> date:
    """Return the date of the latest timestamp in ``column``, or 1970-01-01 if there is none."""
    return df.select(F.max(column).cast("date")).first()[0] or date(1970, 1, 1)


def get_backfill_range(
    first_year: int, last_year: int, run_day: date
) -> tuple[date, date]:
    """Return the first and last day of the year range, capped at the month before ``run_day``."""
    if first_year > last_year:
        raise ValueError(f"first year {first_year} lies after last year {last_year}")
    end_of_last_month = run_day.replace(day=1) - timedelta(days=1)
    return date(first_year, 1, 1), min(date(last_year, 12, 31), end_of_last_month)


def inclusive_date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
