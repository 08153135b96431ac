"""Date-dependent jobs with their dates pinned to the August 2024 sample data.

The SQL definitions of these jobs use the same dates. Schedulers should call the jobs directly.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazardlake import jobs
from hazardlake.runs import inclusive_date_range

# Latest response date in the sample data, and the last load date of its stored tables.
COLLECTION_DAY = date(2024, 8, 14)
STORED_DAY = date(2024, 8, 11)
STORED_WEEK = inclusive_date_range(STORED_DAY - timedelta(days=6), STORED_DAY)

__all__ = [
    "dashboard_publish",
    "emergency_type_classifier",
    "forecast_bias_correction",
    "next_day_level_model",
    "province_hazard_board",
    "rainfall_collection_run",
    "readings_year_backfill",
    "same_day_history_mart",
    "warnings_in_force_daily",
]


def dashboard_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all dashboards, with same-day history for 5 to 11 August."""
    return jobs.dashboard_publish(spark, source_dir, run_days=STORED_WEEK)


def emergency_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify unlabeled messages and those from 14 August, training on earlier days."""
    return jobs.emergency_type_classifier(spark, source_dir, first_day=COLLECTION_DAY)


def forecast_bias_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bias-correct the forecast maximum temperatures from 8 August onward."""
    return jobs.forecast_bias_correction(spark, source_dir, first_day=date(2024, 8, 8))


def next_day_level_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict 2024 river levels with a model trained on earlier years."""
    return jobs.next_day_level_model(spark, source_dir, first_day=date(2024, 1, 1))


def province_hazard_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the hazard board for 14 August."""
    return jobs.province_hazard_board(spark, source_dir, run_day=COLLECTION_DAY)


def rainfall_collection_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full rainfall pipeline on all responses and report on 14 August."""
    return jobs.rainfall_collection_run(spark, source_dir, run_day=COLLECTION_DAY)


def readings_year_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill readings from January 2023 through July 2024."""
    return jobs.readings_year_backfill(spark, source_dir, run_day=COLLECTION_DAY)


def same_day_history_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the same-day history mart from the daily runs of 5 to 11 August."""
    return jobs.same_day_history_mart(spark, source_dir, run_days=STORED_WEEK)


def warnings_in_force_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the regions with an active warning for each day through 11 August."""
    return jobs.warnings_in_force_daily(spark, source_dir, run_day=STORED_DAY)
