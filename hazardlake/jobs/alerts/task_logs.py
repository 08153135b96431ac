"""Alerts and a daily report built from scheduled task logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.plans import task_logs
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, by_month

OUTBOX = Table("outbox/task_alerts", by_month("ended_at"))


def task_log_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Enqueue one alert per task attempt, including its row counts and errors.

    ``runs`` filters attempts by end time. Returns the outbox.
    """
    attempts = (
        Source(spark, source_dir).table("task_logs").filter(runs.covers("ended_at"))
    )
    alerts = task_logs.build_task_alerts(attempts)
    with Warehouse(spark, warehouse_dir) as warehouse:
        warehouse.append(
            OUTBOX, warehouse.unseen(OUTBOX, alerts, ["log_id", "ended_at"])
        )
    return warehouse.read(OUTBOX)


def task_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows read, saved and loaded, along with failure counts, per job, task and day."""
    return task_logs.build_load_report(Source(spark, source_dir).table("task_logs"))
