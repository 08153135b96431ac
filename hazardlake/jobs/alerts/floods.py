"""Jobs that archive flood notices, generate alerts and validate notices against gauge readings."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazardlake.functions.periods import day_of
from hazardlake.jobs.gauges.readings import freshest_readings
from hazardlake.jobs.raw_layer import BY_RUN_DATE, WATER_LEVEL, RawLayer
from hazardlake.operators.keyed import null_safe_anti_join, null_safe_semi_join
from hazardlake.plans import floods
from hazardlake.plans.floods import ALERT_KEY, NOTICE_KEY, OUTPUT_KEY
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import cached, checkpoint, run_in_parallel
from hazardlake.sources import json_feeds
from hazardlake.sources.tables import Source
from hazardlake.storage import (
    Export,
    Table,
    Warehouse,
    by_bucket,
    by_day,
    by_digits,
    by_text,
)

FEED = "flood_notices"
# These three tables are partitioned on notice key columns, so a poll reads only its partitions.
FIRST_ISSUES = Table("state/flood_first_issues", by_bucket("sttnm"))
ARCHIVE = Table("raw/flood_notices", by_digits("day", "ancdt", 8))
LEDGER = Table("state/flood_alert_ledger", by_digits("day", "ancdt", 8))
ARCHIVE_FILES = Export(
    "flood_notices", (*by_text("day", "issue_day"), *by_text("issuer", "issuer_file"))
)
OUTBOX = Table("outbox/flood_alerts", by_day("run_date", "sent_at"))
POLL_REPORT = Table("mart/flood_polls", BY_RUN_DATE)
# Number of polls processed per day, tracked separately for the archive and collection jobs.
ARCHIVED_DAYS = Table("state/flood_archived_days")
COLLECTED_DAYS = Table("state/flood_collected_days")


def _pending_runs(
    warehouse: Warehouse, state_table: Table, source: Source, until: datetime | None
) -> RunRange:
    """Save the daily poll counts and return the range of runs to process.

    Resumes from the last processed day, or from an earlier day if it has new polls.
    """
    polls = source.responses(RunRange(until=until)).rows.filter(col("feed") == FEED)
    poll_counts = polls.groupBy(day_of("run_at").alias("day")).count()
    start_day = None
    if warehouse.exists(state_table):
        last_processed_day = warehouse.read(state_table).select(
            F.max("day").alias("day")
        )
        changed_days = warehouse.unseen(
            state_table, poll_counts, poll_counts.columns
        ).select("day")
        start_day = (
            last_processed_day.union(changed_days).select(F.min("day")).first()[0]
        )
    warehouse.replace(state_table, poll_counts)
    return replace(RunRange.from_day(start_day) if start_day else ALL_RUNS, until=until)


def _apply_diff(
    warehouse: Warehouse, table: Table, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Apply the diff from ``before`` to ``after`` to a table; return inserted and deleted rows."""
    deleted = null_safe_anti_join(before, after, after.columns)
    inserted = warehouse.replace_keys(
        table, null_safe_anti_join(after, before, after.columns), deleted
    )
    return inserted.read().unionByName(deleted)


def _archive_notices(
    warehouse: Warehouse, source: Source, runs: RunRange, notices: DataFrame
) -> DataFrame:
    """Archive the ``notices`` from the given runs and return all first issues of those notices.

    A retry may omit a notice from the response it supersedes, so notices in superseded responses
    also count as affected. Only outputs with inserted or deleted notices are rewritten.
    """
    existing = notices.limit(0)
    if warehouse.exists(FIRST_ISSUES):
        received = json_feeds.flood_notices(source.responses(runs).usable(FEED))
        affected_keys = checkpoint(received.select(*NOTICE_KEY).distinct())
        existing = null_safe_semi_join(
            warehouse.read(FIRST_ISSUES, near=affected_keys), affected_keys, NOTICE_KEY
        )
    other_run_issues = existing.filter(~runs.covers("run_at"))
    merged = checkpoint(
        floods.deduplicate_issues(notices.unionByName(other_run_issues))
    )

    def write_archive() -> None:
        changed = _apply_diff(
            warehouse, ARCHIVE, *map(floods.archive_rows, (existing, merged))
        )
        outputs = null_safe_semi_join(
            warehouse.read(ARCHIVE, near=changed), changed, OUTPUT_KEY
        )
        ARCHIVE_FILES.replace(warehouse, outputs, near=changed)

    run_in_parallel(
        warehouse.spark,
        write_archive,
        lambda: _apply_diff(warehouse, FIRST_ISSUES, existing, merged),
    )
    return merged


def flood_notice_archive(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_at: datetime | None = None,
) -> DataFrame:
    """Archive each flood notice's first occurrence as CSV, partitioned by issue day and issuer.

    Runs incrementally, parsing only polls from the last processed day up to ``run_at`` and
    rewriting only the files whose notices changed. Returns the full archive.
    """
    source = Source(spark, source_dir)
    with Warehouse(spark, warehouse_dir) as warehouse:
        runs = _pending_runs(warehouse, ARCHIVED_DAYS, source, run_at)
        notices = json_feeds.flood_notices(source.responses(runs).accepted(FEED))
        _archive_notices(warehouse, source, runs, notices)
    return warehouse.read(ARCHIVE)


def enqueue_alerts(warehouse: Warehouse, alerts: DataFrame) -> None:
    """Deduplicate alerts against the ledger, append new ones to the outbox and record their keys.

    The batch and streaming jobs share both tables, so each notice alerts once across all of them.
    """
    enqueued = warehouse.append(OUTBOX, warehouse.unseen(LEDGER, alerts, ALERT_KEY))
    warehouse.append(LEDGER, enqueued.read().select(*ALERT_KEY))


def flood_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Enqueue exactly one alert per flood notice and return the outbox.

    Notices archived by an earlier run are treated as historical and skipped. To archive and alert
    on the same polls, use ``flood_collection_run``.
    """
    polls = Source(spark, source_dir).responses(runs).accepted(FEED)
    alerts = floods.build_flood_alerts(json_feeds.flood_notices(polls))
    with Warehouse(spark, warehouse_dir) as warehouse:
        enqueue_alerts(warehouse, warehouse.unseen(ARCHIVE, alerts, ALERT_KEY))
    return warehouse.read(OUTBOX).drop("response_id")


def flood_collection_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run the full flood pipeline: archive polls up to ``run_at`` and alert on their new notices.

    Runs incrementally and picks up late-arriving polls. The archive, outbox and ledger are
    committed together, and alerts are deduplicated against the ledger only. Returns per-poll
    counts of notices, alerts, archived notices and archive outputs.
    """
    source = Source(spark, source_dir)
    with Warehouse(spark, warehouse_dir) as warehouse:
        runs = _pending_runs(warehouse, COLLECTED_DAYS, source, run_at)
        polls = source.responses(runs).accepted(FEED)
        in_run_range = runs.covers("run_at")
        with cached(json_feeds.flood_notices(polls)) as notices:
            issues = _archive_notices(warehouse, source, runs, notices)
            report = checkpoint(floods.build_poll_report(polls, notices, issues))
        existing_report = warehouse.read_or(POLL_REPORT, report.limit(0)).filter(
            in_run_range
        )
        run_in_parallel(
            spark,
            lambda: enqueue_alerts(
                warehouse, floods.build_flood_alerts(issues.filter(in_run_range))
            ),
            lambda: _apply_diff(warehouse, POLL_REPORT, existing_report, report),
        )
    return warehouse.serve(POLL_REPORT)


def flood_notice_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile flood notices with stored or landed gauge levels to find gaps in either source."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    notices = json_feeds.flood_notices(raw.source.responses().accepted(FEED))
    levels = freshest_readings(raw, WATER_LEVEL)
    return floods.verify_notices(notices, levels, raw.gauges(WATER_LEVEL))
