"""Archiving, alerting and classification jobs for emergency text messages."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazardlake.functions.periods import day_of
from hazardlake.jobs.loading import upsert_new_entries
from hazardlake.jobs.raw_layer import BY_RUN_DATE
from hazardlake.models.message_types import predict_message_types
from hazardlake.operators.keyed import (
    null_safe_anti_join,
    null_safe_semi_join,
    filter_unsent_alerts,
)
from hazardlake.operators.snapshots import replace_snapshots
from hazardlake.plans import emergencies
from hazardlake.plans.emergencies import OFFICE_DAY_KEY
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import cached, run_in_parallel
from hazardlake.sources.responses import REQUEST_COLUMNS, RESPONSE_ORDER
from hazardlake.sources.tables import Source
from hazardlake.storage import Export, Table, Warehouse, by_time

FEED = "emergency_messages"
DAILY_EXPORT = Export(
    "emergency_messages", by_time("day", yyyy="yyyy", mm="MM", dd="dd"), ";"
)
LATEST_EXPORT = Export("latest_emergency_messages", separator=";")
POLL_SIZES = Table("state/emergency_poll_sizes", BY_RUN_DATE)
ALERTS = Table("mart/emergency_alerts", BY_RUN_DATE)
OUTBOX = Table("outbox/emergency_alerts", BY_RUN_DATE)


def emergency_message_archive(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Export each office's messages as daily CSV snapshots, plus the latest for the dashboard.

    A daily snapshot is refreshed only when a poll changes the message count, so an edited message
    updates only the latest snapshot. Returns both exports as read back from the files.
    """
    runs = runs.from_midnight()
    polls = emergencies.get_non_empty_polls(
        Source(spark, source_dir).responses(runs).accepted(FEED)
    )
    in_run_range = runs.covers("run_at")

    def refresh_export(
        copy_kind: str, export: Export, snapshots: DataFrame, *keys: str
    ) -> DataFrame:
        table = Table(f"raw/{export.name}", export.folders)
        merge_fn = partial(
            replace_snapshots, keys=keys, order=RESPONSE_ORDER, redone=in_run_range
        )
        merged = warehouse.merge(table, snapshots, merge_fn)
        df = (merged.read() if export.folders else warehouse.read(table)).drop(
            *RESPONSE_ORDER
        )
        export.replace(warehouse, df, near=df if export.folders else None)
        exported = export.read(warehouse, df.schema)
        return exported.select(lit(copy_kind).alias("copy_kind"), *df.columns)

    with Warehouse(spark, warehouse_dir) as warehouse, cached(polls):
        daily, latest = run_in_parallel(
            spark,
            lambda: refresh_export(
                "dated",
                DAILY_EXPORT,
                emergencies.get_daily_message_snapshots(polls),
                *OFFICE_DAY_KEY,
            ),
            lambda: refresh_export(
                "latest",
                LATEST_EXPORT,
                emergencies.get_latest_messages(polls),
                "office_id",
            ),
        )
    return daily.unionByName(latest)


def generate_alerts(warehouse: Warehouse, source: Source, runs: RunRange) -> None:
    """Upsert the message count of each new poll and generate the resulting alerts.

    A late-arriving poll or a retry changes the next poll's previous count, so that poll's alerts
    are recomputed. Only alerts that are not already in the outbox are appended to it.
    """
    responses = source.responses(runs.to_midnight()).accepted(FEED)
    with cached(emergencies.parse_message_responses(responses)) as polls:
        poll_sizes = polls.filter(runs.covers("run_at")).drop("messages")
        existing = warehouse.read_or(POLL_SIZES, poll_sizes.limit(0), near=poll_sizes)
        upserted = upsert_new_entries(
            warehouse, POLL_SIZES, poll_sizes, REQUEST_COLUMNS
        )
        existing = null_safe_semi_join(existing, upserted, OFFICE_DAY_KEY)
        old_counts = emergencies.get_previous_counts(existing)
        new_counts = emergencies.get_previous_counts(
            null_safe_anti_join(existing, upserted, REQUEST_COLUMNS).unionByName(
                upserted
            )
        )
        alerts = emergencies.build_alerts_by_position(
            polls, null_safe_anti_join(new_counts, old_counts, new_counts.columns)
        )
        stale_keys = null_safe_anti_join(
            old_counts, new_counts, new_counts.columns
        ).select(*RESPONSE_ORDER)
        warehouse.replace_keys(ALERTS, alerts, stale_keys)
    candidates = warehouse.read(ALERTS, near=upserted)
    enqueued = warehouse.read_or(OUTBOX, candidates.limit(0), near=upserted)
    candidates, enqueued = (
        df.withColumn("day", day_of("run_at")) for df in (candidates, enqueued)
    )
    unsent = filter_unsent_alerts(
        candidates,
        enqueued,
        [*OFFICE_DAY_KEY, "sn", "message"],
        [*RESPONSE_ORDER, "seq"],
    )
    warehouse.append(OUTBOX, unsent.drop("day"))


def emergency_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Enqueue alerts for messages whose position in a poll exceeds that day's previous count.

    Detection is positional, so a late-arriving message with a low serial number triggers a
    duplicate alert for another message. ``stream_emergency_alerts`` uses serial numbers instead.
    Returns the current alerts for all polls. An alert reassigned to another poll by a late arrival
    or a retry is not resent.
    """
    with Warehouse(spark, warehouse_dir) as warehouse:
        generate_alerts(warehouse, Source(spark, source_dir), runs)
    return warehouse.serve(ALERTS)


def emergency_type_classifier(
    spark: SparkSession, source_dir: str, *, first_day: date | None = None
) -> DataFrame:
    """Predict types from message text for unlabeled messages and those from ``first_day`` onward.

    ``first_day`` defaults to the date of the latest response.
    """
    source = Source(spark, source_dir)
    messages = emergencies.get_first_seen_messages(source.responses().usable(FEED))
    return predict_message_types(messages, first_day or source.run_day())
