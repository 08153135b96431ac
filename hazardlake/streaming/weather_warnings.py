"""Streaming jobs for weather warning changes, active warnings and monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.raw_layer import BY_RUN_DATE
from hazardlake.operators.snapshots import (
    filter_newer_than_stored,
    get_latest_snapshots,
    replace_snapshots,
    drop_stale_snapshots,
)
from hazardlake.plans import current_warnings, warning_history
from hazardlake.plans.current_warnings import OFFICE_KEY, POLL_KEY, WARNING_COLUMNS
from hazardlake.plans.provinces import ISO_SHEET
from hazardlake.session import cached, checkpoint, run_in_parallel
from hazardlake.sources.responses import RESPONSE_ORDER, Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, by_month
from hazardlake.streaming.runner import BY_OFFICE, AVAILABLE_NOW, Pace, Stream

CHANGES = Table("live/warning_changes", BY_RUN_DATE)
LAST_APPLIED = Table("state/last_applied_warnings", BY_OFFICE)
ACTIVE_WARNINGS = Table("live/current_warnings", BY_OFFICE)
COUNTED_BULLETINS = Table("state/counted_bulletins", by_month("tm_ef"))
MONTHLY_COUNTS = Table("live/seasonal_warnings")


def _parse_snapshots(responses: DataFrame) -> DataFrame:
    return current_warnings.build_snapshot_rows(
        Responses(responses).usable("current_warnings")
    )


def stream_warning_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append issued and lifted warnings to the change log, ignoring late polls and retries.

    Each office's last applied snapshot is committed with the changes, so replays are idempotent.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        with cached(batch_df):
            on_time_df = drop_stale_snapshots(
                batch_df, OFFICE_KEY, "run_at", "response_id"
            )
            snapshots_df = on_time_df.select(*POLL_KEY, *WARNING_COLUMNS, "ed_tm")
            state_df = warehouse.read_or(
                LAST_APPLIED, snapshots_df.limit(0), near=batch_df
            )
            pending_df = checkpoint(
                filter_newer_than_stored(snapshots_df, state_df, OFFICE_KEY, ["run_at"])
            )
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append(
                CHANGES, current_warnings.detect_warning_changes(pending_df, state_df)
            ),
            lambda: warehouse.reduce_into(
                LAST_APPLIED, pending_df, current_warnings.in_force
            ),
        )

    stream = Stream("feed_responses", CHANGES, process_batch, _parse_snapshots)
    return stream.run(Source(spark, source_dir), warehouse_dir, pace)


def stream_current_warnings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each office's active warnings with province codes, ignoring stale polls."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        mappings_df = Source(warehouse.spark, source_dir).table("region_mappings")
        latest_df = get_latest_snapshots(batch_df, OFFICE_KEY, RESPONSE_ORDER)
        warnings_df = latest_df.select(
            *OFFICE_KEY, *RESPONSE_ORDER, *WARNING_COLUMNS
        ).distinct()
        warehouse.merge(
            ACTIVE_WARNINGS,
            current_warnings.with_province_code(warnings_df, mappings_df, ISO_SHEET),
            lambda stored_df, updates_df: replace_snapshots(
                stored_df, updates_df, OFFICE_KEY, RESPONSE_ORDER
            ),
        )

    stream = Stream("feed_responses", ACTIVE_WARNINGS, process_batch, _parse_snapshots)
    return stream.run(Source(spark, source_dir), warehouse_dir, pace).drop(
        *RESPONSE_ORDER
    )


def stream_seasonal_warnings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update monthly warning counts incrementally, deduplicating bulletins across loads."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        new_df = warehouse.unseen(
            COUNTED_BULLETINS, batch_df.distinct(), batch_df.columns
        )
        counts_df = warning_history.count_bulletins(
            warehouse.append(COUNTED_BULLETINS, new_df).read()
        )
        warehouse.merge(MONTHLY_COUNTS, counts_df, warning_history.summed_counts)

    stream = Stream(
        "warning_history",
        MONTHLY_COUNTS,
        process_batch,
        warning_history.dated_bulletins,
    )
    return stream.run(Source(spark, source_dir), warehouse_dir, pace)
