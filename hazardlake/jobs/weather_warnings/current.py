"""Jobs for active warnings: snapshots, dashboard marts and alerts on issued or lifted warnings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hazardlake.jobs.loading import upsert_new_entries
from hazardlake.jobs.raw_layer import BY_RUN_DATE
from hazardlake.operators.keyed import (
    null_safe_anti_join,
    null_safe_semi_join,
    filter_unsent_alerts,
)
from hazardlake.operators.skew import lookup_join
from hazardlake.operators.snapshots import (
    replace_snapshots,
    find_snapshots_to_recompare,
)
from hazardlake.plans import current_warnings
from hazardlake.plans.current_warnings import OFFICE_KEY, POLL_KEY, WARNING_COLUMNS
from hazardlake.plans.provinces import ISO_SHEET, WARNING_SHEET
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import cached, checkpoint
from hazardlake.sources.responses import Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse

FEED = "current_warnings"
SNAPSHOTS = Table("raw/warning_snapshots", BY_RUN_DATE)
ACTIVE_WARNINGS = Table("raw/current_warnings")
ACTIVE_WARNINGS_MART = Table("mart/current_warnings")
LAST_CHANGED = Table("raw/changed_warnings")
LAST_CHANGED_MART = Table("mart/changed_warnings")
CHANGES = Table("mart/warning_changes", BY_RUN_DATE)
ANNOUNCED_CHANGES = Table("state/announced_changes", BY_RUN_DATE)
DIGEST_OUTBOX = Table("outbox/warning_digests", BY_RUN_DATE)


def _parse_snapshots(responses_df: DataFrame) -> DataFrame:
    return current_warnings.build_snapshot_rows(responses_df).select(
        *POLL_KEY, *WARNING_COLUMNS, "ed_tm"
    )


def _record_changes(
    warehouse: Warehouse, table: Table, responses: Responses
) -> tuple[DataFrame, DataFrame]:
    """Diff each new or retried poll and its successor against their predecessors; store the changes.

    Processed polls and snapshots are tracked in state tables specific to ``table`` and published
    with it. Returns the rows of ``table`` for the affected polls before and after the update.
    """
    table_name = table.name.partition("/")[2]
    ledger, snapshots_table = (
        Table(f"state/{table_name}_{suffix}", BY_RUN_DATE)
        for suffix in ("polls", "snapshots")
    )
    is_incremental = warehouse.exists(ledger)
    with cached(responses.accepted(FEED)) as accepted_df:
        new_polls_df = upsert_new_entries(
            warehouse, ledger, current_warnings.summarize_polls(accepted_df), POLL_KEY
        )
        parsed_df = _parse_snapshots(
            null_safe_semi_join(accepted_df, new_polls_df, POLL_KEY)
            if is_incremental
            else accepted_df
        )
        snapshots_df = warehouse.replace_keys(
            snapshots_table, parsed_df, new_polls_df.select(*POLL_KEY)
        ).read()
    if not is_incremental:
        changes_df = current_warnings.detect_warning_changes(
            snapshots_df, snapshots_df.limit(0)
        )
        return changes_df.limit(0), warehouse.append(table, changes_df).read()

    poll_history_df = null_safe_semi_join(
        warehouse.read(ledger).filter("lists"), new_polls_df, OFFICE_KEY
    )
    polls_to_compare_df = checkpoint(
        find_snapshots_to_recompare(new_polls_df, poll_history_df, OFFICE_KEY, "run_at")
    )
    affected_polls_df = polls_to_compare_df.filter("affected").select(*POLL_KEY)
    snapshots_df = null_safe_semi_join(
        warehouse.read(snapshots_table, near=polls_to_compare_df),
        polls_to_compare_df,
        POLL_KEY,
    )
    changes_df = null_safe_semi_join(
        current_warnings.detect_warning_changes(snapshots_df, snapshots_df.limit(0)),
        affected_polls_df,
        POLL_KEY,
    )
    previous_changes_df = null_safe_semi_join(
        warehouse.read(table, near=affected_polls_df), affected_polls_df, POLL_KEY
    )
    return (
        previous_changes_df,
        warehouse.replace_keys(table, changes_df, affected_polls_df).read(),
    )


def current_warnings_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Store each poll of active warnings as typed snapshot rows and return those rows."""
    responses = Source(spark, source_dir).responses(runs)
    snapshots_df = _parse_snapshots(responses.accepted(FEED))
    poll_keys_df = responses.usable(FEED).select(*POLL_KEY)
    with Warehouse(spark, warehouse_dir) as warehouse:
        return warehouse.replace_keys(SNAPSHOTS, snapshots_df, poll_keys_df).read()


def replace_active_warnings(
    warehouse: Warehouse, source: Source, runs: RunRange = ALL_RUNS
) -> None:
    """Store each office's latest snapshot and rebuild the mart with warning map province codes."""
    snapshots_df = _parse_snapshots(
        current_warnings.get_latest_polls(source.responses(runs).accepted(FEED))
    )
    merge_fn = partial(
        replace_snapshots,
        keys=OFFICE_KEY,
        order=["run_at"],
        redone=runs.covers("run_at"),
    )
    warehouse.merge(ACTIVE_WARNINGS, snapshots_df, merge_fn)
    warnings_df = warehouse.read(ACTIVE_WARNINGS).drop("run_at", "wrn_cmd", "ed_tm")
    enriched_df = current_warnings.with_province_code(
        warnings_df, source.table("region_mappings"), WARNING_SHEET
    )
    warehouse.replace(ACTIVE_WARNINGS_MART, enriched_df)


def current_warnings_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Rebuild the dashboard's active warnings mart, with province codes for the warning map.

    An office whose polls failed or were empty keeps its previous snapshot.
    """
    with Warehouse(spark, warehouse_dir) as warehouse:
        replace_active_warnings(warehouse, Source(spark, source_dir), runs)
    return warehouse.serve(ACTIVE_WARNINGS_MART)


def _get_last_changed_snapshots(responses_df: DataFrame) -> DataFrame:
    snapshots_df = checkpoint(_parse_snapshots(Responses(responses_df).accepted(FEED)))
    return current_warnings.get_last_changed_snapshots(snapshots_df)


def _get_last_changed_snapshots_since(
    stored_df: DataFrame, source: Source, runs: RunRange
) -> DataFrame:
    """Return each office's last changed snapshot, without letting old runs revert stored state.

    To account for late polls and retries, each office is rescanned from the baseline poll that its
    snapshot in ``stored_df`` was compared with. Earlier polls are read only if that baseline no
    longer differs.
    """
    run_at, stored_at, compared_with = map(
        col, ("run_at", "stored_at", "compared_with")
    )
    office_state_df = stored_df.select(
        *OFFICE_KEY, run_at.alias("stored_at"), compared_with
    )
    office_state_df = checkpoint(office_state_df.distinct())
    earliest_baseline = office_state_df.select(
        F.min(coalesce(compared_with, stored_at))
    ).first()[0]

    def read_polls(scan_range: RunRange) -> DataFrame:
        responses_df = source.responses(scan_range).rows.filter(col("feed") == FEED)
        is_within_cutoff = RunRange(until=runs.until).covers("run_at") | (
            run_at <= stored_at
        )
        return lookup_join(
            responses_df, office_state_df, OFFICE_KEY, ["response_id"], "left"
        ).filter(is_within_cutoff)

    recent_polls_df = read_polls(
        RunRange(since=runs.since and min(runs.since, earliest_baseline or runs.since))
    )
    last_changed_df = checkpoint(
        _get_last_changed_snapshots(
            recent_polls_df.filter(coalesce(compared_with, run_at) <= run_at)
        )
    )
    offices_to_rescan_df = null_safe_anti_join(
        office_state_df.dropna(),
        last_changed_df.dropna(subset=["compared_with"]),
        OFFICE_KEY,
    )
    if offices_to_rescan_df.isEmpty():
        return last_changed_df
    recomputed_df = _get_last_changed_snapshots(
        null_safe_semi_join(read_polls(ALL_RUNS), offices_to_rescan_df, OFFICE_KEY)
    )
    return null_safe_anti_join(
        last_changed_df, offices_to_rescan_df, OFFICE_KEY
    ).unionByName(recomputed_df)


def current_warnings_on_change(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Refresh an office's stored warnings and their map codes only when a poll contains a change.

    Polls, including late arrivals and retries, are compared with the stored table. The write is
    skipped if it already holds each office's latest change. Returns the mart, where ``data_key``
    is the timestamp of that change.
    """
    source = Source(spark, source_dir)
    with Warehouse(spark, warehouse_dir) as warehouse:
        if warehouse.exists(LAST_CHANGED):
            stored_df = warehouse.read(LAST_CHANGED)
            last_changed_df = _get_last_changed_snapshots_since(stored_df, source, runs)
            old_df, new_df = (
                df.drop("compared_with") for df in (stored_df, last_changed_df)
            )
            has_changes = (
                not old_df.exceptAll(new_df).union(new_df.exceptAll(old_df)).isEmpty()
            )
        else:
            last_changed_df, has_changes = (
                _get_last_changed_snapshots(source.responses(runs).rows),
                True,
            )
        if has_changes:
            written_df = warehouse.replace(LAST_CHANGED, last_changed_df).read()
            warnings_df = written_df.withColumn("data_key", col("run_at")).drop(
                "run_at", "compared_with"
            )
            enriched_df = current_warnings.with_province_code(
                warnings_df, source.table("region_mappings"), ISO_SHEET
            )
            warehouse.replace(LAST_CHANGED_MART, enriched_df)
    return warehouse.serve(LAST_CHANGED_MART)


def warning_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Record the warnings issued or lifted in each poll and return all recorded changes.

    For a late or retried poll, both its changes and those of the next poll are recomputed.
    """
    with Warehouse(spark, warehouse_dir) as warehouse:
        _record_changes(warehouse, CHANGES, Source(spark, source_dir).responses(runs))
    return warehouse.serve(CHANGES)


def warning_alert_digests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Add chat digests to the outbox for each poll: one for issued warnings and one for lifted.

    The outbox is append-only. A late or retried poll adds messages only for changes not yet
    announced. Returns the digests for all polls, built from the current state.
    """
    responses = Source(spark, source_dir).responses(runs)
    with Warehouse(spark, warehouse_dir) as warehouse:
        announced_df, changes_df = _record_changes(
            warehouse, ANNOUNCED_CHANGES, responses
        )
        unsent_df = filter_unsent_alerts(
            changes_df,
            announced_df,
            [*OFFICE_KEY, "change", *WARNING_COLUMNS],
            ["run_at"],
        )
        warehouse.append(DIGEST_OUTBOX, current_warnings.build_digests(unsent_df))
    return current_warnings.build_digests(warehouse.read(ANNOUNCED_CHANGES))
