"""Ingest response files that a collector has written to the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2

from hazardlake.jobs.intake.validation import (
    ACCEPTED,
    QUARANTINE,
    validate_and_route_responses,
    union_with_verdicts,
)
from hazardlake.operators.keyed import null_safe_anti_join, null_safe_semi_join
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import checkpoint
from hazardlake.sources.landing import LandingZone
from hazardlake.sources.responses import REQUEST_COLUMNS, Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Warehouse
from hazardlake.storage.files import FileStore


def _append_new_responses(zone: LandingZone, inbox: Source, runs: RunRange) -> None:
    """Append the responses missing from the inbox table, so a restart has no gaps or duplicates."""
    files_df = zone.listed(runs)
    if FileStore(inbox.spark, inbox.folder).exists("feed_responses.parquet"):
        files_df = null_safe_anti_join(
            files_df, inbox.responses(runs).rows, ["response_id"]
        )
    new_responses_df = zone.with_bodies(checkpoint(files_df))
    new_responses_df.write.mode("append").parquet(inbox.path("feed_responses"))


def _get_unvalidated_responses(
    warehouse: Warehouse, inbox: Source, runs: RunRange
) -> Responses:
    """Return the unvalidated responses, plus all other responses to the same requests."""
    if not warehouse.exists(ACCEPTED):
        return inbox.responses(runs)
    unvalidated_df = inbox.responses(runs).rows.drop("body")
    for table in (ACCEPTED, QUARANTINE):
        unvalidated_df = checkpoint(
            warehouse.unseen(table, unvalidated_df, ["response_id", "feed", "run_at"])
        )
    run_range = RunRange(
        *unvalidated_df.select(F.min("run_at"), F.max("run_at")).first()
    )
    return Responses(
        null_safe_semi_join(
            inbox.responses(run_range).rows, unvalidated_df, ["feed", *REQUEST_COLUMNS]
        )
    )


def landing_folder_intake(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest new landing zone files and route each to the accepted or quarantine table.

    Responses are appended to the ``feed_responses`` table in ``inbox_dir`` (by default the
    warehouse's ``inbox`` directory), which load jobs can use as their source directory.
    Late-arriving files are included, and a late retry supersedes the earlier response. Unreadable
    files are left for a later run. Returns every response in ``runs`` with its size, checksum and
    verdict.
    """
    zone = LandingZone(spark, FileStore(spark, landing_dir).root)
    with Warehouse(spark, warehouse_dir) as warehouse:
        inbox = Source(spark, inbox_dir or f"{warehouse.root}/inbox")
        _append_new_responses(zone, inbox, runs)
        validate_and_route_responses(
            warehouse, _get_unvalidated_responses(warehouse, inbox, runs)
        )
    verdicts_df = union_with_verdicts(
        warehouse.read(ACCEPTED), warehouse.read(QUARANTINE)
    )
    return verdicts_df.filter(runs.covers("run_at")).select(
        "response_id",
        "feed",
        *REQUEST_COLUMNS,
        "status",
        octet_length("body").cast("bigint").alias("byte_count"),
        sha2("body", 256).alias("body_sha256"),
        "verdict",
    )


def landed_files_intake(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write one landing zone file per source response, then ingest from the files alone.

    ``landing_dir`` defaults to the warehouse's ``landing_zone`` directory. Returns the result of
    ``landing_folder_intake``.
    """
    warehouse_root = Warehouse(spark, warehouse_dir).root
    zone = LandingZone(
        spark, FileStore(spark, landing_dir or f"{warehouse_root}/landing_zone").root
    )
    zone.land(Source(spark, source_dir).responses(runs).rows)
    return landing_folder_intake(spark, zone.folder, warehouse_root, runs=runs)
