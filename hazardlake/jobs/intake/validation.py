"""Validate landed responses, quarantine rejected ones and find where ingestion should resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazardlake.jobs.raw_layer import BY_RUN_DATE
from hazardlake.plans import intake
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.sources.responses import FEEDS, REQUEST_COLUMNS, Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Folder, Table, Warehouse, by_month

ACCEPTED = Table("intake/accepted", (Folder("feed", "feed"), *BY_RUN_DATE))
QUARANTINE = Table("intake/quarantine", by_month("run_at"))


def union_with_verdicts(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union accepted and rejected responses into one DataFrame with a ``verdict`` column."""
    return accepted_df.withColumn("verdict", lit("accepted")).unionByName(rejected_df)


def validate_and_route_responses(
    warehouse: Warehouse, responses: Responses
) -> DataFrame:
    """Route responses to the accepted or quarantine table and return them with their verdicts.

    ``responses`` must include all retries of each request it covers.
    """
    response_keys_df = responses.rows.select("response_id", "feed", "run_at")
    accepted_df = warehouse.replace_keys(
        ACCEPTED, responses.accepted(*FEEDS), response_keys_df
    ).read()
    rejected_df = warehouse.replace_keys(
        QUARANTINE, responses.set_aside(accepted_df), response_keys_df
    ).read()
    return union_with_verdicts(accepted_df, rejected_df)


def response_validation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Validate every landed response and route it to the accepted or quarantine table.

    The verdict is the first match among 'http_error', 'empty', 'unknown_feed', 'broken' (truncated
    or malformed), 'wrong_hour', 'superseded' (by a later valid retry) and 'accepted'. Returns the
    verdicts for the given runs.
    """
    with Warehouse(spark, warehouse_dir) as warehouse:
        verdicts_df = validate_and_route_responses(
            warehouse, Source(spark, source_dir).responses(runs)
        )
    return verdicts_df.select("response_id", "feed", *REQUEST_COLUMNS, "verdict")


def latest_landed_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest usable response, its directory and later failed runs per feed and office."""
    return intake.get_latest_ingestion_status(
        Source(spark, source_dir).table("feed_responses")
    )


def feed_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods with no usable response per feed and office, which need a backfill."""
    return intake.find_outages(Source(spark, source_dir).table("feed_responses"))
