"""Ingestion status and outage detection for the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    date_format,
    isnull,
    max_by,
    struct,
    when,
)

from hazardlake.functions.periods import day_of, start_of_hour
from hazardlake.operators.ordered import with_min_following
from hazardlake.session import checkpoint
from hazardlake.sources.responses import REQUEST_COLUMNS, response_rejection_reason


def get_latest_ingestion_status(responses: DataFrame) -> DataFrame:
    """Return the latest accepted response and the count of failed runs since, per feed and office.

    Responses are aggregated by request, run and then hour. This bounds each window partition to
    an office's runs within one hour in the first pass, and to one row per hour in the second.
    """
    source_key = ["feed", "office_id"]
    accepted_id = F.max(when(response_rejection_reason().isNull(), col("response_id")))
    runs = (
        responses.groupBy("feed", *REQUEST_COLUMNS)
        .agg(accepted_id.alias("response_id"))
        .groupBy(*source_key, "run_at")
        .agg(
            F.max("response_id").alias("response_id"),
            count("response_id").alias("accepted"),
        )
        .select(
            *source_key,
            col("run_at").alias("at"),
            when(col("accepted") > 0, struct("run_at", "response_id")).alias("latest"),
            "accepted",
            (col("accepted") == 0).cast("bigint").alias("failed"),
        )
    )
    hourly = _merge_run_spans(
        runs.withColumn("hour", start_of_hour(col("at"))), [*source_key, "hour"]
    )
    date_path = date_format(day_of("latest.run_at"), "/yyyy/MM/dd")
    return _merge_run_spans(hourly, source_key).select(
        *source_key,
        "latest.response_id",
        "latest.run_at",
        concat("feed", date_path).alias("folder"),
        col("accepted").alias("accepted_count"),
        col("failed").alias("failed_runs_since"),
    )


def _merge_run_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive run spans by ``keys``; ``failed`` counts failures since the last success."""
    last_success = F.max(when(col("accepted") > 0, col("at"))).over(
        Window.partitionBy(*keys)
    )
    return (
        spans.withColumn(
            "failed", when(col("at") < last_success, 0).otherwise(col("failed"))
        )
        .groupBy(*keys)
        .agg(
            F.max("at").alias("at"),
            F.max("latest").alias("latest"),
            F.sum("accepted").alias("accepted"),
            F.sum("failed").alias("failed"),
        )
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Group consecutive runs with no accepted response into outages, per feed and office.

    ``last_fault`` is the rejection reason of the last response. ``recovered_at`` is the time of
    the next run with an accepted response, or null if the outage is ongoing.
    """
    source_key = ["feed", "office_id"]
    # The runs are read twice, so checkpoint them to avoid validating every response body twice.
    runs = checkpoint(
        responses.withColumn("fault", response_rejection_reason())
        .groupBy(*source_key, "run_at")
        .agg(
            bool_or(isnull("fault")).alias("usable"),
            max_by("fault", "response_id").alias("fault"),
        )
    )
    successful_run_at = when(col("usable"), col("run_at"))
    return (
        with_min_following(
            runs, source_key, "run_at", successful_run_at, "recovered_at"
        )
        .filter(~col("usable"))
        .groupBy(*source_key, "recovered_at")
        .agg(
            F.min("run_at").alias("started_at"),
            count("*").alias("failed_runs"),
            max_by("fault", "run_at").alias("last_fault"),
        )
        .select(*source_key, "started_at", "recovered_at", "failed_runs", "last_fault")
    )
