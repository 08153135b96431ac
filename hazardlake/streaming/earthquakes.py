"""Live earthquake catalogues, refreshed when a message requests it and a matching list exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from hazardlake.jobs.alerts import emergencies
from hazardlake.jobs.hazards import earthquakes
from hazardlake.jobs.hazards.scorecard import SCORECARD
from hazardlake.jobs.loading import upsert_new_entries
from hazardlake.operators.keyed import null_safe_anti_join, null_safe_semi_join
from hazardlake.plans import hazards
from hazardlake.plans.emergencies import MESSAGE_KEY
from hazardlake.plans.hazards import OFFICE_YEAR_KEY
from hazardlake.session import cached, checkpoint, run_in_parallel
from hazardlake.sources import xml_feeds
from hazardlake.sources.responses import Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse
from hazardlake.streaming.alerts import REFRESH_REQUESTS, raise_message_alerts
from hazardlake.streaming.runner import BY_OFFICE, AVAILABLE_NOW, Pace, Stream

# Lists are persisted because they may match a late-arriving request.
EARTHQUAKE_LISTS = Table("state/earthquake_lists", BY_OFFICE)
REFRESH_RESULTS = Table("live/earthquake_refreshes", BY_OFFICE)


def _append_new_lists(warehouse: Warehouse, responses: Responses) -> None:
    lists_df = responses.about_years().usable(earthquakes.FEED)
    new_df = warehouse.unseen(EARTHQUAKE_LISTS, lists_df, ["office_id", "response_id"])
    warehouse.append(
        EARTHQUAKE_LISTS,
        new_df.withColumn("earthquake_count", xml_feeds.earthquake_count()),
    )


def _get_pending_requests(warehouse: Warehouse, offices_df: DataFrame) -> DataFrame:
    requests_df = warehouse.read(REFRESH_REQUESTS, near=offices_df)
    if not warehouse.exists(REFRESH_RESULTS):
        return requests_df
    fulfilled_df = warehouse.read(REFRESH_RESULTS, near=offices_df).dropna(
        subset=["catalog_response_id"]
    )
    return checkpoint(null_safe_anti_join(requests_df, fulfilled_df, MESSAGE_KEY))


def _process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    with cached(batch):
        responses = Responses(batch, validated=True)
        run_in_parallel(
            warehouse.spark,
            lambda: raise_message_alerts(warehouse, responses.usable(emergencies.FEED)),
            lambda: _append_new_lists(warehouse, responses),
        )
        pending_df = _get_pending_requests(warehouse, batch).withColumnRenamed(
            "requested_at", "run_at"
        )
    lists_df = warehouse.read(EARTHQUAKE_LISTS, near=pending_df)
    results_df = hazards.with_next_list(pending_df, lists_df, first_by="response_id")
    results_df = results_df.withColumnRenamed("run_at", "requested_at")
    new_results_df = upsert_new_entries(
        warehouse, REFRESH_RESULTS, results_df, MESSAGE_KEY
    )
    earthquakes.refresh_catalogs_from_responses(warehouse, lists_df, new_results_df)


def stream_earthquake_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process refresh requests from earthquake messages, updating the catalogue and scorecard.

    Each request is matched to the first list to arrive for its office and year that was fetched at
    or after the request time; until then it stays pending. This stream also raises message alerts,
    so run it instead of or after ``stream_emergency_alerts``. Returns every request with its
    result and the current scorecard count.
    """

    def filter_usable_responses(responses_df: DataFrame) -> DataFrame:
        return Responses(responses_df).usable(emergencies.FEED, earthquakes.FEED)

    root = Warehouse(spark, warehouse_dir).root
    stream = Stream(
        "feed_responses", REFRESH_RESULTS, _process_batch, filter_usable_responses
    )
    results_df = stream.run(Source(spark, source_dir), root, pace)
    warehouse = Warehouse(spark, root)
    catalogued_df = warehouse.read(earthquakes.CATALOGUED_LISTS)
    counts_df = null_safe_semi_join(
        warehouse.read(SCORECARD), catalogued_df, OFFICE_YEAR_KEY
    )
    return (
        results_df.withColumn("year", year("requested_at"))
        .join(counts_df, list(OFFICE_YEAR_KEY), "left")
        .select(*results_df.columns, col("equake").alias("scorecard_count"))
    )
