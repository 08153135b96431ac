"""Streaming alerts, raised as soon as they first appear in a feed response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazardlake.jobs.alerts import emergencies as emergency_jobs
from hazardlake.jobs.alerts import floods as flood_jobs
from hazardlake.plans import emergencies, floods
from hazardlake.plans.emergencies import MESSAGE_KEY
from hazardlake.session import run_in_parallel
from hazardlake.sources import json_feeds
from hazardlake.sources.responses import ARRIVAL_ORDER, Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, by_day
from hazardlake.streaming.runner import BY_OFFICE, AVAILABLE_NOW, Pace, Stream

MESSAGE_OUTBOX = Table("outbox/emergency_messages", by_day("run_date", "first_seen_at"))
MESSAGE_LEDGER = Table("state/emergency_message_ledger", BY_OFFICE)
REFRESH_REQUESTS = Table("outbox/earthquake_refresh_requests", BY_OFFICE)


def stream_flood_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert once per flood notice, even with late or duplicate arrivals, and return the outbox."""

    def parse_notices(responses_df: DataFrame) -> DataFrame:
        return json_feeds.flood_notices(Responses(responses_df).usable(flood_jobs.FEED))

    def process_batch(warehouse: Warehouse, notices_df: DataFrame) -> None:
        flood_jobs.enqueue_alerts(
            warehouse, floods.build_flood_alerts(notices_df, ARRIVAL_ORDER)
        )

    stream = Stream("feed_responses", flood_jobs.OUTBOX, process_batch, parse_notices)
    return stream.run(Source(spark, source_dir), warehouse_dir, pace).drop("sent_at")


def raise_message_alerts(warehouse: Warehouse, polls: DataFrame) -> None:
    """Alert on serial numbers not yet in the ledger, and request refreshes for earthquakes."""
    new_df = warehouse.unseen(
        MESSAGE_LEDGER, emergencies.get_first_seen_messages(polls), MESSAGE_KEY
    )
    enqueued_df = warehouse.append(MESSAGE_OUTBOX, new_df).read()
    requested_at = col("first_seen_at").alias("requested_at")
    requests_df = enqueued_df.filter("is_quake").select(*MESSAGE_KEY, requested_at)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(MESSAGE_LEDGER, enqueued_df.select(*MESSAGE_KEY)),
        lambda: warehouse.append(REFRESH_REQUESTS, requests_df),
    )


def stream_emergency_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert once per emergency message, deduplicated by serial number, and return the outbox.

    Late messages still alert and revised ones do not alert again. Each new message about an
    earthquake also enqueues a request to refresh its office's catalogue, which
    ``stream_earthquake_refresh`` processes.
    """

    def filter_usable_polls(responses_df: DataFrame) -> DataFrame:
        return Responses(responses_df).usable(emergency_jobs.FEED)

    stream = Stream(
        "feed_responses", MESSAGE_OUTBOX, raise_message_alerts, filter_usable_polls
    )
    return stream.run(Source(spark, source_dir), warehouse_dir, pace)
