"""Refresh the earthquake catalog on a schedule or when an emergency message mentions a quake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from hazardlake.jobs.alerts.emergencies import ALERTS, generate_alerts
from hazardlake.jobs.hazards.scorecard import update_scorecard
from hazardlake.jobs.loading import not_overtaken, upsert_new_entries
from hazardlake.operators.keyed import null_safe_anti_join
from hazardlake.plans import hazards, scorecard, spatial
from hazardlake.plans.hazards import OFFICE_YEAR_KEY
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import cached, run_in_parallel
from hazardlake.sources import xml_feeds
from hazardlake.sources.responses import get_latest_responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Folder, Table, Warehouse

FEED = "earthquakes"
CATALOG = Table("mart/earthquakes", (Folder("year", "year"),))
CATALOGUED_LISTS = Table("state/catalogued_earthquake_lists")
TRIGGERS = Table("state/earthquake_triggers")


def replace_catalogs(warehouse: Warehouse, latest_responses: DataFrame) -> None:
    """Overwrite the catalog and scorecard count for each office and year in ``latest_responses``.

    Responses older than the stored catalog are skipped.
    """
    with not_overtaken(
        warehouse, CATALOGUED_LISTS, latest_responses, OFFICE_YEAR_KEY
    ) as responses:
        office_years = responses.select(*OFFICE_YEAR_KEY)
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace_keys(
                CATALOG, hazards.build_earthquake_catalog(responses), office_years
            ),
            lambda: update_scorecard(warehouse, scorecard.count_earthquakes(responses)),
        )


def refresh_catalogs_from_responses(
    warehouse: Warehouse, responses: DataFrame, resolved_requests: DataFrame
) -> None:
    """Refresh the catalogs from the ``responses`` referenced by ``resolved_requests``."""
    if warehouse.exists(CATALOG) and resolved_requests.isEmpty():
        return
    response_ids = resolved_requests.select(
        col("catalog_response_id").alias("response_id")
    )
    matched_responses = responses.join(
        response_ids.distinct(), "response_id", "left_semi"
    )
    replace_catalogs(
        warehouse, get_latest_responses(matched_responses, OFFICE_YEAR_KEY)
    )


def _resolve_triggers(
    warehouse: Warehouse, source: Source, triggers: DataFrame
) -> None:
    """Record each trigger's matching catalog response and refresh the catalogs from new matches.

    Responses fetched before the earliest trigger cannot match, so they are not read.
    """
    min_run_at = triggers.select(F.min("run_at")).first()[0] or datetime.max
    with cached(
        source.responses(RunRange(since=min_run_at)).about_years().accepted(FEED)
    ) as responses:
        responses_with_counts = responses.withColumn(
            "earthquake_count", xml_feeds.earthquake_count()
        )
        matches = hazards.with_next_list(triggers, responses_with_counts)
        refresh_catalogs_from_responses(
            warehouse,
            responses,
            upsert_new_entries(warehouse, TRIGGERS, matches, ["response_id"]),
        )


def earthquake_catalog_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Overwrite each year's catalog with the events in its latest response; return the catalog.

    Also updates the year's scorecard count. A response with no events clears its year.
    """
    latest_responses = Source(spark, source_dir).responses(runs).latest_per_year(FEED)
    with Warehouse(spark, warehouse_dir) as warehouse:
        replace_catalogs(warehouse, latest_responses)
    return warehouse.serve(CATALOG)


def earthquake_triggered_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Generate emergency alerts, then refresh the catalogs of offices that reported an earthquake.

    Alerts from both this job and ``emergency_alerts`` act as triggers. A triggering poll is matched
    to the first catalog response fetched at or after it; until that lands, the trigger stays
    pending and later runs retry it. Returns all triggering polls with their matching responses.
    """
    source = Source(spark, source_dir)
    is_recent = RunRange(since=runs.since).covers("run_at")
    with Warehouse(spark, warehouse_dir) as warehouse:
        generate_alerts(warehouse, source, runs)
        triggers = hazards.find_quake_triggers(warehouse.read(ALERTS).filter(is_recent))
        if warehouse.exists(TRIGGERS):
            existing_triggers = warehouse.read(TRIGGERS)
            obsolete_triggers = null_safe_anti_join(
                existing_triggers.filter(is_recent), triggers, ["response_id"]
            )
            warehouse.delete(TRIGGERS, obsolete_triggers.select("response_id"))
            pending_triggers = existing_triggers.filter(
                ~is_recent & isnull("catalog_response_id")
            )
            triggers = triggers.unionByName(pending_triggers.select(*triggers.columns))
        _resolve_triggers(warehouse, source, triggers)
    return warehouse.read(TRIGGERS)


def earthquake_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster earthquakes within 20 km and a week of each other into aftershock sequences."""
    latest_responses = Source(spark, source_dir).responses().latest_per_year(FEED)
    return spatial.find_quake_sequences(
        hazards.build_earthquake_catalog(latest_responses)
    )
