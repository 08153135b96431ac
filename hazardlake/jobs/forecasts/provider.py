"""Load the secondary provider's forecasts and compare them with the agency's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.loading import drop_lineage_columns
from hazardlake.jobs.raw_layer import BY_RUN_DATE, RawLayer
from hazardlake.plans import medium_range
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import run_in_parallel
from hazardlake.sources import json_feeds
from hazardlake.sources.responses import REQUEST_COLUMNS
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, Written, by_digits

PROVIDER_FORECASTS = Table("raw/provider_forecasts", BY_RUN_DATE)
COMPARISON = Table("mart/provider_comparison", by_digits("month", "tm_ef", 6))


def _load(warehouse: Warehouse, source: Source, runs: RunRange) -> Written:
    responses = source.responses(runs).accepted("provider_forecast")
    forecasts = json_feeds.parse_provider_forecasts(responses)
    return warehouse.replace_keys(
        PROVIDER_FORECASTS, forecasts, responses.select(*REQUEST_COLUMNS)
    )


def provider_forecast_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Append the secondary provider's daily forecasts to the raw table and return those rows.

    Fails if no rows were read.
    """
    with Warehouse(spark, warehouse_dir) as warehouse:
        return drop_lineage_columns(
            _load(warehouse, Source(spark, source_dir), runs).required().read()
        )


def merge_provider_comparison(raw: RawLayer, runs: RunRange = ALL_RUNS) -> Written:
    """Load the secondary provider's runs and merge both providers' forecasts into the mart."""
    warehouse = raw.warehouse
    agency_temps = raw.medium_temps().filter(runs.from_midnight().covers("tm_fc"))
    load_result, agency_count = run_in_parallel(
        warehouse.spark, lambda: _load(warehouse, raw.source, runs), agency_temps.count
    )
    warehouse.report(COMPARISON.name, rows_read=load_result.count + agency_count)
    provider_regions = warehouse.read(PROVIDER_FORECASTS).select("reg_id").distinct()
    forecasts = medium_range.compared_forecasts(
        load_result.read(), agency_temps, raw.medium_weather(), provider_regions
    )
    return warehouse.reduce_into(COMPARISON, forecasts, medium_range.newest_compared)


def provider_comparison_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Upsert each provider's latest forecast per compared region and day into a single mart.

    The secondary provider's runs are loaded first, then compared with agency forecasts issued on or
    after the first run's date. The merge keeps the most recently issued forecast, so replaying an
    old run does not restore stale data. Fails if there is nothing to merge. Returns the full mart.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        merge_provider_comparison(raw, runs).required()
    return warehouse.serve(COMPARISON)
