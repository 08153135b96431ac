"""Build and publish all dashboard datasets in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazardlake.errors import JobError
from hazardlake.jobs.forecasts import medium_range, provider, short_range
from hazardlake.jobs.gauges import rainfall, rivers
from hazardlake.jobs.hazards import earthquakes, indices, scorecard
from hazardlake.jobs.raw_layer import RawLayer
from hazardlake.jobs.stations import observations
from hazardlake.jobs.weather_warnings import current, history
from hazardlake.plans import emergencies
from hazardlake.plans.profiles import profile_columns
from hazardlake.plans.scorecard import COUNTER_TIME_COLUMNS
from hazardlake.session import checkpoint, run_in_parallel
from hazardlake.sources.responses import LINEAGE_COLUMNS
from hazardlake.storage import Export, Warehouse
from hazardlake.storage.warehouse import DATABASE_CONF_KEY

# Maps each view name to its source mart and the columns to exclude from the view.
VIEWS = {
    "water_level_summary": (rivers.LEVEL_SUMMARY, ["max_ratio"]),
    "water_level_detail": (rivers.LEVEL_DETAIL, []),
    "rainfall_local_summary": (rainfall.LOCAL_SUMMARY, []),
    "rainfall_day_over_day": (rainfall.DAY_OVER_DAY, ["iso_code"]),
    "short_forecast_mart": (short_range.TOWN_FORECASTS, []),
    "short_forecast_nearest_time": (short_range.NEAREST_TIME, []),
    "short_forecast_mart_merge": (short_range.FORECAST_HISTORY, []),
    "medium_forecast_mart": (medium_range.MART, []),
    "provider_comparison_mart": (provider.COMPARISON, []),
    "same_day_history_mart": (observations.SAME_DAY_HISTORY, []),
    "seasonal_warning_summary": (history.SEASONAL_SUMMARY, []),
    "current_warnings_mart": (current.ACTIVE_WARNINGS_MART, []),
    "disaster_scorecard": (scorecard.SCORECARD, COUNTER_TIME_COLUMNS),
    "earthquake_catalog_refresh": (earthquakes.CATALOG, []),
    "drought_index_extremes": (indices.INDEX_EXTREMES, []),
    "fire_risk_index_load": (indices.FIRE_RISK, LINEAGE_COLUMNS),
}
LATEST_MESSAGES = Export("emergency_latest", separator=";")


def _count_disasters(raw: RawLayer) -> None:
    """Refresh earthquake catalogs, then feed counts; sequential as both write the scorecard."""
    responses = raw.source.responses()
    earthquakes.replace_catalogs(
        raw.warehouse, responses.latest_per_year(earthquakes.FEED)
    )
    if failed_feeds := scorecard.count_all_feeds(raw.warehouse, responses):
        raise JobError(
            f"nothing is published, because counting {', '.join(failed_feeds)} failed"
        )


def _latest_messages(raw: RawLayer) -> DataFrame:
    polls = emergencies.get_non_empty_polls(
        raw.source.responses().accepted("emergency_messages")
    )
    return checkpoint(
        emergencies.get_latest_messages(polls).select(
            "office_id", *emergencies.MESSAGE_COLUMNS
        )
    )


def _published_view(warehouse: Warehouse, database: str, name: str) -> DataFrame:
    (mart, excluded_columns), view = VIEWS[name], f"{database}.{name}"
    projection = (
        f"* EXCEPT ({', '.join(excluded_columns)})" if excluded_columns else "*"
    )
    query = f"SELECT {projection} FROM ({warehouse.as_query(mart)})"
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return warehouse.spark.table(view)


def dashboard_publish(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Build all dashboard marts, publish them as persistent views, and export the latest messages.

    The marts are committed together, so a failed build leaves them all unchanged. Views are created
    in the database set by ``spark.hazardlake.database`` (default: the current database), and
    messages are exported to ``export/emergency_latest``. See ``same_day_history_mart`` for
    ``run_days``. Returns a profile of the published data: row count, null count and latest date or
    timestamp per dataset and column.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        messages, *_ = run_in_parallel(
            spark,
            lambda: _latest_messages(raw),
            lambda: rivers.rebuild_summary(raw),
            lambda: rivers.rebuild_detail(raw),
            lambda: rainfall.rebuild_marts(raw),
            lambda: short_range.rebuild_dashboards(raw),
            lambda: short_range.merge_history(raw),
            lambda: medium_range.merge_issues(raw),
            lambda: provider.merge_provider_comparison(raw),
            lambda: observations.merge_same_day_history(raw, run_days),
            lambda: history.rebuild_summary(raw),
            lambda: current.replace_active_warnings(warehouse, raw.source),
            lambda: _count_disasters(raw),
            lambda: indices.load_extremes(warehouse, raw.source),
            lambda: indices.load_fire_risk(warehouse, raw.source),
        )
        LATEST_MESSAGES.replace(warehouse, messages)
    database = (
        spark.conf.get(DATABASE_CONF_KEY, None) or spark.catalog.currentDatabase()
    )
    views = run_in_parallel(
        spark, *(partial(_published_view, warehouse, database, name) for name in VIEWS)
    )
    datasets = dict(zip(VIEWS, views))
    datasets[LATEST_MESSAGES.name] = LATEST_MESSAGES.read(warehouse, messages.schema)
    profiles = (
        profile_columns(datasets[name]).select(lit(name).alias("dataset"), "*")
        for name in datasets
    )
    return reduce(DataFrame.union, profiles)
