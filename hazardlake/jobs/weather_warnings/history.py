"""Jobs that load the warning bulletin history and build reports from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.loading import load_lines, not_overtaken, drop_lineage_columns
from hazardlake.jobs.raw_layer import WARNING_HISTORY, RawLayer
from hazardlake.plans import verification, warning_history
from hazardlake.runs import ALL_RUNS, RunRange, get_latest_date
from hazardlake.sources import text_feeds
from hazardlake.storage import Table, Written

PARSED_BULLETINS = Table("raw/warning_bulletins", WARNING_HISTORY.folders)
LOADED_FETCHES = Table("state/loaded_bulletin_fetches", WARNING_HISTORY.folders)
SEASONAL_SUMMARY = Table("mart/seasonal_warning_summary")

_OFFICE_DAY_KEY = ("office_id", "subject")


def _load_bulletins(raw: RawLayer, runs: RunRange) -> Written:
    warehouse = raw.warehouse
    latest_df = raw.source.responses(runs).latest("warning_log", _OFFICE_DAY_KEY)
    with not_overtaken(
        warehouse, LOADED_FETCHES, latest_df, _OFFICE_DAY_KEY
    ) as responses_df:
        written = load_lines(
            warehouse,
            PARSED_BULLETINS,
            responses_df,
            text_feeds.warning_bulletins,
            _OFFICE_DAY_KEY,
        )
        history_df = warning_history.bulletins_to_history(written.read())
        return warehouse.replace_keys(
            WARNING_HISTORY, history_df, responses_df.select(*_OFFICE_DAY_KEY)
        )


def rebuild_summary(raw: RawLayer) -> None:
    """Rebuild the seasonal summary from the full warning history."""
    raw.warehouse.replace(
        SEASONAL_SUMMARY, warning_history.build_seasonal_summary(raw.warning_history())
    )


def warning_history_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Load daily warning bulletins into the history, with local times and codes mapped to labels.

    Each day is fetched more than once. The latest fetch replaces earlier ones to avoid double
    counting and is never overwritten by an older fetch. Returns the loaded rows.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse:
        return drop_lineage_columns(_load_bulletins(raw, runs).read())


def seasonal_warning_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the count of warning bulletins per year, month, season and warning type."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        rebuild_summary(raw)
    return warehouse.serve(SEASONAL_SUMMARY)


def warning_collection_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Load the bulletin history, rebuild the seasonal summary and publish them together.

    Returns the summary of both existing and newly loaded bulletins.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        _load_bulletins(raw, runs)
        rebuild_summary(raw)
    return warehouse.serve(SEASONAL_SUMMARY)


def warning_episodes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group bulletins into episodes from issue to lift, with their duration and highest level."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return warning_history.build_episodes(raw.warning_history())


def warnings_in_force_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_day: date | None = None,
) -> DataFrame:
    """Count the regions with an active warning per day and warning type, through ``run_day``.

    ``run_day`` defaults to the date of the latest bulletin load.
    """
    history_df = RawLayer.open(spark, source_dir, warehouse_dir).warning_history()
    run_day = run_day or get_latest_date(history_df, "data_key")
    return warning_history.count_daily_active_warnings(
        warning_history.build_episodes(history_df), run_day
    )


def heat_warning_verification(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_day: date | None = None,
) -> DataFrame:
    """Count heat warning hits, misses and false alarms per province and month.

    Only days covered by the warning history are evaluated: from the first bulletin of any type
    through the last, or through ``run_day`` if given.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return verification.score_heat_warnings(
        raw.warning_history(), raw.observations(), raw.stations(), run_day
    )


def approx_warned_regions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct region count for each warning type per month, per year and overall."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return warning_history.estimate_warned_regions(raw.warning_history())
