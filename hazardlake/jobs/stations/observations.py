"""Jobs that load weather stations and daily observations and build climate reports from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.loading import (
    load_lines,
    read_loaded_since,
    merge_into_stored,
    drop_lineage_columns,
)
from hazardlake.jobs.raw_layer import BY_RUN_DATE, OBSERVATIONS, STATIONS, RawLayer
from hazardlake.models.climate_groups import (
    compute_station_climates,
    with_climate_group,
)
from hazardlake.operators.keyed import upsert
from hazardlake.plans import observations
from hazardlake.runs import ALL_RUNS, RunRange, get_latest_date
from hazardlake.session import run_in_parallel
from hazardlake.sources import text_feeds
from hazardlake.storage import Folder, Table, Written

STATION_LISTS = Table("raw/station_lists", BY_RUN_DATE)
SAME_DAY_HISTORY = Table(
    "mart/same_day_history",
    (Folder("calendar_day", "tm_id", lambda day: day.substr(5, 4)),),
)


def _load_observations(raw: RawLayer, runs: RunRange) -> Written:
    responses_df = raw.source.responses(runs).accepted("daily_obs")
    written = load_lines(
        raw.warehouse, OBSERVATIONS, responses_df, text_feeds.daily_observations
    )
    return written.required()


def _merge_stations(raw: RawLayer, runs: RunRange) -> Written:
    responses_df = raw.source.responses(runs).accepted("station_list")
    written = load_lines(
        raw.warehouse, STATION_LISTS, responses_df, text_feeds.stations
    )
    merge_into_stored(
        raw.warehouse,
        STATIONS,
        raw.stations(),
        observations.get_latest_stations(
            read_loaded_since(raw.warehouse, STATION_LISTS, runs)
        ),
        lambda existing_df, updates_df: upsert(
            existing_df, updates_df, ["stn_id"], keep=["created_at"]
        ),
    )
    return written


def merge_same_day_history(raw: RawLayer, run_days: Sequence[date] | None) -> Written:
    """Upsert observations from all years that share a calendar day with one of ``run_days``.

    If ``run_days`` is ``None``, the latest load date is used.
    """
    observations_df = raw.observations()
    run_days = (
        [get_latest_date(observations_df, "data_key")] if run_days is None else run_days
    )
    history_df = observations.get_same_day_history(
        observations_df, raw.stations(), run_days
    )
    return raw.warehouse.merge(
        SAME_DAY_HISTORY,
        history_df,
        lambda existing_df, updates_df: upsert(
            existing_df, updates_df, observations.LOAD_KEY
        ),
    )


def daily_observations_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Append landed daily surface observations to the raw table, and return the appended rows.

    Fails if no valid line was read.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse:
        return drop_lineage_columns(_load_observations(raw, runs).read())


def weather_stations_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Upsert the landed station lists into the station table, preserving ``created_at``.

    Fails if no valid line was read. Returns the full table.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse:
        _merge_stations(raw, runs).required()
    return raw.stations()


def same_day_history_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert each station's observations for the calendar days in ``run_days``, across all years.

    ``run_days`` defaults to the latest load date. Stations are keyed by ID, so missing or duplicate
    names do not affect the merge. Fails if there is nothing to merge. Returns the full mart.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        merge_same_day_history(raw, run_days).required()
    return warehouse.serve(SAME_DAY_HISTORY)


def observation_collection_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Update the stations, observations and same-day history mart, and publish them together.

    The mart is updated for the date of the latest loaded run and the same day in previous years,
    using the latest station names. Falls back to the existing stations if there is no new station
    list, and fails if there are no observations. Returns the mart.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        _, written = run_in_parallel(
            spark,
            lambda: _merge_stations(raw, runs),
            lambda: _load_observations(raw, runs),
        )
        merge_same_day_history(
            raw, [get_latest_date(written.read(), "run_at")]
        ).required()
    return warehouse.serve(SAME_DAY_HISTORY)


def same_day_anomaly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each station's observations with the same day in prior years and flag record highs."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return observations.compute_same_day_anomalies(raw.observations())


def temperature_spells(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the heat waves, tropical night streaks and cold waves observed at each station."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return observations.temperature_spells(raw.observations())


def station_climate_groups(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    groups: int = 5,
) -> DataFrame:
    """Cluster stations into comparable groups by temperature and daily temperature range."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return with_climate_group(compute_station_climates(raw.observations()), groups)
