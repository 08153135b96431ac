"""Rainfall marts and reports, and the province aliases that they depend on."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from hazardlake.jobs.gauges.collection import (
    MonthPartitions,
    collect_gauges,
    outdated_months,
)
from hazardlake.jobs.raw_layer import BY_READING_MONTH, RAINFALL, RawLayer
from hazardlake.plans import provinces, rainfall, spatial
from hazardlake.runs import RunRange, get_backfill_range
from hazardlake.sources.csv_files import read_csv
from hazardlake.sources.tables import SCHEMAS
from hazardlake.storage import Table

PROVINCE_ALIASES = Table("raw/province_aliases")
REPORTING_GAUGES = Table("mart/reporting_rain_gauges")
LOCAL_SUMMARY = Table("mart/rainfall_local_summary", BY_READING_MONTH)
DAY_OVER_DAY = Table("mart/rainfall_day_over_day", BY_READING_MONTH)


def _reporting_gauges(raw: RawLayer) -> DataFrame:
    """Materialize the gauges used in the averages, which also gives Spark accurate size stats."""
    aliases = raw.warehouse.read_or(
        PROVINCE_ALIASES, provinces.build_alias_lookup(raw.mappings())
    )
    map_codes = provinces.build_map_code_lookup(raw.mappings())
    gauges = rainfall.select_reporting_gauges(raw.gauges(RAINFALL), aliases, map_codes)
    return raw.warehouse.replace(REPORTING_GAUGES, gauges).read()


def _local_summary(raw: RawLayer) -> DataFrame:
    return rainfall.summarize_by_area(raw.readings(RAINFALL), _reporting_gauges(raw))


def rebuild_marts(raw: RawLayer) -> None:
    """Run a full refresh of both rainfall marts."""
    summary = raw.warehouse.replace(LOCAL_SUMMARY, _local_summary(raw)).read()
    raw.warehouse.replace(DAY_OVER_DAY, rainfall.compare_day_over_day(summary))


def _refresh_day_over_day(months: MonthPartitions) -> None:
    """Rebuild the stale months and any following months whose lag values depend on them."""
    if months.all:
        months.replace(
            DAY_OVER_DAY, rainfall.compare_day_over_day(months.read(LOCAL_SUMMARY))
        )
        return
    month_ends = rainfall.get_month_end_rows(
        months.warehouse.read(LOCAL_SUMMARY, with_folders=True)
    )
    next_months = month_ends.filter(col("month").isin(months.names)).select(
        collect_set("next_month")
    )
    months = replace(months, names=[*months.names, *next_months.first()[0]])
    lookback_rows = month_ends.filter(~col("month").isin(months.names)).drop(
        "month", "next_month"
    )
    day_over_day = rainfall.compare_day_over_day(
        months.read(LOCAL_SUMMARY).unionByName(lookback_rows)
    )
    months.replace(
        DAY_OVER_DAY,
        day_over_day.filter(BY_READING_MONTH[0].value().isin(months.names)),
    )


def rainfall_local_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Average daily rainfall per basin and province.

    Sparsely gauged parts of a large basin are excluded.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        warehouse.replace(LOCAL_SUMMARY, _local_summary(raw))
    return warehouse.serve(LOCAL_SUMMARY)


def rainfall_day_over_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute average rainfall per basin and province, with its previous value and the change."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        warehouse.replace(
            DAY_OVER_DAY, rainfall.compare_day_over_day(_local_summary(raw))
        )
    return warehouse.serve(DAY_OVER_DAY).drop("iso_code")


def rainfall_collection_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_at: datetime | None = None,
    since: datetime | None = None,
    years: tuple[int, int] | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Run the rainfall pipeline, committing the register, readings, aliases and marts together.

    Reads responses up to ``run_at``. From those fetched at or after ``since``, loads month-to-date
    readings, or backfills ``years`` if given. Both marts are rebuilt only for months whose readings
    changed, or in full if the reporting gauges changed. Returns regional rainfall for ``run_day``,
    which defaults to the date of ``run_at``, falling back to the date of the latest response.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    runs = RunRange(since, run_at)
    run_day = run_day or raw.source.run_day(runs)
    with raw.warehouse as warehouse:
        collect_gauges(
            raw, RAINFALL, runs, years and get_backfill_range(*years, run_day)
        )
        warehouse.replace(
            PROVINCE_ALIASES, provinces.build_alias_lookup(raw.mappings())
        )
        gauges = _reporting_gauges(raw)
        with outdated_months(
            warehouse, RAINFALL, gauges, LOCAL_SUMMARY, DAY_OVER_DAY
        ) as months:
            readings = months.read(RAINFALL.table)
            months.replace(LOCAL_SUMMARY, rainfall.summarize_by_area(readings, gauges))
            _refresh_day_over_day(months)
    warehouse.serve(LOCAL_SUMMARY)
    return warehouse.serve(DAY_OVER_DAY).filter(col("obs_date") == run_day)


def province_mapping_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    sheet_csv: str | None = None,
) -> DataFrame:
    """Reload province aliases from the mapping spreadsheet; report how address spellings resolve.

    ``sheet_csv`` is the path to a CSV export of the sheets to read instead of ``region_mappings``.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    if sheet_csv is None:
        mappings = raw.mappings()
    else:
        mappings = read_csv(spark, sheet_csv, SCHEMAS["region_mappings"])
    with raw.warehouse as warehouse:
        aliases = warehouse.replace(
            PROVINCE_ALIASES, provinces.build_alias_lookup(mappings)
        ).read()
    return provinces.build_spelling_report(
        raw.gauges(RAINFALL), aliases, provinces.build_map_code_lookup(mappings)
    )


def rainfall_rolling_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute rolling 3-, 7- and 90-day rainfall per gauge for flood and drought monitoring."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return rainfall.compute_rolling_totals(raw.registered_readings(RAINFALL))


def rainfall_gap_fill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing daily rainfall from gauges within 30 km, so outages do not read as dry days.

    Uses inverse-square distance weighting. Days with no gauge in range get no estimate.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return spatial.impute_missing_rainfall(
        raw.registered_readings(RAINFALL), raw.gauges(RAINFALL)
    )


def heavy_rain_clusters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster each day's gauges with 80 mm or more into storm areas (single linkage, 15 km)."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return spatial.find_storm_areas(raw.readings(RAINFALL), raw.gauges(RAINFALL))
