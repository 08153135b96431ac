"""Short-range forecasts for the dashboards.

``region_lists`` contains the short-range region list for each run, identified by ``data_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, when, year

from hazardlake.functions.audit import audit_columns
from hazardlake.functions.codes import (
    MISSING_TEMPERATURE,
    has_temperatures,
    region_province,
)
from hazardlake.operators.keyed import first_per_key
from hazardlake.operators.skew import lookup_join
from hazardlake.plans import provinces

# Sentinel end year for regions that are still active.
OPEN_END_YEAR = 2100
# This town shares its name with a city and must not be mapped to that city's location.
DUPLICATE_NAME_TOWN_ID = "11B20702"

MART_KEY = ("reg_id", "tm_fc", "tm_ef", "data_key")
_FORECAST_COLUMNS = ("ta", "rn_st", "wf_pre_cd", "wf_info")


def filter_active_entries(region_lists: DataFrame) -> DataFrame:
    """Return region list entries with open-ended validity."""
    return region_lists.filter(year("tm_ed") == OPEN_END_YEAR)


def with_temperature(forecasts: DataFrame) -> DataFrame:
    """Return forecasts whose temperature is neither null nor the missing-value sentinel."""
    return forecasts.filter(has_temperatures("ta"))


def get_latest_town_forecasts(
    forecasts: DataFrame, region_lists: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the latest run's forecasts for towns with a map code, keeping null temperatures."""
    is_latest_run = col("data_key") == region_lists.select(F.max("data_key")).scalar()
    iso_codes = provinces.get_sheet_entries(mappings, provinces.ISO_SHEET)
    towns = lookup_join(
        region_lists.filter(is_latest_run), iso_codes, ["reg_name"], ["reg_id"]
    )
    town_lookup = towns.select(
        "reg_id", "region_name", "reg_name", col("code").alias("iso_3166_code")
    )
    latest = forecasts.filter(
        is_latest_run & ~col("ta").eqNullSafe(MISSING_TEMPERATURE)
    )
    forecast_columns = ["tm_fc", "tm_ef", *_FORECAST_COLUMNS, "data_key"]
    return lookup_join(latest, town_lookup, ["reg_id"], forecast_columns).select(
        *town_lookup.columns, *forecast_columns
    )


def filter_earliest_valid_time(forecasts: DataFrame) -> DataFrame:
    """Select town forecasts at the earliest valid time, then exclude the duplicate-name town."""
    earliest = forecasts.select(F.min("tm_ef")).scalar()
    return forecasts.filter(
        (col("tm_ef") == earliest) & (col("reg_id") != DUPLICATE_NAME_TOWN_ID)
    )


def _build_region_lookup(
    region_lists: DataFrame, mappings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum name, province and map code for each region and list (``keys``)."""
    names = region_lists.groupBy(*keys).agg(F.min("reg_name").alias("reg_name"))
    town_codes = provinces.build_map_code_lookup(mappings, key="reg_name")
    reg_id = col("reg_id")
    return provinces.with_map_code(names, "reg_name", town_codes, "code").select(
        *names.columns,
        region_province(reg_id).alias("doname"),
        when(reg_id != DUPLICATE_NAME_TOWN_ID, col("code")).alias("iso_3166_code"),
    )


def build_mart_rows(
    forecasts: DataFrame,
    region_lists: DataFrame,
    mappings: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Build one row per region, issue time, valid time and run, with province and map code.

    Forecasts join to region lists on ``reg_id``, ``data_key`` and ``extra_keys``. Conflicts are
    resolved deterministically by keeping the first row ordered by name, then by forecast values.
    Both sides are deduplicated before the join to avoid fan-out.
    """
    join_keys = ["reg_id", "data_key", *extra_keys]
    value_order = [*map(asc_nulls_last, _FORECAST_COLUMNS)]
    deduplicated = first_per_key(
        with_temperature(forecasts), [*MART_KEY, *extra_keys], value_order
    )
    enriched = deduplicated.join(
        _build_region_lookup(region_lists, mappings, join_keys), join_keys
    )
    if extra_keys:
        enriched = first_per_key(
            enriched, MART_KEY, [asc_nulls_last("reg_name"), *value_order]
        )
    return enriched.select(
        "reg_id",
        "doname",
        "reg_name",
        "tm_fc",
        "tm_ef",
        *_FORECAST_COLUMNS,
        "iso_3166_code",
        "data_key",
    ).withColumns(audit_columns("data_key", "tm_fc"))


def newest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per region and valid time, breaking ties by highest values."""
    order_by = [*map(desc, ("tm_fc", "data_key", *_FORECAST_COLUMNS))]
    return first_per_key(forecasts, ["reg_id", "tm_ef"], order_by).select(
        "reg_id", "tm_ef", "tm_fc", *_FORECAST_COLUMNS, "data_key"
    )
