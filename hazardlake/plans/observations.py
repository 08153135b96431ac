"""Surface stations and their daily observations."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    length,
    max_by,
    struct,
    substring,
    when,
)

from hazardlake.functions.audit import audit_columns
from hazardlake.functions.codes import (
    has_temperatures,
    missing_as_null,
    missing_as_zero,
)
from hazardlake.functions.parsing import to_date
from hazardlake.operators.keyed import current_versions
from hazardlake.operators.ordered import consecutive_days_group_id
from hazardlake.operators.skew import lookup_join
from hazardlake.sources.records import with_pushdown_barrier
from hazardlake.sources.responses import LINEAGE_COLUMNS, RECORD_ORDER

# Conventional thresholds in Celsius, applied to the daily maximum for days and minimum for nights.
HOT_DAY_THRESHOLD_C = 33
TROPICAL_NIGHT_THRESHOLD_C = 25
COLD_NIGHT_THRESHOLD_C = -12
MIN_SPELL_DAYS = 2

TEMPERATURE_COLUMNS = ("ta_avg", "ta_min", "ta_max")
LOAD_KEY = ("stn_id", "tm_id", "data_key")


def _calendar_day() -> Column:
    return substring("tm_id", 5, 4)


def current_observations(observations: DataFrame) -> DataFrame:
    """Return the most recently loaded observation for each station and day."""
    return current_versions(observations, ["stn_id", "tm_id"], "data_key")


def get_dated_observations(observations: DataFrame) -> DataFrame:
    """Return current observations with ``tm_id`` parsed as ``obs_date``, dropping invalid dates."""
    obs_date = when(length("tm_id") == 8, to_date(col("tm_id")))
    parsed = current_observations(observations).withColumn("obs_date", obs_date)
    return with_pushdown_barrier(parsed, ["obs_date"]).dropna(subset=["obs_date"])


def get_latest_stations(station_records: DataFrame) -> DataFrame:
    """Return the latest record for each station, using its first-seen time as the creation time."""
    value_cols = [
        name
        for name in station_records.columns
        if name not in ("stn_id", *LINEAGE_COLUMNS)
    ]
    audit_cols = audit_columns("last_listed", "first_listed", "last_listed")
    return (
        station_records.groupBy("stn_id")
        .agg(
            max_by(struct(*value_cols), struct(*RECORD_ORDER)).alias("entry"),
            F.min("run_at").alias("first_listed"),
            F.max("run_at").alias("last_listed"),
        )
        .withColumns(audit_cols)
        .select("stn_id", "entry.*", *audit_cols)
    )


def get_same_day_history(
    observations: DataFrame, stations: DataFrame, run_days: Iterable[date]
) -> DataFrame:
    """Return all loads with complete temperatures on a run date's month and day, in any year.

    Missing wind, rain and snow values become zero; missing humidity becomes null.
    """
    matches_run_day = _calendar_day().isin(sorted({f"{day:%m%d}" for day in run_days}))
    complete = observations.filter(
        matches_run_day & has_temperatures(*TEMPERATURE_COLUMNS)
    )
    loads = complete.dropDuplicates(list(LOAD_KEY))
    station_names = stations.select("stn_id", "stn_ko")
    return lookup_join(loads, station_names, ["stn_id"], LOAD_KEY, "left").select(
        "stn_ko",
        "tm_id",
        *TEMPERATURE_COLUMNS,
        missing_as_zero("ws_max").alias("ws_max"),
        missing_as_null("hm_min").alias("hm_min"),
        missing_as_zero("rn_day").alias("rn_day"),
        missing_as_zero("sd_max").alias("sd_max"),
        "stn_id",
        "data_key",
    )


def compute_same_day_anomalies(observations: DataFrame) -> DataFrame:
    """Compute each station's temperature anomalies against the same calendar day in prior years.

    Each window partition has one row per year.
    """
    prior_years_window = (
        Window.partitionBy("stn_id", "calendar_day")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_dated_observations(observations)
        .filter(has_temperatures(*TEMPERATURE_COLUMNS))
        .withColumn("calendar_day", _calendar_day())
        .withColumns(
            {
                "prior_years": count("*").over(prior_years_window),
                "usual_avg": avg("ta_avg")
                .over(prior_years_window)
                .cast("decimal(9,4)"),
                "record_high": col("ta_max") > F.max("ta_max").over(prior_years_window),
            }
        )
        .select(
            "stn_id",
            "obs_date",
            "ta_avg",
            "prior_years",
            "usual_avg",
            (col("ta_avg") - col("usual_avg")).alias("anomaly"),
            "record_high",
        )
    )


def temperature_spells(observations: DataFrame) -> DataFrame:
    """Find each station's spells of consecutive hot days, tropical nights and cold nights.

    ``peak`` is the spell's most extreme temperature. A day with a missing temperature ends a spell.
    """
    high, low = (
        when(has_temperatures(name), col(name)) for name in ("ta_max", "ta_min")
    )
    extreme_temps = {
        "heat_wave": when(high >= HOT_DAY_THRESHOLD_C, high),
        "tropical_nights": when(low >= TROPICAL_NIGHT_THRESHOLD_C, low),
        "cold_wave": when(low <= COLD_NIGHT_THRESHOLD_C, low),
    }
    peak = when(col("kind") == "cold_wave", F.min("degrees")).otherwise(
        F.max("degrees")
    )
    return (
        get_dated_observations(observations)
        .withColumns(extreme_temps)
        .unpivot(["stn_id", "obs_date"], list(extreme_temps), "kind", "degrees")
        .dropna(subset=["degrees"])
        .withColumn("run", consecutive_days_group_id(["stn_id", "kind"], "obs_date"))
        .groupBy("stn_id", "kind", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("day_count"),
            peak.alias("peak"),
        )
        .filter(col("day_count") >= MIN_SPELL_DAYS)
        .drop("run")
    )
