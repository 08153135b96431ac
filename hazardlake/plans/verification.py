"""Verify forecasts and warnings against observations, and track forecast revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
)

from hazardlake.functions.codes import WARNING_TYPES, has_temperatures, region_province
from hazardlake.functions.periods import format_compact_date, day_of, is_on_hour
from hazardlake.operators.keyed import force_sort_merge_join
from hazardlake.plans.medium_range import MORNING_ISSUE_HOUR
from hazardlake.plans.observations import (
    HOT_DAY_THRESHOLD_C,
    current_observations,
    get_dated_observations,
)
from hazardlake.plans.warning_history import build_episodes, explode_warning_days

# Minimum rainfall that a station can measure, in millimetres.
WET_DAY_MM = 0.1
HEAT_WARNING = WARNING_TYPES["H"]
# A heat warning with no bulletin for longer than this is probably missing its lift bulletin.
RENEWAL_DAYS = 7


def _with_region(observations: DataFrame, stations: DataFrame) -> DataFrame:
    regions = stations.select("stn_id", col("fct_id").alias("reg_id")).dropna()
    return observations.join(regions, "stn_id")


def _get_forecast_period_observations(
    forecasts: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return current observations, with ``reg_id``, from the earliest forecast valid date onward.

    Observations span years and forecasts only weeks, so older rows are dropped before the shuffle.
    """
    first_day = forecasts.select(F.min("tm_ef").alias("first")).select(
        format_compact_date("first")
    )
    recent = observations.filter(col("tm_id") >= first_day.scalar())
    return _with_region(current_observations(recent), stations)


def forecast_pairs(
    temp_forecasts: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join medium-range maximum temperatures to observations from every station in the region.

    Both sides are deduplicated by key first, so repeated loads do not cause join fan-out.
    """
    forecasts = (
        temp_forecasts.dropna(subset=["tm_ef", "max_ta"])
        .groupBy("reg_id", "tm_fc", day_of("tm_ef").alias("valid_day"))
        .agg(F.max("max_ta").alias("forecast_max"))
        .withColumn("tm_id", format_compact_date("valid_day"))
    )
    observed = (
        _get_forecast_period_observations(temp_forecasts, observations, stations)
        .filter(has_temperatures("ta_max"))
        .select("stn_id", "reg_id", "tm_id", col("ta_max").alias("observed_max"))
    )
    return (
        force_sort_merge_join(forecasts)
        .join(observed, ["reg_id", "tm_id"])
        .withColumns(
            {
                "lead_days": datediff("valid_day", day_of("tm_fc")),
                "error": (col("forecast_max") - col("observed_max")).cast("double"),
            }
        )
    )


def score_forecasts(pairs: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per region and lead time."""
    error = col("error")
    total_error = F.sum("forecast_max") - F.sum("observed_max")
    return pairs.groupBy("reg_id", "lead_days").agg(
        count("*").alias("pair_count"),
        (total_error.cast("double") / count("*")).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def score_providers(pairs: DataFrame, provider_forecasts: DataFrame) -> DataFrame:
    """Compare agency and provider errors per lead time, on cases both forecast the same morning."""

    def absolute_error(forecast_column: str) -> Column:
        return F.round(
            F.abs(col(forecast_column).cast("double") - col("observed_max")), 4
        )

    provider_maxima = (
        provider_forecasts.dropna(subset=["max_temp_c"])
        .withColumnRenamed("forecast_date", "tm_id")
        .groupBy("reg_id", day_of("data_key").alias("issued"), "tm_id")
        .agg(F.max("max_temp_c").alias("provider_max"))
    )
    agency_error = absolute_error("forecast_max")
    provider_error = absolute_error("provider_max")
    return (
        pairs.filter(is_on_hour("tm_fc", MORNING_ISSUE_HOUR))
        .withColumn("issued", day_of("tm_fc"))
        .join(force_sort_merge_join(provider_maxima), ["reg_id", "issued", "tm_id"])
        .groupBy("lead_days")
        .agg(
            count("*").alias("case_count"),
            avg(agency_error).alias("agency_mae"),
            avg(provider_error).alias("provider_mae"),
            count_if(agency_error < provider_error).alias("agency_wins"),
            count_if(provider_error < agency_error).alias("provider_wins"),
        )
    )


def compute_rain_reliability(
    forecasts: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute observed rain frequency and Brier score per lead time and forecast probability.

    The daily probability is the maximum of an issue's half-day probabilities, and each station in
    the region counts as one case. Stations report dry days with their missing-value sentinel.
    """
    daily_probabilities = (
        forecasts.filter(col("rn_st").between(0, 100))
        .groupBy("reg_id", "tm_fc", day_of("tm_ef").alias("valid_day"))
        .agg(F.max("rn_st").alias("rain_chance"))
        .withColumn("tm_id", format_compact_date("valid_day"))
    )
    outcomes = (
        _get_forecast_period_observations(forecasts, observations, stations)
        .dropna(subset=["rn_day"])
        .groupBy("reg_id", "tm_id")
        .agg(
            count("*").alias("cases"),
            count_if(col("rn_day") >= WET_DAY_MM).alias("wet"),
        )
    )
    probability = col("rain_chance") / 100
    frequency = col("wet_share")
    return (
        force_sort_merge_join(daily_probabilities)
        .join(outcomes, ["reg_id", "tm_id"])
        .groupBy(
            datediff("valid_day", day_of("tm_fc")).alias("lead_days"), "rain_chance"
        )
        .agg(F.sum("cases").alias("case_count"), F.sum("wet").alias("wet_count"))
        .withColumn("wet_share", col("wet_count") / col("case_count"))
        .withColumn(
            "brier_score",
            frequency * (1 - probability) ** 2 + (1 - frequency) * probability**2,
        )
    )


def _get_heat_warning_days(history: DataFrame, last_day: date) -> DataFrame:
    """Return each region's heat warning days, flagged ``renewed`` if there is a recent bulletin."""
    bulletins = history.filter(col("wrn_id") == HEAT_WARNING)
    bulletin_days = bulletins.select("reg_id", day_of("tm_ef").alias("day")).distinct()
    covered_day = explode(sequence("day", date_add("day", RENEWAL_DAYS))).alias("day")
    renewed_days = bulletin_days.select(
        "reg_id", covered_day, lit(True).alias("renewed")
    ).distinct()
    warning_days = explode_warning_days(build_episodes(bulletins), last_day)
    return warning_days.join(renewed_days, ["reg_id", "day"], "left").fillna(
        {"renewed": False}
    )


def score_heat_warnings(
    history: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    last_day: date | None = None,
) -> DataFrame:
    """Count hits, misses and false alarms for each province and month with hot or warned days.

    A case is a region and day with an observation, within the date range of ``history``. It is hot
    if any station in the region was hot, and warned if a heat warning was active at any time that
    day. Days whose warning seems to be missing its lift bulletin count only as ``overdue_days``.
    """
    min_day, max_day = history.select(
        F.min(day_of("tm_ef")), F.max(day_of("tm_ef"))
    ).first()
    first_day = min_day or date.max
    last_day = last_day or max_day or date.max
    cases = (
        _with_region(get_dated_observations(observations), stations)
        .filter(
            has_temperatures("ta_max") & col("obs_date").between(first_day, last_day)
        )
        .groupBy("reg_id", col("obs_date").alias("day"))
        .agg((F.max("ta_max") >= HOT_DAY_THRESHOLD_C).alias("hot"))
    )
    hot = col("hot")
    warned = col("renewed")
    unwarned = isnull("renewed")
    hits, misses, false_alarms = map(
        count_if, (hot & warned, hot & unwarned, ~hot & warned)
    )
    return (
        cases.join(_get_heat_warning_days(history, last_day), ["reg_id", "day"], "left")
        .filter(hot | ~unwarned)
        .withColumn("doname", region_province(col("reg_id")))
        .groupBy("doname", trunc("day", "month").alias("month"))
        .agg(
            hits.alias("hits"),
            misses.alias("misses"),
            false_alarms.alias("false_alarms"),
            try_divide(hits, hits + misses).alias("detection_rate"),
            try_divide(false_alarms, hits + false_alarms).alias("false_alarm_ratio"),
            count_if(~warned).alias("overdue_days"),
        )
    )


def compute_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarize short-range temperature revisions across issues, per region and valid time.

    Each window partition has one row per issue that covers the valid time.
    """
    target_key = ["reg_id", "tm_ef"]
    previous_temp = lag("ta").over(Window.partitionBy(*target_key).orderBy("tm_fc"))
    return (
        forecasts.filter(has_temperatures("ta"))
        .groupBy(*target_key, "tm_fc")
        .agg(F.max(struct("data_key", "ta"))["ta"].alias("ta"))
        .withColumn("step", F.abs(col("ta").cast("bigint") - previous_temp))
        .groupBy(*target_key)
        .agg(
            count("*").alias("issue_count"),
            min_by("ta", "tm_fc").alias("first_ta"),
            max_by("ta", "tm_fc").alias("last_ta"),
            count_if(col("step") > 0).alias("revision_count"),
            F.max("step").alias("largest_step"),
        )
    )
