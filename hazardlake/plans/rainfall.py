"""Rainfall by region and over time.

``readings`` always has one row per gauge and day, and ``gauges`` contains only rain gauges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    sequence,
    unix_date,
)

from hazardlake.operators.keyed import first_per_key, force_sort_merge_join
from hazardlake.plans import provinces

# In basins with at least this many gauges, a province needs MIN_PROVINCE_GAUGES to be reported.
LARGE_BASIN_GAUGES = 20
MIN_PROVINCE_GAUGES = 3
ROLLING_DAYS = (3, 7, 90)

_AREA_KEY = ("rel_river", "sido")


def select_reporting_gauges(
    gauges: DataFrame, alias_lookup: DataFrame, code_lookup: DataFrame
) -> DataFrame:
    """Select gauges whose basin and province have enough coverage to average, and add map codes.

    Coverage is counted by the raw province name in the address, but gauges are joined on the
    standard name. A province is therefore included only if enough addresses use its standard name.
    """
    located_gauges = provinces.with_raw_province(gauges.dropna(subset=["rel_river"]))
    spelling_counts = located_gauges.groupBy(
        "rel_river", col("raw_sido").alias("sido")
    ).count()
    basin_counts = spelling_counts.groupBy("rel_river").agg(
        F.sum("count").alias("basin_count")
    )
    covered_areas = spelling_counts.join(basin_counts, "rel_river").filter(
        (col("count") >= MIN_PROVINCE_GAUGES)
        | (col("basin_count") < LARGE_BASIN_GAUGES)
    )
    standardized = provinces.with_standard_province(located_gauges, alias_lookup)
    reporting_gauges = standardized.join(
        covered_areas, list(_AREA_KEY), "left_semi"
    ).select("obs_id", *_AREA_KEY)
    return provinces.with_map_code(reporting_gauges, "sido", code_lookup, "iso_code")


def summarize_by_area(readings: DataFrame, reporting_gauges: DataFrame) -> DataFrame:
    """Compute the mean rainfall of ``reporting_gauges`` per day, basin and province."""
    return (
        readings.join(reporting_gauges, "obs_id")
        .groupBy("obs_date", *_AREA_KEY, "iso_code")
        .agg(avg("rainfall").alias("avg_rainfall"))
        .select("obs_date", *_AREA_KEY, "avg_rainfall", "iso_code")
    )


def _round_to_two_decimals(mean_col: str) -> Column:
    """Round half away from zero, even if floating-point summation left the value slightly short."""
    return F.round(col(mean_col) * (1 + 1e-12), 2)


def compare_day_over_day(summary: DataFrame) -> DataFrame:
    """Compare each daily mean with the area's previous one, regardless of gaps between dates."""
    previous_mean = lag("today").over(
        Window.partitionBy(*_AREA_KEY).orderBy("obs_date")
    )
    return (
        summary.select(
            "obs_date",
            *_AREA_KEY,
            "iso_code",
            _round_to_two_decimals("avg_rainfall").alias("today"),
        )
        .withColumn("yesterday", previous_mean)
        .withColumn("diff", F.round(col("today") - col("yesterday"), 2))
    )


def get_month_end_rows(summary: DataFrame) -> DataFrame:
    """Return the last row per area and ``month``; ``next_month`` is its next month with data."""
    month_ends = first_per_key(summary, [*_AREA_KEY, "month"], [desc("obs_date")])
    area_window = Window.partitionBy(*_AREA_KEY).orderBy("obs_date")
    return month_ends.withColumn("next_month", lead("month").over(area_window))


def find_missing_days(readings: DataFrame) -> DataFrame:
    """Find dates with no rainfall value between each gauge's first and last reading, inclusive."""
    next_date = lead("obs_date").over(Window.partitionBy("obs_id").orderBy("obs_date"))
    gap_start = date_add("obs_date", col("rainfall").isNotNull().cast("int"))
    gap_end = coalesce(date_sub(next_date, 1), "obs_date")
    gaps = readings.select("obs_id", gap_start.alias("first"), gap_end.alias("last"))
    gaps = gaps.filter("first <= last")
    return gaps.select("obs_id", explode(sequence("first", "last")).alias("obs_date"))


def _trailing_days_window(days: int) -> WindowSpec:
    return Window.partitionBy("obs_id").orderBy("day_no").rangeBetween(1 - days, 0)


def compute_rolling_totals(readings: DataFrame) -> DataFrame:
    """Sum each gauge's rainfall over trailing calendar-day windows, ignoring missing values."""
    max_days = max(ROLLING_DAYS)
    return readings.withColumn("day_no", unix_date("obs_date")).select(
        "obs_id",
        "obs_date",
        *(
            F.sum("rainfall").over(_trailing_days_window(days)).alias(f"rain_{days}d")
            for days in ROLLING_DAYS
        ),
        count("rainfall")
        .over(_trailing_days_window(max_days))
        .alias(f"days_{max_days}d"),
    )


def with_antecedent_rainfall(
    episodes: DataFrame, neighbours: DataFrame, readings: DataFrame, days: int = 3
) -> DataFrame:
    """Add the neighbouring rain gauge's total rainfall to each high-water episode.

    The total covers ``days`` days, up to and including the episode's start date.
    ``neighbours`` has at most one ``rain_obs_id`` and ``distance_km`` per river gauge.
    """
    episode_starts = episodes.select("obs_id", "start_date", "peak_level")
    episode_gauges = episode_starts.join(neighbours, "obs_id", "left")
    lookback_dates = sequence(date_sub("start_date", days - 1), "start_date")
    period_key = ["rain_obs_id", "start_date"]
    total_col = f"rain_{days}d"
    rain_readings = readings.select(
        col("obs_id").alias("rain_obs_id"), "obs_date", "rainfall"
    )
    totals = (
        episode_gauges.select(*period_key)
        .distinct()
        .withColumn("obs_date", explode(lookback_dates))
        .join(force_sort_merge_join(rain_readings), ["rain_obs_id", "obs_date"])
        .groupBy(*period_key)
        .agg(F.sum("rainfall").alias(total_col))
    )
    return episode_gauges.join(totals, period_key, "left").select(
        *episode_gauges.columns, total_col
    )
