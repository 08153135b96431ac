"""Compare river levels with gauge thresholds.

``readings`` always has one row per gauge and day, and ``gauges`` contains river gauges only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    desc,
    get,
    least,
    min_by,
    month,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
)

from hazardlake.operators.keyed import top_per_key
from hazardlake.operators.ordered import consecutive_days_group_id
from hazardlake.plans.registers import THRESHOLD_COLUMNS

# Severity quantiles to report. Their relative rank error is 1 / QUANTILE_ACCURACY.
SEVERITY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000
# The only gauge register columns that the summary and detail outputs need.
GAUGE_OUTPUT_COLUMNS = (
    "obs_id",
    "obs_name",
    "rel_river",
    "lat",
    "lon",
    *THRESHOLD_COLUMNS,
)


def level_ratio() -> Column:
    """Return piecewise linear severity: 0.2 at attention, 0.5 at warning, 0.8 at danger level.

    The result is unbounded at both ends, and null where the thresholds cause division by zero.
    """
    level = col("water_level")
    attention, warning, danger = map(col, THRESHOLD_COLUMNS)
    return (
        when(level <= attention, try_divide(0.2 * level, attention))
        .when(
            level <= warning,
            0.2 + try_divide(0.3 * (level - attention), warning - attention),
        )
        .when(
            level <= danger, 0.5 + try_divide(0.3 * (level - warning), danger - warning)
        )
        .otherwise(0.8 + try_divide(0.2 * (level - danger), danger))
    )


def _levels(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    levels = readings.select("obs_id", "obs_date", "water_level").dropna(
        subset=["water_level"]
    )
    return levels.join(gauges, "obs_id")


def _stage_counts() -> list[Column]:
    """Count readings per stage, including higher stages even if thresholds are out of order."""
    level = col("water_level")
    return [
        count_if(level >= least(*THRESHOLD_COLUMNS)).alias("attn_count"),
        count_if(level >= least("warn_level", "danger_level")).alias("warn_count"),
        count_if(level >= col("danger_level")).alias("danger_count"),
    ]


def summarize_levels(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Count gauges at or above each stage per day and basin, omitting groups with no exceedance."""
    exceedances = _levels(readings, gauges).filter(
        col("water_level") >= least(*THRESHOLD_COLUMNS)
    )
    return exceedances.groupBy("obs_date", "rel_river").agg(*_stage_counts())


def summarize_levels_with_peaks(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Extend ``summarize_levels`` with ``max_ratio``, the peak severity per day and basin."""
    has_all_thresholds = array_size(array_compact(array(*THRESHOLD_COLUMNS))) == len(
        THRESHOLD_COLUMNS
    )
    return (
        _levels(readings, gauges)
        .groupBy("obs_date", "rel_river")
        .agg(
            *_stage_counts(),
            F.max(when(has_all_thresholds, level_ratio())).alias("max_ratio"),
        )
        .filter(col("attn_count") > 0)
    )


def build_level_detail(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Return water levels with coordinates and severity for gauges with all three thresholds."""
    return _levels(readings, gauges.dropna(subset=THRESHOLD_COLUMNS)).select(
        "obs_date",
        "obs_id",
        "obs_name",
        "rel_river",
        "lat",
        "lon",
        "water_level",
        level_ratio().alias("level_ratio"),
    )


def high_water_episodes(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Group each gauge's consecutive days at or above its attention level into episodes."""
    level = col("water_level")
    return (
        _levels(readings, gauges)
        .filter(level >= col("attn_level"))
        .withColumn("run", consecutive_days_group_id(["obs_id"], "obs_date"))
        .groupBy("obs_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("day_count"),
            any_value("rel_river").alias("rel_river"),
            F.max(level).alias("peak_level"),
            min_by("obs_date", struct(-level, "obs_date")).alias("peak_date"),
            count_if(level >= col("danger_level")).alias("danger_days"),
        )
        .drop("run")
    )


def rank_gauges_by_severity(detail: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` gauges by peak severity for each basin and month."""
    peaks = (
        detail.dropna(subset=["rel_river"])
        .groupBy(
            "rel_river", trunc("obs_date", "month").alias("month"), "obs_id", "obs_name"
        )
        .agg(F.round(F.max("level_ratio"), 9).alias("peak_ratio"))
        .dropna(subset=["peak_ratio"])
    )
    order_by = [desc("peak_ratio"), "obs_id"]
    return top_per_key(peaks, ["rel_river", "month"], order_by, top_n, "place").select(
        "rel_river", "month", "place", "obs_id", "obs_name", "peak_ratio"
    )


def compute_severity_quantiles(detail: DataFrame) -> DataFrame:
    """Approximate severity quantiles per basin and calendar month using mergeable sketches."""
    quantiles = percentile_approx(
        "level_ratio", [*SEVERITY_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        detail.groupBy("rel_river", month("obs_date").alias("month"))
        .agg(count("level_ratio").alias("value_count"), quantiles.alias("estimates"))
        .filter(col("value_count") > 0)
        .withColumns(
            {name: get("estimates", i) for i, name in enumerate(SEVERITY_QUANTILES)}
        )
        .drop("estimates")
    )
