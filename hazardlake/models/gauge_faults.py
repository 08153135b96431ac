"""Distinguish sensor faults from floods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    median,
    signum,
    struct,
    try_divide,
    when,
)

from hazardlake.plans.readings import READING_KEY
from hazardlake.plans.registers import THRESHOLD_COLUMNS

# A jump must exceed both this multiple of the gauge's typical error and this many metres.
JUMP_SCORE_THRESHOLD = 8.0
MIN_JUMP_M = 0.5
# Gauges have centimetre resolution, which sets a lower bound on the typical error.
RESOLUTION_M = 0.01
# A changing level is harder to predict, so this fraction of the previous change adds to the error.
ERROR_PER_CHANGE = 0.1
# The model cannot explain a change across a data gap, so the error is scaled by this factor.
GAP_ERROR_FACTOR = 3.0
# A jump counts as reversed if a single step reverts more than this fraction of it.
REVERSAL_FRACTION = 0.75
# Any of these is evidence of a flood: this much rain nearby, neighbours rising by this fraction of
# the jump, or a gradual fall by this fraction of it.
FLOOD_RAIN_MM = 20.0
NEIGHBOUR_FRACTION = 0.25
FALL_FRACTION = 0.1
# Keeps the regression solvable for a gauge with no rain or no neighbours.
_RIDGE_PENALTY = 1e-3


def _with_residual(readings: DataFrame) -> DataFrame:
    """Add the residual of a per-gauge ridge regression of rise on rainfall and neighbour rise."""
    gauge_window = Window.partitionBy("obs_id")
    rise = col("rise")
    predictors = (col("rain_before"), col("neighbour_rise"))
    rain, neighbour_rise = (
        when(rise.isNotNull(), predictor) for predictor in predictors
    )
    rr, rn, nn, ry, ny = map(col, ("rr", "rn", "nn", "ry", "ny"))
    fitted = try_divide(
        (ry * nn - ny * rn) * rain + (ny * rr - ry * rn) * neighbour_rise,
        rr * nn - rn * rn,
    )
    return readings.withColumns(
        {
            "rr": F.sum(rain * rain).over(gauge_window) + _RIDGE_PENALTY,
            "rn": F.sum(rain * neighbour_rise).over(gauge_window),
            "nn": F.sum(neighbour_rise * neighbour_rise).over(gauge_window)
            + _RIDGE_PENALTY,
            "ry": F.sum(rain * rise).over(gauge_window),
            "ny": F.sum(neighbour_rise * rise).over(gauge_window),
        }
    ).select(*readings.columns, (rise - fitted).alias("residual"))


def _with_segments(readings: DataFrame) -> DataFrame:
    """Add ``fault_score`` and number each gauge's segments, splitting at jumps and reversals.

    After a data gap there is no daily rise, so the whole ``change`` is used as the residual. A
    gauge's first change is measured from its median. ``departs`` flags jumps that move away from
    the median.
    """
    gauge_window = Window.partitionBy("obs_id")
    history_window = gauge_window.orderBy("obs_date")
    level = col("water_level")
    change = col("change")
    residual = col("residual")
    typical_error = greatest(
        median(F.abs(residual)).over(gauge_window), lit(RESOLUTION_M)
    )
    gap_factor = when(isnull("rise"), GAP_ERROR_FACTOR).otherwise(1.0)
    volatility_error = ERROR_PER_CHANGE * coalesce(
        F.abs(lag(change).over(history_window)), lit(0.0)
    )
    unexplained_change = least(F.abs(residual), change * signum(residual))
    is_jump = (F.abs("fault_score") > JUMP_SCORE_THRESHOLD) & (
        unexplained_change > MIN_JUMP_M
    )
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    last_jump = last(when(col("departs"), change), ignorenulls=True).over(
        preceding_window
    )
    is_reversal = (-change / last_jump > REVERSAL_FRACTION).eqNullSafe(True)
    is_diverging = F.abs(level - col("median")) > F.abs(level - change - col("median"))
    return (
        readings.withColumns(
            {"median": median(level).over(gauge_window), "usual_error": typical_error}
        )
        .withColumn(
            "change", level - coalesce(lag(level).over(history_window), "median")
        )
        .withColumn("residual", coalesce(residual, change))
        .withColumn(
            "fault_score",
            residual / (gap_factor * col("usual_error") + volatility_error),
        )
        .withColumn("departs", is_jump & is_diverging)
        .withColumn("stretch", count_if(is_jump | is_reversal).over(history_window))
    )


def _classify_segments(readings: DataFrame) -> DataFrame:
    """Flag whether each segment that jumps away from the median is ``faulty`` or ``doubtful``."""
    history_window = Window.partitionBy("obs_id").orderBy("obs_date")
    segment_window = Window.partitionBy("obs_id", "stretch").orderBy("obs_date")
    segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = col("water_level")
    jump = col("start.change")
    next_level = col("after")
    has_cause = (col("heaviest_rain") >= FLOOD_RAIN_MM) | (
        col("greatest_rise") >= NEIGHBOUR_FRACTION * col("change")
    )
    start = struct(level, "change", "residual", "departs", has_cause.alias("has_cause"))
    readings = readings.withColumn(
        "after", lead(level).over(history_window)
    ).withColumns(
        {
            "start": first(start).over(segment_window),
            "length": count("*").over(segment_window),
            "peak": F.max(level).over(segment_window),
            "last": last(level).over(segment_window),
            "after": last("after").over(segment_window),
        }
    )
    reversal_ratios = (
        try_divide(col(name) - next_level, jump)
        for name in ("last", "start.water_level")
    )
    is_reversed = (least(*reversal_ratios) > REVERSAL_FRACTION).eqNullSafe(True)
    has_receded = col("peak") - least("last", next_level) >= FALL_FRACTION * jump
    is_departure = col("start.departs")
    is_corroborated = col("start.has_cause") & (jump > 0)
    is_faulty = is_departure & is_reversed & ((col("length") == 1) | ~is_corroborated)
    is_suspect = (
        is_departure & (jump > 0) & ~(is_reversed | is_corroborated | has_receded)
    )
    offset = when(is_faulty | is_suspect, col("start.residual")).otherwise(
        col("residual")
    )
    return readings.withColumns(
        {"faulty": is_faulty, "doubtful": is_suspect, "expected_level": level - offset}
    )


def classify_levels(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to every level that reaches a threshold or shows an unexplained jump.

    Each gauge's daily rise is regressed on nearby rainfall and its neighbours' rise. A jump is a
    change far beyond that fit, and is a flood only if corroborated by heavy rain, rising neighbours
    or a gradual fall. Floods recede over days, so levels between an uncorroborated jump and a
    single-step reversal are a 'fault', as is any single-reading spike. Levels after an uncorroborated
    jump that has neither receded nor reversed are 'suspect'. Any other level at or above a threshold
    is a 'flood'. ``false_danger`` flags readings that reach the danger level only due to a fault.
    """
    level, expected_level, danger_level = map(
        col, ("water_level", "expected_level", "danger_level")
    )
    reaches_threshold = level >= least(*THRESHOLD_COLUMNS)
    verdict = (
        when(col("faulty"), "fault")
        .when(col("doubtful") & (reaches_threshold | col("departs")), "suspect")
        .when(reaches_threshold, "flood")
    )
    false_danger = (
        col("faulty") & (level >= danger_level) & (expected_level < danger_level)
    )
    return (
        _classify_segments(_with_segments(_with_residual(readings)))
        .join(gauges, "obs_id")
        .select(
            *READING_KEY,
            "rel_river",
            level,
            expected_level,
            "fault_score",
            verdict.alias("verdict"),
            false_danger.eqNullSafe(True).alias("false_danger"),
        )
        .dropna(subset=["verdict"])
    )


def drop_faulty_levels(levels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop levels classified as 'fault'. Suspect levels are kept because they may be real floods."""
    return levels.join(
        verdicts.filter("verdict = 'fault'"), list(READING_KEY), "left_anti"
    )
