"""Rating curves: power-law models of river flow as a function of water level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, regr_intercept, regr_slope, when

MIN_POINTS = 30


def fit_rating_curves(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Fit ``flow = coefficient * water_level ** exponent`` and estimate the flow at danger level.

    Uses log-log least squares, which needs only one mergeable aggregate per gauge. Gauges with
    too few points, or with a constant level or flow, are excluded.
    """

    def is_non_constant(column: str) -> Column:
        return F.min(column) < F.max(column)

    log_level = log("water_level")
    log_flow = log("flow")
    danger_level = col("danger_level")
    danger_flow = when(
        danger_level > 0, col("coefficient") * F.pow(danger_level, "exponent")
    )
    return (
        readings.filter((col("water_level") > 0) & (col("flow") > 0))
        .groupBy("obs_id")
        .agg(
            count("*").alias("point_count"),
            exp(regr_intercept(log_flow, log_level)).alias("coefficient"),
            regr_slope(log_flow, log_level).alias("exponent"),
            (is_non_constant("water_level") & is_non_constant("flow")).alias(
                "determined"
            ),
        )
        .filter(col("determined") & (col("point_count") >= MIN_POINTS))
        .join(gauges, "obs_id")
        .withColumn("danger_flow", danger_flow)
        .select("obs_id", "point_count", "coefficient", "exponent", "danger_flow")
    )
