"""Bias correction of medium-range maximum temperature forecasts from each station's past errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, var_samp

from hazardlake.session import checkpoint


def correct_forecast_bias(forecast_pairs: DataFrame, cutoff_date: date) -> DataFrame:
    """Correct forecasts valid on or after ``cutoff_date`` using biases fitted on earlier days.

    A station's bias is its mean error, shrunk towards the all-station mean according to its sampling
    variance (an empirical Bayes estimate). All forecasts for one day share the same observation, so
    sample size is counted in days rather than pairs. Unseen stations get the global correction.
    """
    forecast_pairs = checkpoint(
        forecast_pairs.select(
            "stn_id", "tm_fc", "valid_day", "forecast_max", "observed_max", "error"
        )
    )
    station_stats = (
        forecast_pairs.filter(col("valid_day") < cutoff_date)
        .groupBy("stn_id", "valid_day")
        .agg(avg("error").alias("error"))
        .groupBy("stn_id")
        .agg(
            avg("error").alias("bias"),
            var_samp("error").alias("noise"),
            count("*").alias("days"),
        )
    )
    summary = station_stats.agg(
        avg("bias"), var_samp("bias"), avg("noise"), avg(1 / col("days"))
    ).first()
    global_bias, bias_variance, noise_variance, mean_inverse_days = (
        value or 0.0 for value in summary
    )
    prior_variance = lit(max(bias_variance - noise_variance * mean_inverse_days, 0.0))
    station_weight = try_divide(
        prior_variance, prior_variance + noise_variance / col("days")
    )
    correction = global_bias + coalesce(
        station_weight * (col("bias") - global_bias), lit(0.0)
    )
    return (
        forecast_pairs.filter(col("valid_day") >= cutoff_date)
        .join(station_stats, "stn_id", "left")
        .withColumn("corrected_max", col("forecast_max") - correction)
        .drop("error", "bias", "noise", "days")
    )
