"""Next-day river level prediction using linear regression."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hazardlake.functions.parsing import finite_or_null
from hazardlake.session import checkpoint


def _fit_least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Solve the normal equations from a single aggregation. Empty input gives zero weights."""
    sums = df.agg(
        *(F.sum(a * b) for a in features for b in (*features, target))
    ).first()
    moments = np.array(sums, dtype=float).reshape(len(features), -1)
    if not np.isfinite(moments).all():
        return [0.0] * len(features)
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=None)[0].tolist()


def predict_levels(daily_features: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on days before ``cutoff_date`` and predict levels one day ahead from that date on.

    The daily change is modelled as linear in the previous change, the deviation from the gauge's
    usual level and nearby rainfall. All gauges share one model, so a new gauge needs no training
    history of its own.
    """
    previous = col("previous_level")
    features = [
        lit(1.0),
        previous - col("earlier_level"),
        previous - col("usual_level"),
        col("rain_before"),
    ]
    samples = checkpoint(daily_features.filter(previous.isNotNull()).drop("tile"))
    training = samples.filter(col("obs_date") < cutoff_date)
    weights = _fit_least_squares(training, features, col("water_level") - previous)
    predicted = sum(
        (weight * feature for weight, feature in zip(weights, features)), previous
    )
    return samples.filter(col("obs_date") >= cutoff_date).select(
        "obs_id",
        "obs_date",
        "previous_level",
        "water_level",
        coalesce(finite_or_null(predicted), previous).alias("predicted_level"),
    )
