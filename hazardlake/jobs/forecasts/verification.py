"""Evaluate forecasts against observations and against each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.raw_layer import RawLayer
from hazardlake.models.forecast_bias import correct_forecast_bias
from hazardlake.plans import verification
from hazardlake.sources import json_feeds


def _pairs(raw: RawLayer) -> DataFrame:
    return verification.forecast_pairs(
        raw.medium_temps(), raw.observations(), raw.stations()
    )


def medium_forecast_verification(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score medium-range maximum temperatures against observations, per region and lead time."""
    return verification.score_forecasts(
        _pairs(RawLayer.open(spark, source_dir, warehouse_dir))
    )


def provider_accuracy(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the providers' daily maximum temperature accuracy at each lead time."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    provider_forecasts = json_feeds.parse_provider_forecasts(
        raw.source.responses().accepted("provider_forecast")
    )
    return verification.score_providers(_pairs(raw), provider_forecasts)


def rain_chance_reliability(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the observed rain frequency per forecast rain probability and lead time."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return verification.compute_rain_reliability(
        raw.short_forecasts(), raw.observations(), raw.stations()
    )


def short_forecast_revisions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute temperature revisions between successive forecasts, per region and valid time."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return verification.compute_forecast_revisions(raw.short_forecasts())


def forecast_bias_correction(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date,
) -> DataFrame:
    """Bias-correct forecast highs valid from ``first_day`` using each station's past errors."""
    return correct_forecast_bias(
        _pairs(RawLayer.open(spark, source_dir, warehouse_dir)), first_day
    )
