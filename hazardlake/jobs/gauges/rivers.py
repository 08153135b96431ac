"""River level marts, reports and models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.gauges.collection import collect_gauges, outdated_months
from hazardlake.jobs.raw_layer import BY_READING_MONTH, RAINFALL, WATER_LEVEL, RawLayer
from hazardlake.models import gauge_faults
from hazardlake.models.catchments import (
    build_daily_level_features,
    with_neighbourhood_features,
)
from hazardlake.models.next_day_level import predict_levels
from hazardlake.models.rating_curves import fit_rating_curves
from hazardlake.plans import rainfall, rivers, spatial
from hazardlake.plans.readings import READING_KEY
from hazardlake.runs import RunRange, get_backfill_range
from hazardlake.session import checkpoint, run_in_parallel
from hazardlake.storage import Table

LEVEL_SUMMARY = Table("mart/water_level_summary", BY_READING_MONTH)
LEVEL_DETAIL = Table("mart/water_level_detail", BY_READING_MONTH, READING_KEY)
LEVEL_VERDICTS = Table("mart/water_level_verdicts")
CLEANED_SUMMARY = Table("mart/water_level_summary_cleaned")


def _read_levels_and_gauges(raw: RawLayer) -> tuple[DataFrame, DataFrame]:
    return raw.readings(WATER_LEVEL), raw.gauges(WATER_LEVEL)


def rebuild_summary(raw: RawLayer) -> None:
    """Run a full refresh of the summary mart (daily gauge counts per basin)."""
    raw.warehouse.replace(
        LEVEL_SUMMARY, rivers.summarize_levels_with_peaks(*_read_levels_and_gauges(raw))
    )


def rebuild_detail(raw: RawLayer) -> None:
    """Run a full refresh of the detail mart (daily severity per gauge)."""
    table = LEVEL_DETAIL.drawn_from(*raw.reading_sources(WATER_LEVEL))
    raw.warehouse.replace(
        table, rivers.build_level_detail(*_read_levels_and_gauges(raw))
    )


def water_level_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count river gauges at attention, warning and danger level, per day and basin."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        rebuild_summary(raw)
    return warehouse.serve(LEVEL_SUMMARY).drop("max_ratio")


def water_level_detail(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each daily river level's severity relative to its gauge's thresholds, for the map."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    with raw.warehouse as warehouse:
        rebuild_detail(raw)
    return warehouse.serve(LEVEL_DETAIL)


def water_level_collection_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_at: datetime | None = None,
    since: datetime | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Run the river pipeline, committing the register, readings, summary and detail together.

    Reads responses up to ``run_at``. From those fetched at or after ``since``, loads month-to-date
    readings, or backfills ``years`` if given. The marts are rebuilt only for months whose readings
    changed, or in full if the register changed, because new thresholds apply retroactively. Returns
    the summary, including each row's maximum severity.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    runs = RunRange(since, run_at)
    backfill_range = years and get_backfill_range(*years, raw.source.run_day(runs))
    with raw.warehouse as warehouse:
        collect_gauges(raw, WATER_LEVEL, runs, backfill_range)
        gauges = raw.gauges(WATER_LEVEL).select(*rivers.GAUGE_OUTPUT_COLUMNS)
        with outdated_months(
            warehouse, WATER_LEVEL, gauges, LEVEL_SUMMARY, LEVEL_DETAIL
        ) as months:
            levels = months.read(WATER_LEVEL.table)
            detail_table = LEVEL_DETAIL.drawn_from(levels)
            run_in_parallel(
                spark,
                lambda: months.replace(
                    LEVEL_SUMMARY, rivers.summarize_levels_with_peaks(levels, gauges)
                ),
                lambda: months.replace(
                    detail_table, rivers.build_level_detail(levels, gauges)
                ),
            )
    warehouse.serve(LEVEL_DETAIL)
    return warehouse.serve(LEVEL_SUMMARY)


def high_water_episodes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each river gauge's periods of consecutive days at or above attention level."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return rivers.high_water_episodes(*_read_levels_and_gauges(raw))


def basin_worst_gauges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top three river gauges by severity for each basin and month."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return rivers.rank_gauges_by_severity(
        rivers.build_level_detail(*_read_levels_and_gauges(raw))
    )


def approx_level_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate severity percentiles per basin and calendar month."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    return rivers.compute_severity_quantiles(
        rivers.build_level_detail(*_read_levels_and_gauges(raw))
    )


def rain_before_high_water(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich high-water episodes with three-day antecedent rainfall at the nearest rain gauge."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    levels, gauges = _read_levels_and_gauges(raw)
    # The episodes DataFrame is small and used twice; checkpoint it to avoid rescanning all levels.
    episodes, nearest_rain_gauges = run_in_parallel(
        spark,
        lambda: checkpoint(rivers.high_water_episodes(levels, gauges)),
        lambda: spatial.find_nearest_rain_gauges(gauges, raw.gauges(RAINFALL)),
    )
    return rainfall.with_antecedent_rainfall(
        episodes, nearest_rain_gauges, raw.readings(RAINFALL)
    )


def rating_curve_fit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit each river gauge's rating curve (level to flow) and estimate its flow at danger level."""
    return fit_rating_curves(
        *_read_levels_and_gauges(RawLayer.open(spark, source_dir, warehouse_dir))
    )


def next_day_level_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date,
) -> DataFrame:
    """Predict next-day river levels from ``first_day`` onward, training on earlier days."""
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    features = build_daily_level_features(
        *_read_levels_and_gauges(raw), raw.readings(RAINFALL), raw.gauges(RAINFALL)
    )
    return predict_levels(features, first_day)


def gauge_fault_detection(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Distinguish sensor faults from floods using rainfall and neighbouring gauges.

    Publishes and returns a classification for every level that jumps or reaches a threshold. Also
    publishes the daily counts per basin with faulty readings excluded.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    levels, gauges = _read_levels_and_gauges(raw)
    features = checkpoint(
        with_neighbourhood_features(
            levels, gauges, raw.readings(RAINFALL), raw.gauges(RAINFALL)
        )
    )
    with raw.warehouse as warehouse:
        classifications = warehouse.replace(
            LEVEL_VERDICTS, gauge_faults.classify_levels(features, gauges)
        ).read()
        valid_levels = gauge_faults.drop_faulty_levels(features, classifications)
        warehouse.replace(
            CLEANED_SUMMARY, rivers.summarize_levels(valid_levels, gauges)
        )
    warehouse.serve(CLEANED_SUMMARY)
    return warehouse.serve(LEVEL_VERDICTS)
