"""Live gauge readings that handle duplicate, corrected, late and out-of-order deliveries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazardlake.jobs.raw_layer import WATER_LEVEL, RawLayer
from hazardlake.operators.keyed import current_versions
from hazardlake.plans import rivers
from hazardlake.plans.readings import (
    READING_KEY,
    current_readings,
    get_current_readings_for_gauges,
)
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, by_day, by_month
from hazardlake.streaming.runner import AVAILABLE_NOW, Pace, Stream

READINGS = Table("live/gauge_readings", by_day("day", "obs_date"), READING_KEY)
COUNTED_LEVELS = Table("state/counted_levels", READINGS.folders, READING_KEY)
LEVEL_COUNTS = Table("live/basin_level_counts", by_month("obs_date"))
# Up to this many readings (about 10 MB), one monthly file is cheaper than thirty daily files.
MAX_MONTH_ROWS = 1_000_000


def _upsert_daily_partitions(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    current: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert readings, deduplicating with ``current``, and return the rewritten partitions' rows.

    A delivery may be months late, and rewrites only its own daily partition. Small tables are
    partitioned by month instead, until any month exceeds ``MAX_MONTH_ROWS``.
    """

    def merge_readings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return current(existing_df.unionByName(incoming_df))

    if any("/day=" in path for path in warehouse.paths(table)):
        return warehouse.merge(table, df, merge_readings).read()
    (month_spec,) = by_month("obs_date")
    merged_df = warehouse.merge(
        replace(table, folders=(month_spec,)), df, merge_readings
    ).read()
    if (
        not merged_df.groupBy(month_spec.value())
        .count()
        .filter(col("count") > MAX_MONTH_ROWS)
        .isEmpty()
    ):
        table_df = warehouse.read(table)
        warehouse.replace(table.drawn_from(table_df), table_df)
    return merged_df


def stream_readings_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest reading per gauge and day, preserving the time of its first delivery."""
    deduplicate = partial(
        current_versions, keys=READING_KEY, version="data_key", least=["first_data_key"]
    )

    def add_first_data_key(df: DataFrame) -> DataFrame:
        return df.withColumn("first_data_key", col("data_key"))

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        _upsert_daily_partitions(
            warehouse, READINGS.drawn_from(batch_df), deduplicate(batch_df), deduplicate
        )

    stream = Stream("gauge_readings", READINGS, process_batch, add_first_data_key)
    return stream.run(Source(spark, source_dir), warehouse_dir, pace)


def stream_basin_level_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live daily counts of river gauges above their thresholds.

    Counts for the days affected by a batch are recomputed from the current levels, so a correction
    replaces the earlier reading's contribution.
    """

    def select_level_columns(df: DataFrame) -> DataFrame:
        return df.select(*READING_KEY, "water_level", "data_key")

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        gauges_df = RawLayer(Source(warehouse.spark, source_dir), warehouse).gauges(
            WATER_LEVEL
        )
        levels_df = get_current_readings_for_gauges(batch_df, gauges_df)
        table = COUNTED_LEVELS.drawn_from(batch_df)
        merged_df = _upsert_daily_partitions(
            warehouse, table, levels_df, current_readings
        )
        counts_df = rivers.summarize_levels(merged_df, gauges_df)
        warehouse.replace_keys(LEVEL_COUNTS, counts_df, merged_df.select("obs_date"))

    stream = Stream("gauge_readings", LEVEL_COUNTS, process_batch, select_level_columns)
    return stream.run(Source(spark, source_dir), warehouse_dir, pace)
