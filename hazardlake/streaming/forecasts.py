"""Live short-range forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.plans.short_range import newest_forecasts, with_temperature
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, by_day
from hazardlake.streaming.runner import AVAILABLE_NOW, Pace, Stream

LATEST_FORECASTS = Table("live/short_forecasts", by_day("valid_date", "tm_ef"))


def stream_latest_short_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest forecast that has a temperature for each region and valid time."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.reduce_into(LATEST_FORECASTS, batch_df, newest_forecasts)

    stream = Stream(
        "short_forecasts", LATEST_FORECASTS, process_batch, with_temperature
    )
    return stream.run(Source(spark, source_dir), warehouse_dir, pace)
