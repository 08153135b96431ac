"""Completeness and freshness metrics for published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute per-column row counts, null counts and latest date/timestamp values in one pass."""

    def build_column_stats(name: str, dtype: str) -> Column:
        latest_value = F.max(name) if dtype in ("date", "timestamp_ntz") else lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            latest_value.cast("timestamp_ntz").alias("newest"),
        )

    column_stats = array(
        *(build_column_stats(name, dtype) for name, dtype in df.dtypes)
    )
    return df.agg(column_stats.alias("columns")).select(inline("columns"))
