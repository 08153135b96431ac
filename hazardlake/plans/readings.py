"""Daily gauge readings: which delivery is current, and how landed ones enter the stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    lag,
)

from hazardlake.functions.audit import reading_audit_columns
from hazardlake.functions.periods import day_of, in_month_to_date
from hazardlake.operators.keyed import (
    current_versions,
    repartition_by_key,
    upsert_newer,
)
from hazardlake.sources.responses import LINEAGE_COLUMNS, get_latest_records

READING_KEY = ("obs_id", "obs_date")
VALUE_COLUMNS = ("rainfall", "water_level", "flow")
# A hash table of this many bigints takes some tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def current_readings(deliveries: DataFrame) -> DataFrame:
    """One row per gauge and day: the last delivery, even if its values are null.

    Everything per gauge starts here. However often a gauge is polled, it leaves this aggregate
    with one row a day, so later joins and windows on ``obs_id`` are bounded by the calendar.
    """
    return current_versions(deliveries, READING_KEY, "data_key")


def get_current_readings_for_gauges(
    deliveries: DataFrame, gauges: DataFrame
) -> DataFrame:
    """The current readings of some gauges, which are counted now.

    If they are few enough to broadcast, the other gauges' rows are dropped before the shuffle.
    Otherwise the aggregate goes first, so that the join on ``obs_id`` never meets a hot gauge.
    """
    ids = gauges.select("obs_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        return current_readings(deliveries.join(broadcast(ids), "obs_id", "left_semi"))
    return current_readings(deliveries).join(ids, "obs_id", "left_semi")


def in_load_window(days: tuple[date, date] | None = None) -> Column:
    """Whether a landed reading was asked for: within ``days``, else in its run's month so far."""
    if days is None:
        return in_month_to_date(col("obs_date"), day_of("run_at"))
    return col("obs_date").between(*days)


def deduplicate_landed_readings(landed: DataFrame) -> DataFrame:
    """The last landed record of each gauge and day."""
    return get_latest_records(landed, READING_KEY).drop(*LINEAGE_COLUMNS)


def upsert_readings(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """The newer of a day's stored and landed reading; landed wins ties and is then ``reloaded``."""
    return upsert_newer(
        stored.drop("reloaded"), landed, READING_KEY, "data_key", "reloaded"
    )


def apply_newer_deliveries(kept: DataFrame, delivered: DataFrame) -> DataFrame:
    """The readings that a table has ``kept``, except where a newer one has been ``delivered``."""
    return upsert_newer(delivered, kept, READING_KEY, "data_key", "_kept").drop("_kept")


def with_audit_times(readings: DataFrame) -> DataFrame:
    """Readings as the rainfall and river tables keep them."""
    return readings.drop("reloaded").withColumns(reading_audit_columns())


def compute_monthly_control_totals(readings: DataFrame, value: str) -> DataFrame:
    """Control figures per ``month``, for reconciling an export with its source."""
    return readings.groupBy("month").agg(
        F.count("*").alias("row_count"),
        count_distinct("obs_id").alias("gauge_count"),
        count_if(isnull(value)).alias("null_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max("obs_date").alias("last_date"),
    )


def compute_delivery_quality(deliveries: DataFrame, gauges: DataFrame) -> DataFrame:
    """Gaps, repeats, corrections and late days of every gauge that is registered or delivers."""

    def varies(value: str) -> Column:
        partly_null = F.count(value).between(1, F.count("*") - 1)
        return partly_null | (F.min(value) != F.max(value))

    day_before = lag("obs_date").over(Window.partitionBy("obs_id").orderBy("obs_date"))
    count = deliveries.count()
    days = (
        repartition_by_key(deliveries, READING_KEY, count)
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            greatest(*map(varies, VALUE_COLUMNS)).alias("corrected"),
            F.min(day_of("data_key")).alias("first_delivered"),
        )
    )
    days = repartition_by_key(days, ["obs_id"], count).withColumn(
        "gap", datediff("obs_date", day_before) - 1
    )
    audit = days.groupBy("obs_id").agg(
        F.sum("deliveries").alias("row_count"),
        F.count("*").alias("day_count"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").cast("bigint").alias("longest_gap"),
        count_if("corrected").alias("corrected_days"),
        count_if(col("first_delivered") > col("obs_date")).alias("late_days"),
    )
    return gauges.select("obs_id", "kind").join(audit, "obs_id", "full").fillna(0)
