"""Gauge register refresh and CSV import/export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.raw_layer import RAINFALL, WATER_LEVEL, RawLayer
from hazardlake.plans import readings, registers
from hazardlake.session import checkpoint, run_in_parallel
from hazardlake.sources.csv_files import trim_string_columns
from hazardlake.sources.tables import SCHEMAS, Source
from hazardlake.storage import Export, Table, Warehouse

GAUGES = Table("raw/gauges")
GAUGES_CSV = Export("gauges")


def register_exports(register: Table) -> tuple[Export, Export]:
    """Return a register's CSV exports: a full copy and the IDs that the collector polls."""
    name = register.name.removeprefix("raw/")
    return Export(name), Export(f"ids_of_{name}")


def replace_register(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a register and its two exports, and return the written rows."""
    register = warehouse.replace(table, df).read()
    full_export, id_export = register_exports(table)
    run_in_parallel(
        warehouse.spark,
        lambda: full_export.replace(warehouse, register),
        lambda: id_export.replace(warehouse, register.select("obs_id")),
    )
    return register


def rain_gauge_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the rain gauge register from each office's latest gauge list and gauge details."""
    register = registers.rain_register(Source(spark, source_dir).responses())
    with Warehouse(spark, warehouse_dir) as warehouse:
        return replace_register(warehouse, RAINFALL.register, register)


def level_gauge_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the river gauge register, with alert thresholds, from the list and detail feeds."""
    register = registers.level_register(Source(spark, source_dir).responses())
    with Warehouse(spark, warehouse_dir) as warehouse:
        return replace_register(warehouse, WATER_LEVEL.register, register)


def gauge_csv_round_trip(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the stored gauges as quoted CSV, then load the files into a typed, trimmed table."""
    with Warehouse(spark, warehouse_dir) as warehouse:
        GAUGES_CSV.replace(warehouse, Source(spark, source_dir).table("gauges"))
        exported_gauges = GAUGES_CSV.read(warehouse, SCHEMAS["gauges"])
        return warehouse.replace(GAUGES, trim_string_columns(exported_gauges)).read()


def gauge_register_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run a refresh of both registers and return the gauges it would add, drop or change.

    New thresholds apply retroactively, so each gauge includes its count of stored daily readings
    and the count of levels that would move to a different alert stage. Nothing is overwritten.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    responses = raw.source.responses()
    rain_changes = registers.detect_gauge_changes(
        "rain", raw.gauges(RAINFALL), registers.rain_register(responses)
    )
    level_changes = registers.detect_gauge_changes(
        "level", raw.gauges(WATER_LEVEL), registers.level_register(responses)
    )
    changes = checkpoint(
        rain_changes.unionByName(level_changes, allowMissingColumns=True)
    )
    history = readings.get_current_readings_for_gauges(
        raw.source.table("gauge_readings"), changes
    )
    return registers.with_affected_days(changes, history)
