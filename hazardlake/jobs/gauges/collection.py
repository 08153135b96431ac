"""Ingestion and incremental refresh steps shared by the rain and river gauge jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, struct, to_json, xxhash64

from hazardlake.jobs.gauges.readings import landed_readings, upsert_readings
from hazardlake.jobs.gauges.registers import replace_register
from hazardlake.jobs.loading import validated
from hazardlake.jobs.raw_layer import RAINFALL, WATER_LEVEL, RawLayer, GaugeSeries
from hazardlake.plans import registers
from hazardlake.runs import RunRange
from hazardlake.session import run_in_parallel
from hazardlake.sources.responses import Responses
from hazardlake.storage import Table, Warehouse

# Maps each gauge series to its register builder and that builder's input feeds.
_REGISTERS = {
    RAINFALL: (registers.rain_register, ("rain_gauges", "rain_gauge_detail")),
    WATER_LEVEL: (registers.level_register, ("level_gauges", "level_gauge_detail")),
}


def collect_gauges(
    raw: RawLayer,
    series: GaugeSeries,
    runs: RunRange,
    date_range: tuple[date, date] | None,
) -> None:
    """Validate the responses, overwrite the register and upsert the readings.

    The register is built from all responses up to the end of ``runs``. Readings come only from
    responses within ``runs`` and cover each response's month to date, unless ``date_range`` (first
    and last day) is given.
    """
    build_register, feeds = _REGISTERS[series]
    responses_to_date = raw.source.responses(RunRange(until=runs.until)).rows
    landed_responses = Responses(
        responses_to_date.filter(col("feed").isin(*feeds) | runs.covers("run_at"))
    )
    with validated(raw.warehouse, landed_responses, *feeds, series.feed) as responses:
        run_in_parallel(
            raw.source.spark,
            lambda: replace_register(
                raw.warehouse, series.register, build_register(responses)
            ),
            lambda: upsert_readings(
                raw, series, landed_readings(responses, series, date_range)
            ),
        )


@dataclass(frozen=True)
class MonthPartitions:
    """Monthly partitions selected by ``names`` (``yyyyMM``); ``all`` marks a full refresh."""

    warehouse: Warehouse
    names: list[str]
    all: bool

    def read(self, table: Table) -> DataFrame:
        """Read the selected partitions of a table."""
        df = self.warehouse.read(table, with_folders=True)
        return df.filter(col("month").isin(self.names)).drop("month")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite these partitions, even those absent from ``df``; return the written rows."""
        partitions = (f"month={name}" for name in self.names)
        return self.warehouse.replace_folders(table, df, also=partitions).read()


@contextmanager
def outdated_months(
    warehouse: Warehouse, series: GaugeSeries, gauges: DataFrame, *marts: Table
) -> Iterator[MonthPartitions]:
    """Yield the stale monthly partitions of ``marts`` for the caller to rebuild.

    A state table tracks the readings partition paths that the marts were built from, so changes
    are detected regardless of which job made them. All months are stale if ``gauges`` has changed
    since the last build, or if another job has written to one of the marts.
    """
    state_table = Table(f"state/{series.name}_marts")
    gauge_digest = gauges.select(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]
    partition_paths = warehouse.paths(series.table)

    def compute_fingerprint() -> str:
        versions = repr([gauge_digest, *map(warehouse.paths, marts)])
        return hashlib.sha256(versions.encode()).hexdigest()

    processed_paths = []
    if warehouse.exists(state_table):
        last_state = warehouse.read(state_table).first()
        processed_paths = (
            last_state.folders if last_state.stamp == compute_fingerprint() else []
        )
    stale_months = sorted(
        {
            path.rpartition("=")[2]
            for path in set(partition_paths).difference(processed_paths)
        }
    )
    yield MonthPartitions(warehouse, stale_months, all=not processed_paths)
    if stale_months:
        state_columns = lit(compute_fingerprint()).alias("stamp"), lit(
            partition_paths
        ).alias("folders")
        warehouse.replace(
            state_table,
            warehouse.spark.range(1, numPartitions=1).select(*state_columns),
        )
