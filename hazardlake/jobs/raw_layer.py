"""The raw layer: source tables combined with the output of the load jobs.

Load jobs write the tables declared here; marts, reports and models read them through ``RawLayer``.
A job therefore sees everything loaded into its warehouse, or only the source tables if no
warehouse is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hazardlake.plans.observations import LOAD_KEY
from hazardlake.plans.readings import (
    READING_KEY,
    get_current_readings_for_gauges,
    apply_newer_deliveries,
)
from hazardlake.plans.short_range import filter_active_entries
from hazardlake.sources.responses import get_latest_records
from hazardlake.sources.tables import Source
from hazardlake.storage import (
    Export,
    Folder,
    Table,
    Warehouse,
    by_day,
    by_digits,
    by_month,
    by_time,
)

BY_RUN_DATE = by_day("run_date", "run_at")
BY_RUN_HOUR = by_time("run_at", year="yyyy", month="MM", day="dd", hour="HH")
BY_READING_MONTH = by_month("obs_date")


def _by_issue_time(column: str) -> tuple[Folder, ...]:
    """Partition by issue time, then by run date so a rerun finds its rows without a full scan."""
    return (*by_time(column, issue_date="yyyy-MM-dd", issue_hour="HH"), *BY_RUN_DATE)


# These tables hold loaded rows that supplement the corresponding source table.
SHORT_REGION_LISTS = Table("raw/short_region_lists", BY_RUN_HOUR)
SHORT_FORECASTS = Table("raw/short_forecasts", BY_RUN_HOUR)
MEDIUM_TEMPS = Table("raw/medium_temps", _by_issue_time("tm_fc"))
MEDIUM_WEATHER = Table("raw/medium_weather", _by_issue_time("tm_st"))
OBSERVATIONS = Table(
    "raw/daily_observations", (Folder("obs_date", "tm_id"), *BY_RUN_DATE)
)
WARNING_HISTORY = Table("raw/warning_history", by_digits("requested_day", "subject", 8))
# These tables are seeded from the source table on their first merge and then supersede it.
MEDIUM_REGIONS = Table("raw/medium_regions")
STATIONS = Table("raw/weather_stations")
ALL_READINGS = Table("raw/gauge_readings", BY_READING_MONTH, READING_KEY)


def get_merged_files_ledger(readings_table: Table) -> Table:
    """Return the ledger that tracks which source files were merged into ``readings_table``."""
    return Table(f"state/{readings_table.name.partition('/')[2]}_files")


@dataclass(frozen=True)
class GaugeSeries:
    """The feed, value columns and tables for one gauge type."""

    kind: str
    feed: str
    name: str
    values: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of a reading."""
        return (*READING_KEY, *self.values, "data_key")

    @property
    def register(self) -> Table:
        """The gauge registry table, with one row per gauge."""
        return Table(f"raw/{self.kind}_gauges")

    @property
    def landing(self) -> Table:
        """The landing table, with the latest parsed record per gauge and day."""
        return Table(f"landing/{self.name}", BY_READING_MONTH, READING_KEY)

    @property
    def table(self) -> Table:
        """The raw readings table, with one row per gauge and day."""
        return Table(f"raw/{self.name}", BY_READING_MONTH, READING_KEY)

    @property
    def export(self) -> Export:
        """The CSV export, partitioned by month."""
        return Export(self.name, BY_READING_MONTH, split_by=READING_KEY)


RAINFALL = GaugeSeries("rain", "rain_readings", "rainfall_data", ("rainfall",))
WATER_LEVEL = GaugeSeries(
    "level", "level_readings", "water_level_data", ("water_level", "flow")
)


@dataclass(frozen=True)
class RawLayer:
    """A combined view of the ``source`` tables and the data loaded into ``warehouse``."""

    source: Source
    warehouse: Warehouse

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, warehouse_dir: str | None
    ) -> RawLayer:
        """Create a raw layer from a job's source and warehouse directories."""
        return cls(Source(spark, source_dir), Warehouse(spark, warehouse_dir))

    def gauges(self, series: GaugeSeries) -> DataFrame:
        """Return the latest gauge registry for ``series``."""
        return self.warehouse.read_or(series.register, self.source.gauges(series.kind))

    def readings(self, series: GaugeSeries) -> DataFrame:
        """Return the current reading per gauge and day for ``series``.

        Load jobs accept readings from any gauge, so the result may include unregistered gauges.
        """
        if self.warehouse.exists(table := series.table):
            existing_df = self.warehouse.read(table).select(*series.columns)
        elif self.warehouse.exists(table := ALL_READINGS):
            existing_df = self.current_of(self.warehouse.read(table), series)
        else:
            return self.current_of(self.source.table("gauge_readings"), series)
        unmerged_df = self.deliveries_missing_from(table)
        if unmerged_df is None:
            return existing_df
        return apply_newer_deliveries(existing_df, self.current_of(unmerged_df, series))

    def reading_sources(self, series: GaugeSeries) -> list[DataFrame]:
        """Return the input DataFrames that ``readings`` selects its rows from."""
        existing_tables = [
            table
            for table in (series.table, ALL_READINGS)
            if self.warehouse.exists(table)
        ]
        return [
            self.source.table("gauge_readings"),
            *map(self.warehouse.read, existing_tables[:1]),
        ]

    def registered_readings(self, series: GaugeSeries) -> DataFrame:
        """Return ``readings`` filtered to the gauges in the latest registry."""
        if not any(map(self.warehouse.exists, (series.table, series.register))):
            return self.readings(series)
        return self.readings(series).join(self.gauges(series), "obs_id", "left_semi")

    def current_of(self, deliveries_df: DataFrame, series: GaugeSeries) -> DataFrame:
        """Return the current readings in ``deliveries_df`` for the source gauges of ``series``."""
        gauges_df = self.source.gauges(series.kind)
        return get_current_readings_for_gauges(
            deliveries_df.select(*series.columns), gauges_df
        )

    def delivery_files(self) -> DataFrame:
        """List the source files that the readings depend on."""
        return self.source.files("gauge_readings").union(self.source.files("gauges"))

    def deliveries_missing_from(self, table: Table) -> DataFrame | None:
        """Return a superset of the source readings delivered since ``table`` was last merged.

        Returns ``None`` if no files are new or changed. A changed gauge list can make earlier
        readings relevant, so in that case all readings are returned.
        """
        files_df = self.delivery_files()
        new_files_df = self.warehouse.unseen(
            get_merged_files_ledger(table), files_df, files_df.columns
        )
        scan_start = when(col("table_name") == "gauges", 0).otherwise(col("modified"))
        modified_since = new_files_df.select(F.min(scan_start)).first()[0]
        return (
            None
            if modified_since is None
            else self.source.table("gauge_readings", modified_since=modified_since)
        )

    def short_regions(self) -> DataFrame:
        """Return the short-range region lists from all runs."""
        source_df = self.source.regions("short")
        if not self.warehouse.exists(SHORT_REGION_LISTS):
            return source_df
        return _union_stored_and_loaded(
            source_df, filter_active_entries(self.warehouse.read(SHORT_REGION_LISTS))
        )

    def short_forecasts(self) -> DataFrame:
        """Return all loaded short-range forecasts."""
        return self._with_loads("short_forecasts", SHORT_FORECASTS)

    def medium_regions(self) -> DataFrame:
        """Return the merged medium-range region list."""
        return self.warehouse.read_or(MEDIUM_REGIONS, self.source.regions("medium"))

    def medium_temps(self) -> DataFrame:
        """Return all loaded medium-range temperature forecasts."""
        return self._with_loads("medium_temps", MEDIUM_TEMPS)

    def medium_weather(self) -> DataFrame:
        """Return all loaded medium-range weather forecasts."""
        return self._with_loads("medium_weather", MEDIUM_WEATHER)

    def stations(self) -> DataFrame:
        """Return one row per surface station."""
        return self.warehouse.read_or(STATIONS, self.source.table("weather_stations"))

    def observations(self) -> DataFrame:
        """Return observations from all loads, keeping each run's last line per station and day."""
        source_df = self.source.table("daily_observations")
        if not self.warehouse.exists(OBSERVATIONS):
            return source_df
        return _union_stored_and_loaded(
            source_df, get_latest_records(self.warehouse.read(OBSERVATIONS), LOAD_KEY)
        )

    def warning_history(self) -> DataFrame:
        """Return all loaded warning bulletins."""
        return self._with_loads("warning_history", WARNING_HISTORY)

    def mappings(self) -> DataFrame:
        """Return the manually maintained province mappings."""
        return self.source.table("region_mappings")

    def _with_loads(self, source_table_name: str, table: Table) -> DataFrame:
        source_df = self.source.table(source_table_name)
        if not self.warehouse.exists(table):
            return source_df
        return _union_stored_and_loaded(source_df, self.warehouse.read(table))


def _union_stored_and_loaded(source_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    return source_df.unionByName(loaded_df.select(*source_df.columns))
