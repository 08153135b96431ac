"""Readers for the input tables at ``<folder>/<name>.parquet``, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from hazardlake.functions.parsing import finite_or_null
from hazardlake.runs import ALL_RUNS, RunRange, get_latest_date
from hazardlake.sources.responses import Responses

SCHEMAS = {
    "feed_responses": """
        response_id bigint, feed string, office_id bigint, subject string, run_at timestamp_ntz,
        status int, body string""",
    "gauges": """
        obs_id bigint, kind string, obs_name string, river string, rel_river string, lat double,
        lon double, gov_agency string, opened_at date, first_at timestamp_ntz,
        last_at timestamp_ntz, addr string, etc_addr string, attn_level double, warn_level double,
        danger_level double, data_key timestamp_ntz""",
    "gauge_readings": """
        obs_id bigint, obs_date date, rainfall double, water_level double, flow double,
        data_key timestamp_ntz""",
    "forecast_regions": """
        reg_id string, horizon string, tm_st timestamp_ntz, tm_ed timestamp_ntz, reg_sp string,
        reg_name string, data_key timestamp_ntz""",
    "short_forecasts": """
        reg_id string, tm_fc timestamp_ntz, tm_ef timestamp_ntz, ta int, rn_st int,
        wf_pre_cd string, wf_info string, data_key timestamp_ntz""",
    "medium_temps": """
        reg_id string, tm_fc timestamp_ntz, tm_ef timestamp_ntz, mode_key string, stn_id string,
        cnt_cd string, min_ta int, max_ta int, min_l_ta int, min_h_ta int, max_l_ta int,
        max_h_ta int, data_key timestamp_ntz""",
    "medium_weather": """
        reg_id string, tm_st timestamp_ntz, tm_ed timestamp_ntz, mode_key string, stn_id string,
        cnt_cd string, wf_sky_cd string, wf_pre_cd string, conf_lv string, wf_info string,
        rn_st int, data_key timestamp_ntz""",
    "weather_stations": """
        stn_id string, lon decimal(10,7), lat decimal(10,7), stn_sp string, ht_m decimal(5,2),
        ht_pa decimal(5,2), ht_ta decimal(3,2), ht_wd decimal(4,2), ht_rn decimal(3,2),
        stn_ad string, stn_ko string, stn_en string, fct_id string, law_id string,
        basin_cd string, data_key timestamp_ntz, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "daily_observations": """
        stn_id string, tm_id string, ta_avg decimal(9,4), ta_min decimal(9,4),
        ta_max decimal(9,4), ws_max decimal(9,4), hm_min decimal(9,4), rn_day decimal(9,4),
        sd_max decimal(9,4), data_key timestamp_ntz""",
    "warning_history": """
        reg_id string, tm_ef timestamp_ntz, stn_id bigint, wrn_id string, wrn_lvl string,
        wrn_cmd string, wrn_grd int, cnt int, rpt int, data_key timestamp_ntz,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "region_mappings": """
        entry_no bigint, sheet string, region_name string, code string, reg_name string,
        raw_sido string""",
    "task_logs": """
        log_id bigint, dag_id string, run_id string, task_id string, attempt int, outcome string,
        ended_at timestamp_ntz, log_text string""",
}


def _nullify_non_finite_doubles(df: DataFrame) -> DataFrame:
    doubles = {
        name: finite_or_null(col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.withColumns(doubles)


@dataclass(frozen=True)
class Source:
    """Read-only access to a directory of input tables, each a Parquet file or directory.

    A table may be partitioned by its own columns. Partitioning ``feed_responses`` by ``feed`` lets
    each job skip the bodies of other feeds through partition pruning.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, modified_since: int | None = None) -> DataFrame:
        """Read a table, replacing NaN and infinite doubles with null.

        If ``modified_since`` (epoch milliseconds) is set, older files are not opened.
        """
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if modified_since is not None:
            df = df.filter(
                unix_millis("_metadata.file_modification_time") >= modified_since
            )
        return _nullify_non_finite_doubles(df)

    def files(self, name: str) -> DataFrame:
        """List a table's current files with their size and ``modified`` time."""
        files_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        modified = unix_millis("modificationTime").alias("modified")
        return files_df.select(
            lit(name).alias("table_name"), "path", "length", modified
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "basePath", self.folder
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return _nullify_non_finite_doubles(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        )

    def gauges(self, kind: str) -> DataFrame:
        """Return the ``rain`` or ``level`` gauges."""
        return self.table("gauges").filter(col("kind") == kind)

    def regions(self, horizon: str) -> DataFrame:
        """Return the forecast regions for the ``short`` or ``medium`` horizon."""
        return (
            self.table("forecast_regions")
            .filter(col("horizon") == horizon)
            .drop("horizon")
        )

    def responses(self, runs: RunRange = ALL_RUNS) -> Responses:
        """Return the responses landed by the given runs."""
        return Responses(self.table("feed_responses").filter(runs.covers("run_at")))

    def run_day(self, runs: RunRange = ALL_RUNS) -> date:
        """Return the end date of ``runs``, or the latest response's run date if open-ended."""
        return (
            runs.until.date()
            if runs.until
            else get_latest_date(self.responses(runs).rows, "run_at")
        )
