"""Load the weekly drought index and the three-hourly forest fire risk index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.jobs.hazards.scorecard import INDEX_FEED
from hazardlake.jobs.loading import drop_lineage_columns
from hazardlake.jobs.raw_layer import BY_RUN_DATE
from hazardlake.plans import hazards
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.sources.csv_files import read_csv, allow_legacy_charsets
from hazardlake.sources.responses import REQUEST_COLUMNS
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, Written, by_day

BY_WEEKLY_RUN = by_day("run_date", "data_key")
INDEX_ARCHIVE = Table("raw/drought_indices", BY_WEEKLY_RUN)
INDEX_EXTREMES = Table("mart/drought_index_extremes", BY_WEEKLY_RUN)
FIRE_RISK = Table("mart/fire_risk", BY_RUN_DATE)


def drought_index_archive(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
    existing_csv: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Append each week's three-month precipitation index values to the archive, and return it.

    A new archive is seeded from ``existing_csv``, if given. The files must match the archive's
    schema and are read with the given ``encoding``, such as EUC-KR.
    """
    responses = Source(spark, source_dir).responses(runs).accepted(INDEX_FEED)
    indices = hazards.extract_weekly_indices(responses)
    weekly_runs = hazards.get_weekly_runs(responses)
    with Warehouse(spark, warehouse_dir) as warehouse:
        if existing_csv is not None and not warehouse.exists(INDEX_ARCHIVE):
            with allow_legacy_charsets(spark):
                historical_indices = read_csv(
                    spark, existing_csv, indices.schema, encoding=encoding
                )
                warehouse.append(INDEX_ARCHIVE, historical_indices)
        warehouse.replace_keys(INDEX_ARCHIVE, indices, weekly_runs)
    return warehouse.read(INDEX_ARCHIVE)


def load_extremes(
    warehouse: Warehouse, source: Source, runs: RunRange = ALL_RUNS
) -> None:
    """Overwrite the mart's extreme index values for each weekly run."""
    responses = source.responses(runs).accepted(INDEX_FEED)
    extremes = hazards.filter_extreme_indices(hazards.extract_weekly_indices(responses))
    warehouse.replace_keys(INDEX_EXTREMES, extremes, hazards.get_weekly_runs(responses))


def drought_index_extremes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Append each week's extremely wet and extremely dry index values to the mart; return it."""
    with Warehouse(spark, warehouse_dir) as warehouse:
        load_extremes(warehouse, Source(spark, source_dir), runs)
    return warehouse.serve(INDEX_EXTREMES)


def load_fire_risk(
    warehouse: Warehouse, source: Source, runs: RunRange = ALL_RUNS
) -> Written:
    """Overwrite the mart's fire risk rows for each request."""
    responses = source.responses(runs).accepted("fire_index")
    fire_risk = hazards.extract_fire_risk(responses, source.table("region_mappings"))
    return warehouse.replace_keys(
        FIRE_RISK, fire_risk, responses.select(*REQUEST_COLUMNS)
    )


def fire_risk_index_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Append the forest fire risk per district, with map codes, to the mart; return those rows."""
    with Warehouse(spark, warehouse_dir) as warehouse:
        return drop_lineage_columns(
            load_fire_risk(warehouse, Source(spark, source_dir), runs).read()
        )
