"""Yearly disaster scorecard with one row per office and year and one counter per disaster type.

An update contains the key, a subset of the counters and ``updated_at``. The scorecard stores that
timestamp for each counter as ``<counter>_at``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from hazardlake.plans.hazards import INDEX_HAZARDS, OFFICE_YEAR_KEY
from hazardlake.sources import pages, text_feeds, xml_feeds
from hazardlake.sources.records import with_pushdown_barrier
from hazardlake.sources.responses import Responses, get_latest_responses

COUNTER_COLUMNS = ("equake", "typhoon", "dust", "frfire", "flood", "drought")
COUNTER_TIME_COLUMNS = tuple(f"{name}_at" for name in COUNTER_COLUMNS)


def _build_counter_update(
    responses: DataFrame, counter_name: str, count: Column
) -> DataFrame:
    return responses.select(
        *OFFICE_YEAR_KEY, count.alias(counter_name), col("run_at").alias("updated_at")
    )


def count_earthquakes(earthquake_lists: DataFrame) -> DataFrame:
    """Count earthquakes, given one earthquake list per office and year."""
    return _build_counter_update(
        earthquake_lists, "equake", xml_feeds.earthquake_count()
    )


def latest_earthquake_counts(responses: Responses) -> DataFrame:
    """Count earthquakes in each year's latest list."""
    return count_earthquakes(responses.latest_per_year("earthquakes"))


def typhoon_counts(responses: Responses) -> DataFrame:
    """Count typhoons that affected the area, using each year's latest list."""
    typhoon_lists = responses.latest_per_year("typhoons")
    return _build_counter_update(
        typhoon_lists, "typhoon", text_feeds.count_affecting_typhoons()
    )


def dust_counts(
    responses: Responses, cells: tuple[int, int] = pages.DUST_CELL_RANGE
) -> DataFrame:
    """Return the number of yellow-dust days from each year's latest page."""
    return _build_counter_update(
        responses.latest_per_year("dust_page"), "dust", pages.parse_dust_days(cells)
    )


def fire_counts(responses: Responses) -> DataFrame:
    """Return the number of forest fires from each year's latest page with a non-null total."""
    totals = (
        responses.about_years()
        .accepted("fire_page")
        .withColumn("total", pages.parse_fire_total())
    )
    valid_totals = with_pushdown_barrier(totals, ["total"]).dropna(subset=["total"])
    return _build_counter_update(
        get_latest_responses(valid_totals, OFFICE_YEAR_KEY), "frfire", col("total")
    )


def compute_index_increments(
    counts: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Compute yearly flood and drought deltas from weekly runs, net of counts already applied."""
    increment_columns = [f"{name}_added" for name in INDEX_HAZARDS]
    retractions = previous_counts.withColumns(
        {name: -col(name) for name in increment_columns}
    )
    return (
        counts.unionByName(retractions)
        .groupBy(*OFFICE_YEAR_KEY)
        .agg(*map(F.sum, increment_columns), F.max("data_key"))
        .toDF(*OFFICE_YEAR_KEY, *INDEX_HAZARDS, "updated_at")
    )


def _align_to_scorecard_schema(update: DataFrame) -> DataFrame:
    """Align an update to the scorecard schema, filling missing counters with null."""
    missing_columns = {}
    for name, time_column in zip(COUNTER_COLUMNS, COUNTER_TIME_COLUMNS):
        if name not in update.columns:
            missing_columns |= {
                name: lit(None).cast("bigint"),
                time_column: lit(None).cast("timestamp_ntz"),
            }
        elif time_column not in update.columns:
            missing_columns[time_column] = col("updated_at")
    return update.withColumns(missing_columns)


def _merge_scorecards(
    scorecards: Iterable[DataFrame], agg_func: Callable[[str], Column]
) -> DataFrame:
    indexed = (
        _align_to_scorecard_schema(df).withColumn("turn", lit(i))
        for i, df in enumerate(scorecards)
    )
    return (
        reduce(DataFrame.unionByName, indexed)
        .groupBy(*OFFICE_YEAR_KEY)
        .agg(
            *(agg_func(name).alias(name) for name in COUNTER_COLUMNS),
            *(
                F.max(name).alias(name)
                for name in ("updated_at", *COUNTER_TIME_COLUMNS)
            ),
        )
    )


def merge_latest_counters(*scorecards: DataFrame) -> DataFrame:
    """Keep each counter's latest value so stale runs cannot overwrite it. The last input wins ties."""
    return _merge_scorecards(
        scorecards, lambda name: max_by(name, struct(f"{name}_at", "turn"))
    )


def sum_counters(*scorecards: DataFrame) -> DataFrame:
    """Sum each counter, ignoring nulls. A counter that is null in every input stays null."""
    return _merge_scorecards(scorecards, F.sum)
