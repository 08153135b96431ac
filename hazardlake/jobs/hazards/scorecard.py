"""Jobs that update the yearly disaster scorecard and its individual counters."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hazardlake.errors import SourceFailedError
from hazardlake.operators.keyed import null_safe_semi_join
from hazardlake.plans import hazards, scorecard
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.session import checkpoint, run_in_parallel
from hazardlake.sources.pages import DUST_CELL_RANGE
from hazardlake.sources.responses import Responses
from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse

log = logging.getLogger(__name__)

SCORECARD = Table("mart/disaster_scorecard")
COUNTED_RUNS = Table("state/counted_index_runs")

# Feeds whose latest response overwrites a counter, mapped to the function that builds the update.
COUNTED_FEEDS = {
    "earthquakes": scorecard.latest_earthquake_counts,
    "typhoons": scorecard.typhoon_counts,
    "dust_page": scorecard.dust_counts,
    "fire_page": scorecard.fire_counts,
}
INDEX_FEED = "drought_index"


def update_scorecard(
    warehouse: Warehouse, *updates: DataFrame, increments: DataFrame | None = None
) -> None:
    """Overwrite the counters in ``updates`` and add ``increments``, leaving the rest unchanged."""
    scorecard_dfs = [warehouse.read(SCORECARD)] if warehouse.exists(SCORECARD) else []
    if updates:
        scorecard_dfs = [scorecard.merge_latest_counters(*scorecard_dfs, *updates)]
    if increments is not None:
        scorecard_dfs = [scorecard.sum_counters(*scorecard_dfs, increments)]
    if scorecard_dfs:
        warehouse.replace(SCORECARD, *scorecard_dfs)


def count_index_runs(warehouse: Warehouse, responses: Responses) -> DataFrame:
    """Store the flood and drought counts per weekly run and return the scorecard increments.

    Increments are deltas against the previously stored counts, so reruns are idempotent and a
    corrected run reverses any overcount.
    """
    accepted_df = responses.accepted(INDEX_FEED)
    weekly_runs_df = hazards.get_weekly_runs(accepted_df)
    counts_df = hazards.count_weekly_extremes(
        hazards.filter_extreme_indices(hazards.extract_weekly_indices(accepted_df))
    )
    previous_counts_df = null_safe_semi_join(
        warehouse.read_or(COUNTED_RUNS, counts_df.limit(0)),
        weekly_runs_df,
        weekly_runs_df.columns,
    )
    written = warehouse.replace_keys(COUNTED_RUNS, counts_df, weekly_runs_df)
    return scorecard.compute_index_increments(written.read(), previous_counts_df)


def _publish(update_df: DataFrame, warehouse_dir: str | None) -> DataFrame:
    update_df = checkpoint(update_df)
    with Warehouse(update_df.sparkSession, warehouse_dir) as warehouse:
        update_scorecard(warehouse, update_df)
    return update_df


def typhoon_count(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Update and return the yearly count of typhoons that affected an office's area."""
    responses = Source(spark, source_dir).responses(runs)
    return _publish(scorecard.typhoon_counts(responses), warehouse_dir)


def dust_day_count(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
    cells: tuple[int, int] = DUST_CELL_RANGE,
) -> DataFrame:
    """Update and return the yellow-dust days per year, summed over the inclusive ``cells`` range.

    The established metric ends in November; pass ``cells=(2, 13)`` to include December.
    """
    responses = Source(spark, source_dir).responses(runs)
    return _publish(scorecard.dust_counts(responses, cells), warehouse_dir)


def forest_fire_count(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Update and return the yearly count of forest fires, skipping pages without a total."""
    responses = Source(spark, source_dir).responses(runs)
    return _publish(scorecard.fire_counts(responses), warehouse_dir)


def flood_drought_running_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Add weekly flood and drought counts to the scorecard and return running totals per run."""
    with Warehouse(spark, warehouse_dir) as warehouse:
        increments = count_index_runs(
            warehouse, Source(spark, source_dir).responses(runs)
        )
        update_scorecard(warehouse, increments=increments)
    return hazards.with_running_totals(warehouse.read(COUNTED_RUNS))


def _try_count_feed(feed: str, count: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return count()
    except (PySparkException, Py4JJavaError):
        log.exception("counting from %s failed", feed)
        return None


def count_all_feeds(warehouse: Warehouse, responses: Responses) -> list[str]:
    """Update the counters of every feed that succeeds and return the names of failed feeds."""

    def count_feed(feed: str) -> DataFrame:
        if feed == INDEX_FEED:
            return count_index_runs(warehouse, responses)
        return checkpoint(COUNTED_FEEDS[feed](responses))

    feeds = [*COUNTED_FEEDS, INDEX_FEED]
    tasks = (
        partial(_try_count_feed, feed, partial(count_feed, feed)) for feed in feeds
    )
    *updates, increments = results = run_in_parallel(warehouse.spark, *tasks)
    update_scorecard(warehouse, *filter(None, updates), increments=increments)
    return [feed for feed, result in zip(feeds, results) if result is None]


def disaster_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    runs: RunRange = ALL_RUNS,
) -> DataFrame:
    """Update all counters from the five feeds and return the scorecard.

    Feeds are processed independently. If one fails, its counters keep their previous values, the
    others are published, and then ``SourceFailedError`` is raised.
    """
    with Warehouse(spark, warehouse_dir) as warehouse:
        failed_feeds = count_all_feeds(
            warehouse, Source(spark, source_dir).responses(runs)
        )
    if failed_feeds:
        raise SourceFailedError(
            f"the scorecard keeps its earlier counts from {', '.join(failed_feeds)}"
        )
    return warehouse.serve(SCORECARD).drop(*scorecard.COUNTER_TIME_COLUMNS)
