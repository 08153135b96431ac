"""Operators for snapshot series, where each poll captures the full state of a source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from hazardlake.operators.keyed import first_per_key_with_ties
from hazardlake.operators.ordered import with_min_following


def get_latest_snapshots(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all rows of each source's latest snapshot by the ``order`` columns."""
    return first_per_key_with_ties(df, keys, [desc(column) for column in order])


def replace_snapshots(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    redone: Column | None = None,
) -> DataFrame:
    """Keep each source's latest snapshot across both inputs, preferring ``incoming`` on ties.

    ``redone`` marks reprocessed stored snapshots, which even an older incoming snapshot replaces.
    """
    is_valid = lit(True) if redone is None else ~redone
    combined = stored.withColumns(
        {"_stands": is_valid, "_incoming": lit(False)}
    ).unionByName(incoming.withColumns({"_stands": lit(True), "_incoming": lit(True)}))
    return get_latest_snapshots(
        combined, keys, ["_stands", *order, "_incoming"]
    ).select(*stored.columns)


def filter_newer_than_stored(
    df: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    or_equal: bool = False,
) -> DataFrame:
    """Return the rows past their source's high-water mark in ``stored``, compared by ``order``."""
    version = struct(*order)
    high_water_mark = col("_reached")
    max_versions = stored.groupBy(struct(*keys).alias("_source")).agg(
        F.max(version).alias("_reached")
    )
    is_stale = version < high_water_mark if or_equal else version <= high_water_mark
    return df.join(
        max_versions, (struct(*keys) == col("_source")) & is_stale, "left_anti"
    )


def drop_stale_snapshots(
    df: DataFrame, keys: Sequence[str], time_col: str, arrival_col: str
) -> DataFrame:
    """Drop snapshots that arrived after one from the same source with an equal or later timestamp.

    ``arrival_col`` must uniquely identify a snapshot and increase in arrival order.
    """
    first_arrivals = df.groupBy(*keys, time_col).agg(
        F.min(arrival_col).alias(arrival_col)
    )
    in_order = with_min_following(
        first_arrivals, keys, time_col, col(arrival_col), "_overtaker"
    ).filter(col("_overtaker").isNull() | (col(arrival_col) < col("_overtaker")))
    return df.join(in_order.select(arrival_col), arrival_col, "left_semi").select(
        *df.columns
    )


def find_snapshots_to_recompare(
    changed: DataFrame, current: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the snapshots needed to recompute diffs after some were added, replaced or emptied.

    Both inputs identify snapshots by key and timestamp: ``changed`` lists the modified ones, and
    ``current`` lists all that now exist. Changed snapshots and their successors are flagged as
    ``affected``; the remaining results are their immediate predecessors.
    """
    timeline = (
        current.select(*keys, time_col, lit(True).alias("_exists"))
        .unionByName(changed.select(*keys, time_col, lit(False).alias("_exists")))
        .groupBy(*keys, time_col)
        .agg(F.max("_exists").alias("_exists"), (~F.min("_exists")).alias("_changed"))
    )
    timeline = with_min_following(
        timeline, keys, time_col, when(col("_exists"), col(time_col)), "_next"
    )
    affected = timeline.filter("_changed").select(
        *keys, explode(array(time_col, "_next")).alias(time_col)
    )
    preceding = timeline.filter("_exists").join(
        affected.toDF(*keys, "_next"), [*keys, "_next"], "semi"
    )
    return (
        affected.dropna(subset=[time_col])
        .withColumn("affected", lit(True))
        .unionByName(preceding.select(*keys, time_col, lit(False).alias("affected")))
        .groupBy(*keys, time_col)
        .agg(F.max("affected").alias("affected"))
    )


def diff_snapshots(
    df: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the rows added or removed between consecutive snapshots of each source.

    ``baseline`` holds at most one earlier snapshot per source; a source without one starts out
    empty. The result has the keys, the later snapshot's timestamp, ``compare_cols`` and an
    ``appeared`` flag. Nulls compare equal and duplicates count once.

    Each row is emitted for its own snapshot and the next, and a single aggregation keeps the rows
    present on only one side. A whole snapshot is never collected into one task.
    """
    columns = [*keys, time_col, *compare_cols]
    snapshots = df.select(*columns, col(time_col).alias("_own")).unionByName(
        baseline.select(*columns), allowMissingColumns=True
    )
    snapshot_times = snapshots.select(*keys, time_col).distinct()
    next_times = with_min_following(
        snapshot_times, keys, time_col, col(time_col), "_next"
    )
    return (
        snapshots.join(next_times, [*keys, time_col])
        .select(
            *keys,
            *compare_cols,
            posexplode(array("_own", "_next")).alias("_side", time_col),
        )
        .filter(col(time_col).isNotNull())
        .groupBy(*columns)
        .agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
        .filter(col("_first") == col("_last"))
        .select(*columns, (col("_first") == 0).alias("appeared"))
    )
