"""Key-based operators for ranking, deduplication, joins and upserts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

SortOrder = Sequence[Column | str]

# Aggregation state for this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
# Spark's default bypass-merge threshold: up to this many partitions, shuffle writes do not buffer
# rows in memory. Partitions therefore grow by a bounded factor before more are added.
_UNBUFFERED_TASKS = 200
_MAX_TASK_GROWTH = 4


def estimate_partition_count(rows: DataFrame, count: int) -> int | None:
    """Return how many bounded-size partitions ``count`` rows need, or None if they fit in one."""
    if count <= ROWS_PER_TASK:
        return None
    target = count / ROWS_PER_TASK
    num_partitions = math.ceil(
        max(min(target, _UNBUFFERED_TASKS), target / _MAX_TASK_GROWTH)
    )
    return max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)


def repartition_by_key(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition up to ``count`` rows by key into bounded-size partitions; skip small inputs.

    Spark sizes tasks by compressed bytes and partially aggregates each task's rows before the
    shuffle. With nearly unique keys, that saves nothing and holds a whole file split in memory.
    A subsequent aggregation or window on ``keys`` needs no additional shuffle.
    """
    num_partitions = estimate_partition_count(rows, count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, count: int, place: str
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in the column ``place``.

    Spark applies the limit in every input task before the shuffle (a partial WindowGroupLimit), so
    a hot key shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(place, row_number).filter(col(place) <= count)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``. Null keys compare equal."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def first_per_key_with_ties(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return each key's rows tied for first by ``order``. The limit also applies pre-shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def current_versions(
    rows: DataFrame, keys: Sequence[str], version: str, least: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest ``version`` per key. Tied rows must be duplicates.

    This precondition lets each column be aggregated independently, which keeps the work in a
    code-generated hash aggregate with no sort. Columns in ``least`` take their minimum instead.
    Triggers an eager count to bound the number of keys per task.
    """
    aggs = {name: max_by(name, version) for name in rows.columns if name not in keys}
    aggs |= {version: F.max(version)} | {name: F.min(name) for name in least}
    repartitioned = repartition_by_key(rows, keys, rows.count())
    latest = repartitioned.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return latest.select(*rows.columns)


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint Spark to use a sort-merge join for the next join on ``rows``.

    Spark estimates table size from file size, and readings or forecasts compress so well that
    millions of rows can appear small enough to broadcast.
    """
    return rows.hint("merge")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup = other.select(*(col(key).alias(f"_known_{key}") for key in keys)).distinct()
    return rows.join(
        lookup, [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys], how
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``other``. Nulls compare equal and duplicates are kept."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``other``. Nulls compare equal and duplicates are kept."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def filter_unsent_alerts(
    due: DataFrame, sent: DataFrame, content: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Return the ``due`` alerts not yet ``sent``, matching on ``content`` and ``origin`` columns.

    Late-arriving data can change an alert's ``origin``. To avoid resending it, each sent alert that
    is no longer due suppresses one due alert with the same ``content``, earliest first.
    """

    def rank_unmatched(rows: DataFrame, other: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*content).orderBy(*origin))
        return null_safe_anti_join(rows, other, [*content, *origin]).withColumn(
            "_turn", row_number
        )

    return null_safe_anti_join(
        rank_unmatched(due, sent), rank_unmatched(sent, due), [*content, "_turn"]
    ).drop("_turn")


def _full_outer_join_as_structs(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, packing each side into a ``stored`` or ``incoming`` struct."""
    return stored.select(*keys, struct("*").alias("stored")).join(
        incoming.select(*keys, struct("*").alias("incoming")), list(keys), "full"
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` like SQL MERGE: update matches and insert the rest.

    Both sides must be unique on ``keys``, and null keys never match. Columns in ``keep`` are not
    updated on a match.
    """
    old, new = col("stored"), col("incoming")
    prefer_new = coalesce(new, old)
    prefer_old = coalesce(old, new)
    return _full_outer_join_as_structs(
        stored, incoming.select(*stored.columns), keys
    ).select(
        *(
            (prefer_old if name in keep else prefer_new)[name].alias(name)
            for name in stored.columns
        )
    )


def upsert_newer(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: str,
    flag_col: str,
) -> DataFrame:
    """Like ``upsert``, but keep the stored row if it has a higher ``version``.

    Adds the boolean column ``flag_col``, which is true where the incoming row was applied.
    """
    old, new = col("stored"), col("incoming")
    use_incoming = coalesce(new[version] >= old[version], old.isNull())
    return (
        _full_outer_join_as_structs(stored, incoming.select(*stored.columns), keys)
        .select(
            when(use_incoming, new).otherwise(old).alias("row"),
            use_incoming.alias(flag_col),
        )
        .select("row.*", flag_col)
    )
