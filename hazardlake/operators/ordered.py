"""Time-series operators that avoid processing a key's entire history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    date_sub,
    desc,
    greatest,
    least,
    row_number,
    struct,
)

from hazardlake.functions.periods import start_of_hour


def consecutive_days_group_id(keys: Sequence[str], date_col: str) -> Column:
    """Return a group id for each run of consecutive days within a key (gaps and islands).

    Within a run, the date minus the row number is constant. Each key must have at most one row
    per day, so the number of days bounds the window size.
    """
    return date_sub(
        date_col, row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )


def _with_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    backwards: bool,
    inclusive: bool = False,
) -> DataFrame:
    """Replace ``value_col`` with its max over earlier rows, or min over later ones if ``backwards``.

    Each key is bucketed by hour: one window runs within the row's hour, and a second runs over
    hourly aggregates to cover the other hours. ``df`` is scanned twice.
    """
    order, agg_fn, combine = (
        (desc, F.min, least) if backwards else (asc, F.max, greatest)
    )
    df = df.withColumn("_hour", start_of_hour(col(time_col)))
    preceding = (Window.unboundedPreceding, -1)
    within_hour = Window.partitionBy(*keys, "_hour").orderBy(order(time_col))
    if not inclusive:
        within_hour = within_hour.orderBy(
            order(time_col), order(value_col)
        ).rowsBetween(*preceding)
    across_hours = (
        Window.partitionBy(*keys).orderBy(order("_hour")).rowsBetween(*preceding)
    )
    carryover = (
        df.groupBy(*keys, "_hour")
        .agg(agg_fn(value_col).alias(value_col))
        .select(*keys, "_hour", agg_fn(value_col).over(across_hours).alias("_carried"))
    )
    return (
        df.withColumn(value_col, agg_fn(value_col).over(within_hour))
        .join(carryover, [*keys, "_hour"])
        .withColumn(value_col, combine(value_col, "_carried"))
        .drop("_hour", "_carried")
    )


def with_min_following(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value`` over later rows of the same (non-null) key.

    With ``inclusive``, rows with the same timestamp are included. Otherwise, timestamps must be
    unique within each key.
    """
    with_value = df.withColumn(output_col, value)
    return _with_running_extreme(
        with_value, keys, time_col, output_col, backwards=True, inclusive=inclusive
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col`` per (non-null) key, like ``lag``.

    ``order`` is a timestamp column followed by its tie-breaker columns.
    """
    with_value = df.withColumn(output_col, struct(*order, value_col))
    lagged = _with_running_extreme(
        with_value, keys, order[0], output_col, backwards=False
    )
    return lagged.withColumn(output_col, col(output_col)[value_col])


def asof_join_forward(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    order_by: str | None = None,
) -> DataFrame:
    """As-of join each row to the first candidate with the same key at or after its timestamp.

    The match is added as the struct ``output_col``, or null if there is none. Candidates are ranked
    by ``order_by`` (default ``time_col``), then by their remaining columns. Both sides are unioned
    into one timeline, so row-candidate pairs are never materialized.
    """
    order = dict.fromkeys(
        [order_by or time_col, *(c for c in candidates.columns if c not in keys)]
    )
    candidate_structs = candidates.select(
        *keys, time_col, struct(*order).alias("_candidate")
    )
    timeline = df.unionByName(candidate_structs, allowMissingColumns=True)
    return (
        with_min_following(
            timeline, keys, time_col, col("_candidate"), output_col, inclusive=True
        )
        .filter(col("_candidate").isNull())
        .select(*df.columns, output_col)
    )
