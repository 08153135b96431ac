"""Broadcast and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# This many narrow rows (a few numbers or short strings) take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Target number of rows per salt bucket.
ROWS_PER_SALT = 100_000
# Only the most frequent keys are salted. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

SALT_COLUMN = "_part"


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Triggers a count."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df, max_rows) else df


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    rows_per_part: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides as an extra join key that spreads hot keys across tasks.

    Hot keys are found by counting the rows per key in ``df``. Their rows are assigned to salt
    buckets by hashing ``salt_by``, and only their ``lookup`` rows are replicated, once per bucket.
    """
    hot_keys = broadcast(
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_part).alias("_parts"))
        .filter(col("_parts") > 1)
        .orderBy(desc("_parts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_parts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_parts")
        )

    salted = with_salt(df, pmod(xxhash64(*salt_by), num_salts))
    return salted, with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    how: str = "inner",
    rows_per_part: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join to ``lookup``, salting the hot keys of ``df``. Supports inner, left, semi and anti."""
    salted, replicated_lookup = salt_hot_keys(df, lookup, keys, salt_by, rows_per_part)
    return salted.join(replicated_lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join a narrow ``lookup`` if its row count allows; otherwise use a salted join."""
    if fits_broadcast(lookup, max_broadcast_rows):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)
