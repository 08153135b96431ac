"""Output table definitions: names and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from hazardlake.operators.keyed import estimate_partition_count

# Number of hash buckets for state that is looked up by key.
NUM_BUCKETS = 32

# Spark's partition directory value for nulls and empty strings.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# This many characters of any script, plus a digest, fit the 255-byte file name limit.
_MAX_READABLE_CHARS = 40


@dataclass(frozen=True)
class Folder:
    """The spec for one partition level, ``name=value``, with the value derived from one column.

    If ``name`` is the column itself, the column is stored in the path only.
    """

    name: str
    column: str
    derive: Callable[[Column], Column] = lambda value: value

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.derive(col(self.column)).alias(self.name)


def by_time(column: str, **formats: str) -> tuple[Folder, ...]:
    """Partition by date or timestamp parts, e.g. ``by_time("run_at", yyyy="yyyy", mm="MM")``."""
    return tuple(
        Folder(name, column, partial(F.date_format, format=date_format))
        for name, date_format in formats.items()
    )


def by_day(name: str, column: str) -> tuple[Folder, ...]:
    """Partition by day."""
    return by_time(column, **{name: "yyyy-MM-dd"})


def by_month(column: str) -> tuple[Folder, ...]:
    """Partition by month, as ``month=yyyyMM``."""
    return by_time(column, month="yyyyMM")


def by_digits(name: str, column: str, length: int) -> tuple[Folder, ...]:
    """Partition by a prefix of ``length`` digits; strings without one share a partition."""
    return (
        Folder(
            name, column, lambda text: regexp_extract(text, f"^[0-9]{{{length}}}", 0)
        ),
    )


def by_bucket(column: str, num_buckets: int = NUM_BUCKETS) -> tuple[Folder, ...]:
    """Hash-partition into a fixed number of buckets."""
    return (
        Folder("bucket", column, lambda value: pmod(xxhash64(value), lit(num_buckets))),
    )


def by_text(name: str, column: str) -> tuple[Folder, ...]:
    """Partition by a string. Long or unsafe values become a sanitized prefix plus a digest."""

    def to_partition_value(text: Column) -> Column:
        is_safe = text.rlike(rf"^[0-9a-z_]{{1,{_MAX_READABLE_CHARS}}}\z")
        prefix = substring(
            regexp_replace(text, r"[^\p{L}\p{N}_]", ""), 1, _MAX_READABLE_CHARS
        )
        digest = substring(sha2(text, 256), 1, 32)
        return when(is_safe, text).otherwise(concat(prefix, lit("-"), digest))

    return (Folder(name, column, to_partition_value),)


@dataclass(frozen=True)
class Table:
    """A Parquet table named ``layer/name``.

    For very large tables of narrow rows, set ``split_by`` to the key; see ``repartition_for_write``.
    """

    name: str
    folders: tuple[Folder, ...] = ()
    split_by: tuple[str, ...] = ()
    sources: tuple[DataFrame, ...] = field(default=(), compare=False, repr=False)

    def drawn_from(self, *sources: DataFrame) -> Table:
        """Return a copy that sizes a write from its ``sources``, which are cheaper to count."""
        return replace(self, sources=sources)


def _count_rows_per_partition(
    sources: Sequence[DataFrame], specs: Sequence[Folder]
) -> DataFrame:
    """Count rows per partition as ``_size``, deriving the partition once per distinct value."""
    columns = list(dict.fromkeys(spec.column for spec in specs))
    union_df = reduce(
        lambda acc, df: acc.union(df), (df.select(*columns) for df in sources)
    )
    counts_df = union_df.groupBy(*columns).agg(count("*").alias("_size"))
    return counts_df.groupBy(*map(Folder.value, specs)).agg(
        F.sum("_size").alias("_size")
    )


def repartition_for_write(
    df: DataFrame,
    specs: Sequence[Folder],
    split_by: Sequence[str] = (),
    sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add partition columns and repartition so each partition gets few files of bounded size.

    A write task sorts all its rows, and Spark sizes it by compressed bytes, which for narrow rows
    are a tenth of their in-memory size. With ``split_by``, rows are therefore counted eagerly per
    partition, using ``sources`` if given. Each partition gets a contiguous range of offsets, rows
    are hashed into their partition's range by that key, and the full range is split evenly across
    tasks. One row per partition is collected to the driver.
    """
    if not specs:
        return df
    partition_cols = {spec.name: spec.value() for spec in specs}
    output_df = df.withColumns(partition_cols)
    counts = (
        _count_rows_per_partition(sources or [df], specs).collect() if split_by else []
    )
    *offsets, total_rows = accumulate((row["_size"] for row in counts), initial=0)
    num_tasks = estimate_partition_count(df, total_rows)
    if num_tasks is None:
        return output_df.hint("rebalance", *partition_cols)
    partition_key = struct(*partition_cols)
    schema = output_df.select(partition_key.alias("_folder")).schema.toNullable()
    ranges_df = df.sparkSession.createDataFrame(
        [(row[:-1], start, row["_size"]) for row, start in zip(counts, offsets)],
        schema.add("_start", "long").add("_size", "long"),
    )
    joined_df = output_df.join(
        broadcast(ranges_df), partition_key == col("_folder"), "left"
    )
    # Partitions missing from the counts are spread over the full offset range.
    start = coalesce("_start", lit(0))
    size = coalesce("_size", lit(total_rows))
    row_offset = start + pmod(xxhash64(*split_by), size)
    task_id = (row_offset * num_tasks / total_rows).cast("int")
    return joined_df.repartitionById(num_tasks, task_id).drop(*ranges_df.columns)


def collect_partition_values(df: DataFrame) -> set[tuple[str, ...]]:
    """Collect distinct partition values to the driver as path strings, one row per partition."""
    distinct_df = df.select(
        *(col(name).cast("string") for name in df.columns)
    ).distinct()
    return {
        tuple(value or _NULL_PARTITION_VALUE for value in row)
        for row in distinct_df.collect()
    }


def filter_partition_paths(partitions_df: DataFrame, paths: Sequence[str]) -> list[str]:
    """Return the ``paths`` matching ``partitions_df``, which has one column per partition level."""
    target_values = collect_partition_values(partitions_df)

    def parse_partition_values(path: str) -> tuple[str, ...]:
        values_by_name = dict(
            segment.partition("=")[::2] for segment in path.split("/")
        )
        return tuple(unquote(values_by_name[name]) for name in partitions_df.columns)

    return [path for path in paths if parse_partition_values(path) in target_values]
