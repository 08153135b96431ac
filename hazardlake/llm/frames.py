"""Helpers for preparing input DataFrames and applying Arrow functions in size-bounded chunks."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardlake.llm.arrays import run_bounds
from hazardlake.operators.skew import broadcast_if_small
from hazardlake.session import (
    MIN_ROWS_PER_TASK,
    checkpoint_and_coalesce,
    session_setting,
)

# Arrays derived from a text chunk use roughly 20x the chunk's size in memory.
CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
_ROW_BYTES = 64
# Flush a chunk once its total size, including non-text columns, reaches this limit.
_WIDE_CHUNK_BYTES = 16 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LARGE_TYPES_SETTING = "spark.sql.execution.arrow.useLargeVarTypes"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
# Task functions yield columns (arrays or lists) in output schema order.
Output = Iterable[Sequence]


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (as valid UTF-8, nulls as empty strings) and ``extra_cols``."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def estimate_shard_count(texts: DataFrame, bytes_per_shard: int) -> int:
    """Return the number of shards needed for about ``bytes_per_shard`` of input text each."""
    total_bytes = texts.agg(F.sum(octet_length("text").cast("bigint") + 1)).first()[0]
    return math.ceil((total_bytes or 1) / bytes_per_shard)


def deduplicate_by_key(
    rows: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``order_col`` per key.

    The duplicate check shuffles only the keys, so input with unique keys avoids a full shuffle.
    """
    rows = rows.where(col(key_col).isNotNull())
    if rows.groupBy(key_col).count().where("count > 1").isEmpty():
        return rows
    struct_df = rows.select(struct("*").alias("row"))
    order = struct(col("row")[order_col], to_json("row"))
    deduped_df = struct_df.groupBy(col("row")[key_col]).agg(
        max_by("row", order).alias("kept")
    )
    return deduped_df.select("kept.*")


def settled(rows: DataFrame, rows_per_task: int = MIN_ROWS_PER_TASK) -> DataFrame:
    """Run ``checkpoint_and_coalesce`` and delete the upstream shuffle files immediately.

    Otherwise Spark keeps them until the next garbage collection, and disk usage grows across steps.
    """
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return checkpoint_and_coalesce(rows, rows_per_task)


def _join_on_doc_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting small id sets to avoid shuffling the text."""
    ids = broadcast_if_small(
        checkpoint_and_coalesce(
            ids_df.select(col("doc_id").alias("named_id")).distinct()
        )
    )
    return docs.join(ids, docs["doc_id"] == ids["named_id"], how)


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids_df``."""
    return _join_on_doc_id(docs, ids_df, "semi")


def exclude_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids_df``."""
    return _join_on_doc_id(docs, ids_df, "anti")


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the workers' PYTHONPATH in case it is not installed there."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` unless the session already sets a limit.

    By default a batch takes up to 64 MB and is held twice off-heap in the executor and once more
    in the worker. Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Output], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to ``schema``."""
    spark = rows.sparkSession
    _add_package_to_worker_path(spark)
    _limit_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = spark.conf.get(_LARGE_TYPES_SETTING) == "true"
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, and the next task may need this memory for numpy.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    if len(batches) == 1:
        return batches[0]
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def iter_text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Rebatch rows into chunks of about ``chunk_bytes`` of ``text``, across batch boundaries."""
    buffer, current_chunk_id, text_bytes = [], 0, 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        chunk_ids = (text_bytes + np.cumsum(row_sizes)) // chunk_bytes
        text_bytes += row_sizes.sum()
        for start, end in pairwise(run_bounds(chunk_ids)):
            buffer_full = sum(part.nbytes for part in buffer) >= _WIDE_CHUNK_BYTES
            if buffer and (buffer_full or chunk_ids[start] != current_chunk_id):
                chunk, buffer = _concat_batches(buffer), []
                yield chunk
            buffer.append(batch.slice(start, end - start))
            current_chunk_id = chunk_ids[start]
    if buffer:
        yield _concat_batches(buffer)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole texts; it must return each chunk's output columns."""
    return map_partitions(
        rows, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    rows: DataFrame,
    key_col: str,
    func: Callable[[int, Batches], Output],
    schema: str,
    order: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Group by the integer ``key_col`` and stream each group, sorted by ``order``, to ``func``.

    Spark sizes partitions by bytes, so set ``num_partitions`` for small but compute-heavy inputs.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, end in pairwise(run_bounds(keys)):
                yield int(keys[start]), batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Output:
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    partitioned_df = (
        rows.repartition(num_partitions, key_col)
        if num_partitions
        else rows.repartition(key_col)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(key_col, *order), process_partition, schema
    )


def list_column(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
