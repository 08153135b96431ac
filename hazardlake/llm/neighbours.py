"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

The buckets of each hash table are partitioned into cells of bounded size. Each vector is shuffled
to one cell per table, and each query to the cells of the buckets it probes. Candidates are reranked
by exact inner product within each cell, then the top results are merged across tables. Neither side
is broadcast, and cells skewed by too many vectors or queries are split by salting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    sqrt,
    xxhash64,
)

from hazardlake.llm.arrays import offsets_to_segment_ids, run_bounds
from hazardlake.llm.frames import (
    Batches,
    Output,
    list_column,
    map_groups,
    map_partitions,
    deduplicate_by_key,
)
from hazardlake.llm.stable_hashing import MultiProbeLsh
from hazardlake.operators.skew import SALT_COLUMN, salt_hot_keys
from hazardlake.session import checkpoint

# Target memory footprint of a cell's vectors; cells twice this size are split.
CELL_BYTES = 32 << 20
# Approximate limit on the probes, scores or vector components a task processes at once.
_ELEMENTS_PER_BATCH = 1 << 19
_QUERY_BATCH_SIZE = 4096

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _prepare_vectors(df: DataFrame) -> DataFrame:
    # Keep single-precision input until a task computes with it, which halves the shuffle size.
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    df = df.filter(is_finite & exists(vector, lambda x: x != 0))
    typed_df = df.select(col("vec_id").cast("bigint"), vector.alias("vector"))
    return deduplicate_by_key(typed_df, "vec_id", "vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _route_to_cells(
    df: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    index: MultiProbeLsh,
    cells: int,
) -> DataFrame:
    """Emit each row once per cell that its buckets map to, with its buckets in that cell."""
    elements_per_row = max(index.probes, min(index.probes, cells) * index.dimensions)
    chunk_size = max(1, _ELEMENTS_PER_BATCH // elements_per_row)

    def route_partition(batches: Batches) -> Output:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                buckets = bucket_fn(_to_matrix(chunk["vector"], index.dimensions))
                row_idx = np.repeat(np.arange(len(buckets)), buckets.shape[1])
                cell_order = np.argsort(buckets % cells, axis=1, kind="stable")
                buckets = np.take_along_axis(buckets, cell_order, axis=1).ravel()
                bounds = run_bounds(row_idx, buckets % cells)
                routed_rows = chunk.take(row_idx[bounds[:-1]])
                yield buckets[bounds[:-1]] % cells, *routed_rows.columns, list_column(
                    bounds, buckets
                )

    input_ddl = df.schema.toNullable().toDDL()
    return map_partitions(
        df, route_partition, f"cell bigint, {input_ddl}, buckets array<bigint>"
    )


class _CellMembers:
    """The vectors or queries in one cell, indexed by bucket."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimensions: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.matrix = _to_matrix(rows["vector"], dimensions)
        buckets = pc.list_flatten(rows["buckets"]).to_numpy()
        order = np.argsort(buckets)
        buckets, row_idx = (
            buckets[order],
            pc.list_parent_indices(rows["buckets"]).to_numpy()[order],
        )
        spans = pairwise(run_bounds(buckets).tolist())
        self.by_bucket = {
            int(buckets[start]): row_idx[start:end] for start, end in spans
        }


class _TopKCandidates:
    """Tracks the candidates that can still rank in the top ``count`` for their query.

    Rounding in matrix products varies by position, so they are only used to prune candidates, with
    an error margin. The rest are rescored in a fixed summation order, which keeps ties exact.
    """

    def __init__(
        self, queries: _CellMembers, vectors: _CellMembers, count: int, max_norm: float
    ) -> None:
        self.queries = queries
        self.stored = vectors
        self.count = count
        rounding_error = 4 * np.finfo(float).eps * queries.matrix.shape[1]
        self.margins = (
            rounding_error * max_norm * np.linalg.norm(queries.matrix, axis=1)
        )
        # Running top scores for each query, with the lowest in the first column.
        self.best = np.full((len(queries.ids), count), np.finfo(float).min)
        self.pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self.added = 0

    def _may_stay(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return scores >= self.best[query_idx, 0] - self.margins[query_idx]

    def compare(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        scores = self.queries.matrix[query_idx] @ self.stored.matrix[vector_idx].T
        scores[self.queries.ids[query_idx, None] == self.stored.ids[vector_idx]] = (
            -np.inf
        )
        merged = np.partition(
            np.hstack([self.best[query_idx], scores]), len(vector_idx), axis=1
        )
        self.best[query_idx] = merged[:, len(vector_idx) :]
        rows, cols = np.nonzero(self._may_stay(query_idx[:, None], scores))
        self.pairs.append((query_idx[rows], vector_idx[cols], scores[rows, cols]))
        self.added += len(rows)
        if self.added > _ELEMENTS_PER_BATCH:
            self.pairs, self.added = [self.reranked()], 0

    def reranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vector_idx, scores = map(np.concatenate, zip(*self.pairs))
        is_candidate = self._may_stay(query_idx, scores)
        query_idx, vector_idx, scores = (
            query_idx[is_candidate],
            vector_idx[is_candidate],
            scores[is_candidate],
        )
        chunk_size = max(1, _ELEMENTS_PER_BATCH // self.stored.matrix.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            products = (
                self.queries.matrix[query_idx[chunk]]
                * self.stored.matrix[vector_idx[chunk]]
            )
            scores[chunk] = np.cumsum(products, axis=1)[:, -1]
        order = np.lexsort((self.stored.ids[vector_idx], -scores, query_idx))
        bounds = run_bounds(query_idx[order])
        order = order[
            np.arange(len(order)) - bounds[offsets_to_segment_ids(bounds)] < self.count
        ]
        return query_idx[order], vector_idx[order], scores[order]


def _find_nearest_in_cell(
    queries: _CellMembers, vectors: _CellMembers, count: int, max_norm: float
) -> Sequence:
    top_k = _TopKCandidates(queries, vectors, count, max_norm)
    for bucket in queries.by_bucket.keys() & vectors.by_bucket.keys():
        bucket_queries = queries.by_bucket[bucket]
        bucket_vectors = vectors.by_bucket[bucket]
        for start in range(
            0,
            len(bucket_vectors),
            chunk_size := _ELEMENTS_PER_BATCH // len(bucket_queries),
        ):
            top_k.compare(bucket_queries, bucket_vectors[start : start + chunk_size])
    query_idx, vector_idx, scores = top_k.reranked()
    return queries.ids[query_idx], vectors.ids[vector_idx], scores


def _search(
    vectors: DataFrame, size: int, queries: DataFrame, index: MultiProbeLsh, count: int
) -> DataFrame:
    """Return the top ``count`` vectors in each query's probed buckets, out of ``size`` in total."""
    vectors_per_cell = max(1, CELL_BYTES // (8 * index.dimensions))
    cells = index.tables * math.ceil(size / vectors_per_cell)
    vector_rows = _route_to_cells(vectors, index.buckets, index, cells).withColumn(
        "asks", lit(False)
    )
    query_rows = _route_to_cells(
        queries, index.probe_sequences, index, cells
    ).withColumn("asks", lit(True))

    def merge_salt_into_cell(dfs: Sequence[DataFrame]) -> list[DataFrame]:
        return [
            df.withColumn("cell", xxhash64("cell", SALT_COLUMN)).drop(SALT_COLUMN)
            for df in dfs
        ]

    vector_rows, query_rows = merge_salt_into_cell(
        salt_hot_keys(
            vector_rows, query_rows, ["cell"], ["vec_id"], 2 * vectors_per_cell
        )
    )
    query_rows, vector_rows = merge_salt_into_cell(
        salt_hot_keys(checkpoint(query_rows), vector_rows, ["cell"], ["vec_id"])
    )

    def search_cell(_: int, batches: Batches) -> Output:
        vector_batches, cell_vectors = [], None
        for batch in batches:
            if cell_vectors is None:
                vector_batches.append(batch.filter(pc.invert(batch["asks"])))
            query_batch = batch.filter(batch["asks"])
            for start in range(0, query_batch.num_rows, _QUERY_BATCH_SIZE):
                cell_vectors = cell_vectors or _CellMembers(
                    pa.Table.from_batches(vector_batches), index.dimensions
                )
                query_chunk = _CellMembers(
                    query_batch.slice(start, _QUERY_BATCH_SIZE), index.dimensions
                )
                yield _find_nearest_in_cell(
                    query_chunk, cell_vectors, count, index.max_norm
                )

    pairs = map_groups(
        vector_rows.unionByName(query_rows),
        "cell",
        search_cell,
        _PAIR_SCHEMA,
        order=["asks"],
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= count).distinct()


def _compute_ground_truth(
    vectors: DataFrame,
    size: int,
    sample: DataFrame,
    exhaustive_index: MultiProbeLsh,
    count: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each query in a bounded ``sample`` with the vectors of its exact nearest neighbours."""
    neighbours = _search(vectors, size, sample, exhaustive_index, count)
    pairs = neighbours.join(broadcast(sample.toDF("query_id", "query")), "query_id")
    table = vectors.join(broadcast(pairs), "vec_id").toArrow().sort_by("query_id")
    query_matrix, neighbour_matrix = (
        _to_matrix(table[name], exhaustive_index.dimensions)
        for name in ("query", "vector")
    )
    spans = pairwise(run_bounds(table["query_id"].to_numpy()))
    return [(query_matrix[start], neighbour_matrix[start:end]) for start, end in spans]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    tables: int = 16,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score``. Ties go to the smaller id, and a query never matches its own
    id. Every vector is indexed. Slot width, hashes and probes are tuned to reach ``recall`` against
    an exhaustive search on at most ``tuning_queries`` queries, sampled by a hash of their id.
    Queries whose probes return too few vectors fall back to exhaustive search.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. For duplicate ids, the greatest vector is kept. Shorter vectors are
    zero-padded. Other columns are ignored; if either input is empty, no rows are returned.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x**2))
    vector_stats = vectors.agg(F.count("*"), F.max(norm), F.max(F.size("vector")))
    num_vectors, max_norm, max_vector_dim = vector_stats.first()
    max_query_dim = queries.agg(F.max(F.size("vector"))).first()[0]
    if not num_vectors or not max_query_dim:
        schema = "query_id bigint, rank int, vec_id bigint, score double"
        return vectors.sparkSession.createDataFrame([], schema)
    exhaustive_index = MultiProbeLsh(
        max(max_vector_dim, max_query_dim), max_norm, seed=seed
    )
    sample = checkpoint(queries.orderBy(xxhash64("vec_id")).limit(tuning_queries))
    ground_truth = _compute_ground_truth(
        vectors, num_vectors, sample, exhaustive_index, count
    )
    index = exhaustive_index.tuned(ground_truth, num_vectors, tables, recall)
    neighbours = checkpoint(_search(vectors, num_vectors, queries, index, count))
    complete_query_ids = neighbours.filter(col("rank") == count).select("query_id")
    incomplete_queries = checkpoint(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "anti")
    )
    if incomplete_queries.isEmpty():
        return neighbours
    fallback_neighbours = _search(
        vectors, num_vectors, incomplete_queries, exhaustive_index, count
    )
    return neighbours.join(complete_query_ids, "query_id", "semi").unionByName(
        fallback_neighbours
    )
