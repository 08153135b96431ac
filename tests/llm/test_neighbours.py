"""Tests comparing multi-probe LSH with brute-force nearest-neighbour search."""

from itertools import product

import numpy as np
import pytest

from hazardlake.llm import neighbours
from hazardlake.llm.stable_hashing import MultiProbeLsh, _normalize_and_pad_queries
from tests.llm.support import with_conflicting_columns
from tests.support import rows


def table(spark, records):
    df = spark.createDataFrame(list(records), "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df.coalesce(2))


def search_neighbours(spark, matrix, **options):
    vectors_df = table(spark, enumerate(matrix.tolist())).checkpoint()
    return rows(
        neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), **options
        )
    )


def brute_force_neighbours(matrix, k=20):
    results = []
    for query_id in range(0, len(matrix), 20):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(q, v, s) for q, _, v, s in actual} & {(q, v, s) for q, _, v, s in expected}
    ) / len(expected)


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven lengths"])
def test_recall_target_holds_beyond_tuning_queries(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3_000, 24))
    if shape == "clustered":
        matrix += 4 * rng.standard_normal((37, 24))[np.arange(3_000) % 37]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 1, (3_000, 1))
    actual = search_neighbours(spark, matrix, tuning_queries=30)
    expected = brute_force_neighbours(matrix)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert recall(actual, expected) >= 0.9


def test_splits_skewed_bucket_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_BYTES", 40 * 8 * 8)
    matrix = np.random.default_rng(2).standard_normal((600, 8))
    matrix[::3] = 10 * matrix[0]
    actual = search_neighbours(spark, matrix)
    expected = brute_force_neighbours(matrix)
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]
    assert recall(actual, expected) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    records = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 5.0]),
        (12, [3.0]),
        (12, [2.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, [*enumerate(invalid_vectors), *records, *records])
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 10")
    )
    assert rows(neighbours_df) == [(10, 1, 12, 3.0), (10, 2, 11, -2.0)]


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, records):
    neighbours_df = neighbours.find_nearest_neighbours(
        table(spark, records), table(spark, records)
    )
    assert neighbours_df.isEmpty()
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_probes_lowest_cost_perturbations_first_across_all_tables():
    index = MultiProbeLsh(dimensions=6, max_norm=1.0, tables=3, hashes=4, probes=40)
    query = np.random.default_rng(4).standard_normal((1, 6))
    (keys,), (slot_offsets,) = index._slots(_normalize_and_pad_queries(query))
    costs = {}
    for table_id, deltas in product(range(3), product((-1, 0, 1), repeat=4)):
        key = np.append(np.array(deltas) * index._random[2], keys[table_id]).sum(
            keepdims=True
        )
        boundary_distances = [
            {-1: x, 0: 0, 1: 1 - x}[delta]
            for x, delta in zip(slot_offsets[table_id], deltas)
        ]
        costs[index._numbered(key, table_id)[0]] = sum(
            distance**2 for distance in boundary_distances
        )
    probe_costs = [costs[bucket] for bucket in index.probe_sequences(query)[0]]
    assert probe_costs == pytest.approx(sorted(costs.values())[:40])
