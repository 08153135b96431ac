"""Test keyed, ordered and snapshot operators against handwritten cases and brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr

from hazardlake.operators import keyed, ordered, snapshots
from tests.support import at, rows, values

START = at("2024-08-01")


def test_current_versions_returns_entire_latest_row_including_nulls(spark):
    data = [(1, 5.0, 6.0, 1), (1, None, 7.0, 2), (1, None, 7.0, 2), (2, 1.0, None, 1)]
    df = spark.createDataFrame(data, "id int, a double, b double, version int")
    assert rows(keyed.current_versions(df, ["id"], "version")) == [data[1], data[3]]


def test_deduplication_and_joins_are_null_safe(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, 1), (None, 1), (1, 3)], "id int, n int"
    )
    assert rows(keyed.first_per_key(df, ["id"], ["n"])) == [(1, 3), (None, 1)]
    assert values(keyed.first_per_key_with_ties(df, ["id"], ["n"]), "n") == [1, 1, 3]
    assert values(keyed.null_safe_anti_join(df, df.filter("n = 2"), ["id"]), "n") == [3]
    assert values(keyed.null_safe_semi_join(df, df.filter("n < 3"), ["id"]), "n") == [
        1,
        1,
        2,
    ]


def test_upsert_overwrites_with_nulls_and_preserves_keep_columns(spark):
    schema = "id int, value int, created int"
    stored_df = spark.createDataFrame([(1, 10, 1), (2, 20, None), (3, 30, 1)], schema)
    incoming_df = spark.createDataFrame([(1, None, 2), (2, 21, 2), (4, 40, 2)], schema)
    merged_df = keyed.upsert(stored_df, incoming_df, ["id"], keep=["created"])
    assert rows(merged_df) == [(1, None, 1), (2, 21, None), (3, 30, 1), (4, 40, 2)]
    assert rows(keyed.upsert(merged_df, incoming_df, ["id"], keep=["created"])) == rows(
        merged_df
    )


def test_upsert_newer_prefers_incoming_row_unless_stored_row_is_newer(spark):
    schema = "id int, side string, version int"
    stored_df = spark.createDataFrame([(n, "stored", 5) for n in (1, 2, 3, 4)], schema)
    incoming_df = spark.createDataFrame(
        [(n, "new", n + 3) for n in (1, 2, 3, 5)], schema
    )
    merged_df = keyed.upsert_newer(stored_df, incoming_df, ["id"], "version", "won")
    assert values(merged_df.filter("won"), "id") == [2, 3, 5]
    assert values(merged_df.filter("side = 'new'"), "id") == [2, 3, 5]
    assert merged_df.count() == 5


@pytest.mark.parametrize("step", [timedelta(hours=6), timedelta(minutes=15)])
def test_asof_join_matches_brute_force(spark, step):
    rng = random.Random(1)

    def generate_events(count: int) -> list[tuple]:
        times = (START + step * rng.randrange(40) for _ in range(count))
        return [(rng.randrange(3), time, n) for n, time in enumerate(times)]

    left = generate_events(80)
    right = generate_events(30)
    schema = "key int, time timestamp_ntz, id int"
    joined_df = ordered.asof_join_forward(
        *(spark.createDataFrame(side, schema) for side in (left, right)),
        ["key"],
        "time",
        "next"
    )
    expected = [
        (
            left_id,
            min(
                ((t, n) for k, t, n in right if k == key and t >= time),
                default=(0, None),
            )[1],
        )
        for key, time, left_id in left
    ]
    assert rows(joined_df.select("id", col("next.id").alias("offer"))) == expected


def test_with_previous_matches_lag_across_hours_ties_and_nulls(spark):
    rng = random.Random(4)
    times = (START + timedelta(minutes=20 * rng.randrange(30)) for _ in range(90))
    data = [
        (n % 2, time, n, rng.choice([None, 1, 2, 3])) for n, time in enumerate(times)
    ]
    df = spark.createDataFrame(data, "key int, time timestamp_ntz, id int, size int")
    actual_df = ordered.with_previous(df, ["key"], ["time", "id"], "size", "before")
    expected_df = df.selectExpr(
        "id", "lag(size) OVER (PARTITION BY key ORDER BY time, id)"
    )
    assert rows(actual_df, "id", "before") == rows(expected_df)


@pytest.mark.parametrize("step", [timedelta(hours=9), timedelta(minutes=25)])
def test_diff_snapshots_matches_set_differences(spark, step):
    rng = random.Random(2)
    times = [START + step * n for n in range(12)]
    items_by_snapshot = {
        (source, time): rng.choices([None, "a", "b", "c"], k=3)
        for source in (1, 2)
        for time in times
    }
    df = spark.createDataFrame(
        [(*key, item) for key, items in items_by_snapshot.items() for item in items],
        "source int, time timestamp_ntz, item string",
    )
    is_baseline = expr("source = 1 AND time = TIMESTAMP_NTZ '2024-08-01'")
    changes_df = snapshots.diff_snapshots(
        df.filter(~is_baseline), df.filter(is_baseline), ["source"], "time", ["item"]
    )
    expected = set()
    for (source, time), items in items_by_snapshot.items():
        previous = set(items_by_snapshot.get((source, time - step), []))
        if (source, time) != (1, START):
            expected |= {
                (source, time, item, item in items) for item in previous ^ set(items)
            }
    assert set(rows(changes_df)) == expected
    assert changes_df.count() == len(expected)


@pytest.mark.parametrize("step", [timedelta(hours=5), timedelta(minutes=12)])
def test_drop_stale_snapshots_matches_running_max_filter(spark, step):
    rng = random.Random(3)
    offsets = (step * (n // 2 - rng.randrange(4)) for n in range(60))
    arrivals = [(1, START + offset, n) for n, offset in enumerate(offsets)]
    df = spark.createDataFrame(arrivals, "source int, time timestamp_ntz, arrival int")
    expected = [
        n
        for _, time, n in arrivals
        if all(time > other for _, other, _ in arrivals[:n])
    ]
    fresh_df = snapshots.drop_stale_snapshots(df, ["source"], "time", "arrival")
    assert values(fresh_df, "arrival") == expected


def test_replace_snapshots_overwrites_only_older_or_equal_versions(spark):
    schema = "source int, time int, item string"
    stored_df = spark.createDataFrame([(n, 5, "old") for n in (1, 2, 3, None)], schema)
    incoming_df = spark.createDataFrame(
        [(1, 4, "new"), (2, 5, "new"), (None, 6, "new")] * 2, schema
    )
    replaced_df = snapshots.replace_snapshots(
        stored_df, incoming_df, ["source"], ["time"]
    )
    assert values(replaced_df.filter("item = 'old'"), "source") == [1, 3]
    assert values(replaced_df.filter("item = 'new'"), "source") == [2, 2, None, None]
    assert values(
        snapshots.filter_newer_than_stored(
            incoming_df, stored_df, ["source"], ["time"]
        ),
        "time",
    ) == [6, 6]
