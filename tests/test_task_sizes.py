"""Readings are aggregated in tasks of bounded size. All test rows are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazardlake import jobs, streaming
from hazardlake.jobs.raw_layer import RAINFALL
from hazardlake.operators import keyed
from hazardlake.storage import Table, Warehouse, by_month
from tests.support import at, day, json_body, rows, values
from tests.test_query_plans import first_stage, get_query_plan

GAUGES = range(20)
DAYS = [day("2024-08-10"), day("2024-08-14")]
FIRST = at("2024-08-14 01:00")
LAST = at("2024-08-14 02:00")


@pytest.fixture
def crowded(lake, monkeypatch):
    """Load 80 readings, half of them corrections, and set the target task size to two rows."""
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 2)
    lake.add("gauges", *({"obs_id": gauge} for gauge in GAUGES), kind="rain")
    keys = [{"obs_id": gauge, "obs_date": date} for gauge in GAUGES for date in DAYS]
    lake.add("gauge_readings", *keys, rainfall=2.0, data_key=LAST)
    lake.add("gauge_readings", *keys, rainfall=1.0, data_key=FIRST)
    return lake


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the first write to each table."""
    plans, original_write = {}, Warehouse._write

    def capture_plan_and_write(warehouse, table, df):
        plans.setdefault(table.name, df._jdf.queryExecution().simpleString())
        return original_write(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "_write", capture_plan_and_write)
    return plans


def assert_repartitioned_before_grouping(plan: str) -> None:
    stage = first_stage(plan, "gauge_readings")
    assert "Aggregate" not in stage
    assert int(re.match(r"\(obs_id#\d+L, obs_date#\d+, (\d+)\)", stage)[1]) >= 40


def assert_grouped_after_repartition(plan: str) -> None:
    aggregate_child = plan[plan.rindex("partial_max_by") :].splitlines()[1]
    repartition_match = re.search(
        r"obs_date#\d+, (\d+)\), REPARTITION_BY_NUM", aggregate_child
    )
    assert repartition_match and int(repartition_match[1]) >= 40


def max_rows_written_per_task(lake, table: Table) -> int:
    """Return the most rows written by one task, using the task number in each file name prefix."""
    rows_by_task = Counter()
    for partition_path in lake.warehouse.paths(table):
        for file in Path(lake.warehouse_dir, table.name, partition_path).glob("part-*"):
            rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


def test_task_size_stays_bounded_as_row_count_grows(crowded):
    for row_count in (10, 100, 1_000, 10_000):
        plan = get_query_plan(
            keyed.repartition_by_key(crowded.spark.range(row_count), ["id"], row_count)
        )
        assert (
            row_count / int(re.search(r"hashpartitioning\(id#\d+L, (\d+)\)", plan)[1])
            <= 8
        )


def test_stream_deduplicates_readings_in_bounded_tasks(crowded, written_plans):
    live_df = crowded.run(streaming.stream_readings_upsert)
    assert_grouped_after_repartition(written_plans["live/gauge_readings"])
    assert rows(live_df) == [
        (n, date, 2.0, None, None, LAST, FIRST) for n in GAUGES for date in DAYS
    ]


def test_collection_run_loads_existing_readings_in_bounded_tasks(
    crowded, written_plans
):
    crowded.respond("rain_gauges", json_body(content=[{"rfobscd": "1"}]))
    crowded.run(jobs.rainfall_collection_run)
    assert_grouped_after_repartition(written_plans[RAINFALL.table.name])
    stored_rows = rows(crowded.warehouse.read(RAINFALL.table), *RAINFALL.columns)
    assert stored_rows == [
        (gauge, date, 2.0, LAST) for gauge in GAUGES for date in DAYS
    ]


def test_collection_run_writes_month_partition_in_bounded_tasks(crowded):
    crowded.respond("rain_gauges", json_body(content=[{"rfobscd": "1"}]))
    crowded.run(jobs.rainfall_collection_run)
    assert max_rows_written_per_task(crowded, RAINFALL.table) <= 8
    stored_rows = rows(crowded.warehouse.read(RAINFALL.table), *RAINFALL.columns)
    assert stored_rows == [
        (gauge, date, 2.0, LAST) for gauge in GAUGES for date in DAYS
    ]


@pytest.mark.parametrize("counted", ["true", "day < '2024-08-01'"])
def test_skewed_null_and_uncounted_partitions_are_fully_written_in_bounded_tasks(
    lake, monkeypatch, counted
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    days = (
        [day("2024-07-01")] * 1_500
        + [day("2024-06-01")] * 5
        + [None, day("2024-08-01")] * 250
    )
    input_rows = list(enumerate(days))
    df = lake.spark.createDataFrame(input_rows, "id long, day date")
    table = Table("raw/days", by_month("day"), ("id",))
    with lake.warehouse as warehouse:
        warehouse.replace(table.drawn_from(df.filter(counted)), df)
    assert max_rows_written_per_task(lake, table) <= 200
    assert rows(lake.warehouse.read(table)) == input_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.water_level_detail, "mart/water_level_detail"),
        (streaming.stream_readings_upsert, "live/gauge_readings"),
        (streaming.stream_basin_level_counts, "state/counted_levels"),
    ],
)
def test_other_reading_tables_are_written_in_bounded_tasks(crowded, job, table):
    level_gauges = [{"obs_id": 100 + gauge} for gauge in GAUGES]
    crowded.add(
        "gauges",
        *level_gauges,
        kind="level",
        attn_level=1.0,
        warn_level=2.0,
        danger_level=3.0,
    )
    crowded.add(
        "gauge_readings",
        *level_gauges,
        obs_date=DAYS[0],
        water_level=1.5,
        data_key=LAST,
    )
    crowded.respond("level_readings", json_body(content=[]))
    crowded.run(job)
    assert max_rows_written_per_task(crowded, Table(table)) <= 8
