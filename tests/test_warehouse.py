"""Warehouse commits are atomic and rewrite only the affected partitions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from hazardlake.errors import ConcurrentWriteError
from hazardlake.operators.keyed import upsert
from hazardlake.session import get_checkpoint_dir
from hazardlake.storage import Folder, Table, Warehouse
from hazardlake.storage.warehouse import DATABASE_CONF_KEY
from tests.support import rows, values

UNPARTITIONED_TABLE = Table("mart/flat")
PARTITIONED_TABLE = Table("raw/parts", (Folder("part", "part"),))


@pytest.fixture
def frame(spark):
    return lambda *input_rows: spark.createDataFrame(
        input_rows, "part string, id int, value int"
    ).coalesce(1)


def list_partition_files(warehouse: Warehouse, part: str) -> list[str]:
    return [
        file
        for file in warehouse.read(PARTITIONED_TABLE).inputFiles()
        if f"/part={part}/" in file
    ]


def test_writes_are_visible_to_other_readers_only_after_commit(lake, frame):
    with lake.warehouse as warehouse:
        warehouse.replace(UNPARTITIONED_TABLE, frame(("a", 1, 1)))
        warehouse.append(PARTITIONED_TABLE, warehouse.read(UNPARTITIONED_TABLE))
        assert not lake.warehouse.exists(UNPARTITIONED_TABLE)
    assert (
        rows(lake.warehouse.read(UNPARTITIONED_TABLE))
        == rows(lake.warehouse.read(PARTITIONED_TABLE))
        == [("a", 1, 1)]
    )
    assert lake.warehouse.release.figures[UNPARTITIONED_TABLE.name] == {
        "rows_written": 1
    }


def test_failed_job_leaves_all_tables_unchanged(lake, frame):
    with lake.warehouse as warehouse:
        warehouse.replace(UNPARTITIONED_TABLE, frame(("a", 1, 1)))
    with pytest.raises(PySparkException), lake.warehouse as warehouse:
        warehouse.replace(UNPARTITIONED_TABLE, frame(("a", 1, 2)))
        warehouse.replace(
            PARTITIONED_TABLE,
            frame(("a", 1, 2)).filter(raise_error(lit("lost")).isNull()),
        )
    assert values(lake.warehouse.read(UNPARTITIONED_TABLE), "value") == [1]
    assert not lake.warehouse.exists(PARTITIONED_TABLE)


def test_reader_keeps_its_snapshot_after_overwrite(lake, frame):
    with lake.warehouse as warehouse:
        warehouse.replace(UNPARTITIONED_TABLE, frame(("a", 1, 1)))
    snapshot_df = lake.warehouse.read(UNPARTITIONED_TABLE)
    with lake.warehouse as warehouse:
        warehouse.replace(
            UNPARTITIONED_TABLE, snapshot_df.withColumn("value", col("value") + 1)
        )
    assert values(snapshot_df, "value") == [1]
    assert values(lake.warehouse.read(UNPARTITIONED_TABLE), "value") == [2]


def test_concurrent_writes_conflict_only_on_same_table(lake, frame):
    with lake.warehouse as slow_writer:
        slow_writer.replace(UNPARTITIONED_TABLE, frame(("a", 1, 1)))
        with lake.warehouse as fast_writer:
            fast_writer.replace(PARTITIONED_TABLE, frame(("a", 1, 1)))
    assert set(lake.warehouse.release.tables) == {
        UNPARTITIONED_TABLE.name,
        PARTITIONED_TABLE.name,
    }

    with pytest.raises(ConcurrentWriteError), lake.warehouse as slow_writer:
        slow_writer.append(UNPARTITIONED_TABLE, frame(("a", 2, 2)))
        with lake.warehouse as fast_writer:
            fast_writer.append(UNPARTITIONED_TABLE, frame(("a", 3, 3)))
    assert values(lake.warehouse.read(UNPARTITIONED_TABLE), "id") == [1, 3]


def test_merge_rewrites_only_affected_partitions(lake, frame):
    with lake.warehouse as warehouse:
        warehouse.replace(
            PARTITIONED_TABLE, frame(("a", 1, 1), ("b", 1, 1), ("b", 2, 1))
        )
        original_files = list_partition_files(warehouse, "a")
        merge_result = warehouse.merge(
            PARTITIONED_TABLE,
            frame(("b", 2, 9), ("c", 1, 9)),
            lambda existing_df, updates_df: upsert(
                existing_df, updates_df, ["part", "id"]
            ),
        )
    assert merge_result.count == 2
    assert rows(merge_result.read()) == [("b", 1, 1), ("b", 2, 9), ("c", 1, 9)]
    assert list_partition_files(lake.warehouse, "a") == original_files


@pytest.mark.parametrize("part", [None, "a/b", "50%", "{x}", "a=b [*]", "한글"])
def test_replace_keys_handles_null_and_special_character_partition_values(
    lake, frame, part
):
    with lake.warehouse as warehouse:
        warehouse.replace(
            PARTITIONED_TABLE,
            frame((part, 1, 1), (part, None, 1), (part, 2, 1), ("z", 1, 1)),
        )
        original_files = list_partition_files(warehouse, "z")
        keys = frame((part, 1, 0), (part, None, 0)).drop("value")
        warehouse.replace_keys(PARTITIONED_TABLE, frame((part, 1, 9)), keys)
    assert set(rows(lake.warehouse.read(PARTITIONED_TABLE))) == {
        (part, 1, 9),
        (part, 2, 1),
        ("z", 1, 1),
    }
    assert list_partition_files(lake.warehouse, "z") == original_files


def test_read_with_near_prunes_partitions(lake, frame):
    with lake.warehouse as warehouse:
        warehouse.replace(PARTITIONED_TABLE, frame(("a", 1, 1), ("b", 2, 1)))
    assert warehouse.read(
        PARTITIONED_TABLE, near=frame(("b", 0, 0))
    ).inputFiles() == list_partition_files(warehouse, "b")


def test_empty_append_creates_table_but_no_further_release(lake, frame):
    for _ in range(2):
        with lake.warehouse as warehouse:
            warehouse.append(PARTITIONED_TABLE, frame())
    assert lake.warehouse.release.number == 1
    assert lake.warehouse.read(PARTITIONED_TABLE).dtypes == frame().dtypes


def test_published_tables_can_be_queried_by_name(lake, frame):
    with lake.warehouse as warehouse:
        warehouse.replace(UNPARTITIONED_TABLE, frame(("a", 1, 5)))
        warehouse.replace(PARTITIONED_TABLE, frame(("a", 1, 6)))
    assert lake.warehouse.create_views("mart/") == ["mart_flat"]
    assert rows(lake.spark.sql("SELECT value FROM mart_flat")) == [(5,)]


def test_default_root_is_unique_and_under_checkpoint_dir(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert first.root != second.root
    assert get_checkpoint_dir(spark).removeprefix("file:") in first.root


def test_repeated_appends_are_compacted_and_return_only_new_rows(
    lake, frame, monkeypatch
):
    monkeypatch.setattr("hazardlake.storage.warehouse.MAX_PIECES", 3)
    with lake.warehouse as warehouse:
        warehouse.append(PARTITIONED_TABLE, frame(("z", 9, 0)))
        original_files = list_partition_files(warehouse, "z")
        for row_id in range(4):
            append_result = warehouse.append(PARTITIONED_TABLE, frame(("a", row_id, 0)))
    assert values(append_result.read(), "id") == [3]
    assert values(lake.warehouse.read(PARTITIONED_TABLE), "id") == [0, 1, 2, 3, 9]
    assert len(list_partition_files(lake.warehouse, "a")) == 2
    assert list_partition_files(lake.warehouse, "z") == original_files


def test_directory_is_unused_once_all_its_partitions_are_overwritten(lake, frame):
    with lake.warehouse as warehouse:
        original_files = (
            warehouse.replace(PARTITIONED_TABLE, frame(("a", 1, 1), ("b", 1, 1)))
            .read()
            .inputFiles()
        )
        warehouse.replace_folders(PARTITIONED_TABLE, frame(("a", 1, 2)))
    assert lake.warehouse.unused_folders() == []
    with lake.warehouse as warehouse:
        warehouse.replace_folders(PARTITIONED_TABLE, frame(("b", 1, 2)))
    (unused_dir,) = lake.warehouse.unused_folders()
    assert all(unused_dir.removeprefix("file:") in file for file in original_files)


def test_catalog_view_reflects_mart_updates_in_other_sessions(lake, frame):
    mart = Table("mart/parts", PARTITIONED_TABLE.folders)
    reader_session = lake.spark.newSession()
    lake.spark.sql(f"CREATE DATABASE served LOCATION '{lake.warehouse_dir}/_catalog'")
    lake.spark.conf.set(DATABASE_CONF_KEY, "served")
    expected = []
    for new_rows in ([], [("a", 1, 1)], [("a", 2, 2), ("b", 3, 3)]):
        with lake.warehouse as warehouse:
            warehouse.append(mart, frame(*new_rows))
        expected += new_rows
        assert rows(reader_session.table("served.mart_parts")) == expected
