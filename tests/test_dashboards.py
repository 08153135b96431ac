"""Tests for dashboard publishing and exports to stable paths, using synthetic rows."""

from datetime import date, datetime
from pathlib import Path

import pytest

from hazardlake import jobs
from hazardlake.jobs import dashboards
from hazardlake.storage import Export, by_text
from hazardlake.storage.warehouse import DATABASE_CONF_KEY
from tests.support import at, day, json_body, rows, values


def use_database(lake, name: str) -> None:
    lake.spark.sql(f"CREATE DATABASE {name} LOCATION '{lake.warehouse_dir}/_catalog'")
    lake.spark.conf.set(DATABASE_CONF_KEY, name)


def profile(dataset: str, columns: list[str], records: list[tuple]) -> list[tuple]:
    stats = []
    for index, name in enumerate(columns):
        col_values = [record[index] for record in records]
        timestamps = [
            datetime.fromisoformat(str(value))
            for value in col_values
            if isinstance(value, date)
        ]
        stats.append(
            (
                dataset,
                name,
                len(col_values),
                col_values.count(None),
                max(timestamps, default=None),
            )
        )
    return stats


def test_views_and_export_update_only_on_successful_publish(lake, monkeypatch):
    def add_source_data(level: float, message: str, run_at: str) -> None:
        reading = {"obs_id": 1, "obs_date": day("2024-08-01"), "water_level": level}
        lake.add("gauge_readings", reading, data_key=at(run_at))
        lake.respond(
            "emergency_messages", json_body(body=[{"SN": 1, "MSG_CN": message}]), run_at
        )

    def read_published_data() -> tuple[list, list]:
        summary_df = lake.spark.newSession().table("published.water_level_summary")
        exported_rows = lake.exported("emergency_latest", ";")
        return values(summary_df, "danger_count"), [
            row["content"] for row in exported_rows
        ]

    def fail(_raw) -> None:
        raise InterruptedError

    use_database(lake, "published")
    empty_stats = rows(lake.run(jobs.dashboard_publish))
    assert len({row[0] for row in empty_stats}) == 17 and {
        row[2:] for row in empty_stats
    } == {(0, 0, None)}

    lake.add(
        "gauges", {"obs_id": 1, "kind": "level", "attn_level": 1.0, "danger_level": 5.0}
    )
    add_source_data(6.0, "first", "2024-08-02")
    lake.run(jobs.dashboard_publish)
    assert read_published_data() == ([1], ["first"])

    add_source_data(2.0, "second", "2024-08-03")
    monkeypatch.setattr(dashboards.history, "rebuild_summary", fail)
    with pytest.raises(InterruptedError):
        lake.run(jobs.dashboard_publish)
    assert read_published_data() == ([1], ["first"])


def test_export_replace_overwrites_rows_and_preserves_unrelated_files(lake):
    def create_df(*keys: str):
        return lake.spark.createDataFrame([(key,) for key in keys], "key string")

    def read_exported_keys(name: str) -> list[str]:
        return sorted(row["key"] for row in lake.exported(name))

    unpartitioned = Export("flat")
    partitioned = Export("filed", by_text("group", "key"))
    unpartitioned.replace(lake.warehouse, create_df(*"abcdef").repartition(3))
    unrelated_file = Path(lake.warehouse_dir, "export/flat/_about.txt")
    unrelated_file.write_text("kept")
    for keys in ("x", "", "uvwxyz"):
        unpartitioned.replace(lake.warehouse, create_df(*keys))
        assert read_exported_keys("flat") == [*keys]
    assert unrelated_file.read_text() == "kept"

    partitioned.replace(lake.warehouse, create_df("a", "b", "{c}"))
    partitioned.replace(lake.warehouse, create_df("a", "a", "d"), near=create_df("{c}"))
    assert (
        read_exported_keys("filed")
        == values(partitioned.read(lake.warehouse, "key string"), "key")
        == [*"aabd"]
    )
