"""Streaming output is consistent across batch splits, restarts and replays."""

import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hazardlake import jobs, streaming
from hazardlake.jobs.alerts.floods import FIRST_ISSUES
from hazardlake.jobs.hazards.earthquakes import CATALOG
from hazardlake.storage import Warehouse
from hazardlake.streaming import readings, weather_warnings
from hazardlake.streaming.alerts import MESSAGE_LEDGER, REFRESH_REQUESTS
from hazardlake.streaming.forecasts import LATEST_FORECASTS
from hazardlake.streaming.runner import Pace
from tests.roughen import make_dirty_rows
from tests.support import (
    assert_matches_sql,
    at,
    day,
    json_body,
    notices_body,
    rows,
    text_body,
    values,
)

STREAM_INPUT_TABLES = {
    "stream_basin_level_counts": "gauge_readings",
    "stream_current_warnings": "feed_responses",
    "stream_earthquake_refresh": "feed_responses",
    "stream_emergency_alerts": "feed_responses",
    "stream_flood_alerts": "feed_responses",
    "stream_latest_short_forecast": "short_forecasts",
    "stream_readings_upsert": "gauge_readings",
    "stream_seasonal_warnings": "warning_history",
    "stream_warning_changes": "feed_responses",
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize("name", streaming.__all__)
def test_batching_and_replay_do_not_change_result(lake, samples, monkeypatch, name):
    for table in ("gauges", "region_mappings"):
        lake.add(table, *make_dirty_rows(samples / "sf0.001", table))
    input_rows = make_dirty_rows(samples / "sf0.001", STREAM_INPUT_TABLES[name])
    job = getattr(streaming, name)
    batch_size = len(input_rows) // 3
    original_exit = Warehouse.__exit__

    def commit_then_fail(warehouse, *exc_info):
        original_exit(warehouse, *exc_info)
        raise InterruptedError

    lake.add(STREAM_INPUT_TABLES[name], *input_rows[:batch_size])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "__exit__", commit_then_fail)
        lake.run(job)
    assert lake.warehouse.release.number == 1

    lake.add(STREAM_INPUT_TABLES[name], *input_rows[batch_size : 2 * batch_size])
    lake.add(STREAM_INPUT_TABLES[name], *input_rows[2 * batch_size :])
    assert_matches_sql(lake.run(job, pace=ONE_FILE_PER_BATCH), lake.source_dir, name)


def test_supports_partitioned_input_table(lake, samples):
    sample_dir = samples / "sf0.001"
    source_dir = f"{lake.source_dir}/partitioned"
    responses = lake.spark.read.parquet(str(sample_dir / "feed_responses.parquet"))
    responses.write.partitionBy("feed").parquet(f"{source_dir}/feed_responses.parquet")
    for job in (
        streaming.stream_flood_alerts,
        jobs.flood_alerts,
        jobs.response_validation,
    ):
        assert_matches_sql(job(lake.spark, source_dir), sample_dir, job.__name__)


def test_correction_retracts_count_and_late_original_does_not_restore_it(lake):
    def ingest_reading(level: float | None, loaded_at: str) -> list[tuple]:
        reading = {
            "obs_id": 1,
            "obs_date": day("2024-08-01"),
            "data_key": at(loaded_at),
        }
        lake.add("gauge_readings", reading, water_level=level)
        return rows(lake.run(streaming.stream_basin_level_counts))

    lake.add(
        "gauges", {"obs_id": 1, "kind": "level", "attn_level": 1.0, "danger_level": 3.0}
    )
    assert ingest_reading(3.0, "2024-08-02") == [(day("2024-08-01"), None, 1, 1, 1)]
    assert ingest_reading(None, "2024-08-03") == []
    assert ingest_reading(3.0, "2024-08-01") == []


def test_late_message_alerts_once_and_requests_refresh(lake):
    first = {"SN": 5, "MSG_CN": "made-up heat notice"}
    late = {"SN": 4, "DST_SE_NM": "지진"}
    lake.respond("emergency_messages", json_body(body=[first]), "2024-08-14 06:00")
    revised = {**first, "MSG_CN": "지진"}
    lake.respond(
        "emergency_messages", json_body(body=[revised, late]), "2024-08-14 12:00"
    )

    outbox = lake.run(streaming.stream_emergency_alerts, pace=ONE_FILE_PER_BATCH)
    assert rows(outbox, "sn", "is_quake") == [(4, True), (5, False)]
    assert rows(lake.warehouse.read(REFRESH_REQUESTS)) == [
        (1, 4, at("2024-08-14 12:00"))
    ]
    release_number = lake.warehouse.release.number
    lake.run(streaming.stream_emergency_alerts)
    assert lake.warehouse.release.number == release_number


def test_refresh_request_uses_first_arriving_response_or_stays_pending(lake):
    def land_quake_message(serial: int, run_at: str) -> None:
        lake.respond(
            "emergency_messages",
            json_body(body=[{"SN": serial, "MSG_CN": "지진"}]),
            run_at,
        )

    def land_quake_list(count: int, run_at: str) -> int:
        return lake.respond("earthquakes", notices_body(*[{}] * count), run_at, "2024")

    def run_refresh() -> list[tuple]:
        result_df = lake.run(streaming.stream_earthquake_refresh)
        return rows(result_df.drop("office_id", "requested_at"))

    early_id = land_quake_list(3, "2024-08-13")
    assert run_refresh() == []
    land_quake_list(2, "2024-08-12")
    land_quake_message(1, "2024-08-11")
    land_quake_message(2, "2024-08-14")
    assert run_refresh() == [(1, early_id, 3, 3), (2, None, None, 3)]
    late_id = land_quake_list(0, "2024-08-14")
    assert run_refresh() == [(1, early_id, 3, 0), (2, late_id, 0, 0)]
    assert rows(lake.warehouse.read(CATALOG)) == []


def _corrupt_other_partitions(lake, table, kept: set[str]) -> None:
    """Corrupt the table's files outside the `kept` partitions so that reading them fails."""
    for path in lake.warehouse.paths(table):
        if path.partition("/")[2] not in kept:
            for file in Path(lake.warehouse_dir, table.name, path).glob("*.parquet"):
                file.write_bytes(b"not Parquet")


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (streaming.stream_readings_upsert, readings.READINGS),
        (streaming.stream_basin_level_counts, readings.COUNTED_LEVELS),
    ],
)
def test_late_reading_scans_and_rewrites_only_its_day_partition(
    lake, monkeypatch, job, state
):
    monkeypatch.setattr(readings, "MAX_MONTH_ROWS", 1)
    lake.add("gauges", {"obs_id": 1, "kind": "level", "attn_level": 1.0})
    daily_rows = [
        {"obs_date": day(date)} for date in ("2024-07-30", "2024-07-31", "2024-08-01")
    ]
    lake.add(
        "gauge_readings",
        *daily_rows,
        obs_id=1,
        water_level=2.0,
        data_key=at("2024-08-02"),
    )
    lake.run(job)
    _corrupt_other_partitions(lake, state, kept={"day=2024-07-31"})
    lake.add(
        "gauge_readings",
        daily_rows[1],
        obs_id=1,
        water_level=3.0,
        data_key=at("2024-09-01"),
    )
    version_count = len(list(Path(lake.warehouse_dir, state.name).iterdir()))
    rewritten_partitions = lake.rewritten_by(job)
    assert rewritten_partitions.pop(state.name) == {"day=2024-07-31"}
    assert rewritten_partitions in ({}, {readings.LEVEL_COUNTS.name: {"month=202407"}})
    assert (
        len(list(Path(lake.warehouse_dir, state.name).iterdir())) == version_count + 1
    )


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (streaming.stream_current_warnings, weather_warnings.ACTIVE_WARNINGS),
        (streaming.stream_warning_changes, weather_warnings.LAST_APPLIED),
        (streaming.stream_emergency_alerts, MESSAGE_LEDGER),
        (jobs.flood_notice_archive, FIRST_ISSUES),
    ],
)
def test_poll_scans_and_rewrites_only_its_bucket(lake, job, state):
    def land_poll(office: int, run_at: str) -> None:
        bodies = {
            "current_warnings": text_body(f"L,,R,,,,{run_at},,,,="),
            "emergency_messages": json_body(body=[{"SN": int(run_at[-2:])}]),
            "flood_notices": json_body(content=[{"no": run_at, "sttnm": str(office)}]),
        }
        for feed, body in bodies.items():
            lake.respond(feed, body, run_at, office=office)

    land_poll(1, "2024-08-11")
    office_buckets = lake.rewritten_by(job)[state.name]
    for office in (2, 3, 4):
        land_poll(office, "2024-08-10")
    assert lake.rewritten_by(job)[state.name] - office_buckets
    _corrupt_other_partitions(lake, state, kept=office_buckets)
    land_poll(1, "2024-08-12")
    assert lake.rewritten_by(job)[state.name] == office_buckets


def test_interval_trigger_processes_new_files_until_stopped(lake):
    def read_temperatures() -> list[int]:
        return (
            values(lake.warehouse.read(LATEST_FORECASTS), "ta")
            if lake.warehouse.exists(LATEST_FORECASTS)
            else []
        )

    def wait_for(temperatures: list[int]) -> None:
        deadline = time.monotonic() + 60
        while read_temperatures() != temperatures:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def add_forecast(issued_at: str, ta: int) -> None:
        timestamps = {
            "tm_fc": at(issued_at),
            "data_key": at(issued_at),
            "tm_ef": at("2024-08-15"),
        }
        lake.add("short_forecasts", timestamps, reg_id="11B", ta=ta)

    trigger = Pace(interval=timedelta(milliseconds=200))
    stream_thread = threading.Thread(
        target=lake.run,
        args=[streaming.stream_latest_short_forecast],
        kwargs={"pace": trigger},
    )
    add_forecast("2024-08-14 05:00", 20)
    stream_thread.start()
    try:
        wait_for([20])
        add_forecast("2024-08-14 11:00", 22)
        wait_for([22])
    finally:
        for query in lake.spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join(60)
    assert not stream_thread.is_alive()
