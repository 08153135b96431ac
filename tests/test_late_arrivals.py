"""Tests for late-arriving polls, retries and data landing between runs, using synthetic input."""

import random
import re
from datetime import timedelta

import pytest

from hazardlake import jobs
from hazardlake.jobs.alerts.emergencies import OUTBOX
from hazardlake.jobs.gauges import rainfall, rivers
from hazardlake.jobs.weather_warnings.current import DIGEST_OUTBOX
from hazardlake.runs import RunRange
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

MIDNIGHT = at("2024-08-14")


def hour_timestamp(hour: int) -> str:
    return str(MIDNIGHT + timedelta(hours=hour))


def single_run_range(hour: int) -> RunRange:
    return RunRange(at(hour_timestamp(hour)), at(hour_timestamp(hour)))


def both_orders(*job_names: str) -> list[tuple[str, ...]]:
    return [job_names, job_names[::-1]]


def poll_warnings(lake, hour: int, warning_ids: str) -> None:
    lines = (f"L1,,R1,,,,{warning_id},,,until {hour},=" for warning_id in warning_ids)
    lake.respond("current_warnings", text_body(*lines), hour_timestamp(hour))


def poll_messages(lake, hour: int, *texts: str) -> int:
    records = [{"SN": serial, "MSG_CN": text} for serial, text in enumerate(texts)]
    return lake.respond(
        "emergency_messages", json_body(body=records), hour_timestamp(hour)
    )


def get_announced_warnings(lake) -> list[tuple]:
    messages = rows(lake.warehouse.read(DIGEST_OUTBOX), "change", "message")
    return sorted(
        (change_type, name)
        for change_type, text in messages
        for name in re.findall("명 : (.)", text)
    )


def test_late_poll_records_changes_and_recomputes_next_poll(lake):
    poll_warnings(lake, 0, "A")
    poll_warnings(lake, 8, "AC")
    lake.run(jobs.warning_changes)
    poll_warnings(lake, 4, "ABC")
    assert rows(
        lake.run(jobs.warning_changes, runs=single_run_range(4)),
        "run_at",
        "change",
        "wrn_id",
    ) == [
        (at(hour_timestamp(0)), "issued", "A"),
        (at(hour_timestamp(4)), "issued", "B"),
        (at(hour_timestamp(4)), "issued", "C"),
        (at(hour_timestamp(8)), "lifted", "B"),
    ]


def test_late_polls_and_retries_announce_new_changes_without_duplicates(lake):
    poll_warnings(lake, 0, "A")
    poll_warnings(lake, 8, "AC")
    lake.run(jobs.warning_alert_digests)
    poll_warnings(lake, 4, "ABC")
    poll_warnings(lake, 8, "ACD")
    digests_df = lake.run(jobs.warning_alert_digests)
    assert values(digests_df, "warning_count") == [1, 1, 1, 2]
    assert get_announced_warnings(lake) == [
        *(("issued", name) for name in "ABCD"),
        ("lifted", "B"),
    ]


@pytest.mark.parametrize(
    ("before", "late", "last_change"),
    [
        ({0: "A", 8: "A"}, {4: "AB"}, (8, "A")),
        ({0: "A", 8: "B"}, {4: "B"}, (4, "B")),
        ({0: "A", 8: "B"}, {8: "BC"}, (8, "BC")),
        ({-30: "A", 0: "B", 4: "A", 8: "B"}, {4: ""}, (0, "B")),
    ],
    ids=[
        "between equal polls",
        "before the change",
        "retry",
        "retry that undoes the change",
    ],
)
def test_stored_warnings_reflect_latest_change_regardless_of_arrival_order(
    lake, before, late, last_change
):
    for polls, run_range in (
        (before, RunRange()),
        (late, RunRange(since=at(hour_timestamp(4)))),
    ):
        for poll in polls.items():
            poll_warnings(lake, *poll)
        mart_df = lake.run(jobs.current_warnings_on_change, runs=run_range)
    hour, warning_ids = last_change
    assert rows(mart_df, "data_key", "wrn_id") == [
        (at(hour_timestamp(hour)), warning_id) for warning_id in warning_ids
    ]


def test_late_poll_and_retry_alert_on_new_messages_only(lake):
    poll_messages(lake, 0, "heat")
    poll_messages(lake, 8, "heat", "rain")
    lake.run(jobs.emergency_alerts)
    late_response_id = poll_messages(lake, 4, "heat", "rain", "지진")
    lake.run(jobs.emergency_alerts, runs=single_run_range(4))
    retry_response_id = poll_messages(lake, 0, "heat")
    alerts_df = lake.run(jobs.emergency_alerts)
    assert rows(alerts_df, "sn", "response_id") == [
        (0, retry_response_id),
        (1, late_response_id),
        (2, late_response_id),
    ]
    outbox_rows = rows(lake.warehouse.read(OUTBOX), "sn", "is_quake")
    assert outbox_rows == [(0, False), (1, False), (2, True)]


@pytest.mark.parametrize(
    "name",
    [
        "current_warnings_mart",
        "current_warnings_on_change",
        "emergency_alerts",
        "emergency_message_archive",
        "warning_changes",
    ],
)
def test_random_late_polls_and_retries_match_full_refresh(lake, name):
    rng = random.Random(3)
    for _ in range(3):
        for _ in range(8):
            hour = 4 * rng.randrange(10)
            poll_warnings(lake, hour, rng.sample("AB", rng.randrange(3)))
            poll_messages(lake, hour, *"abcd"[: rng.randrange(5)])
        assert_matches_sql(lake.run(getattr(jobs, name)), lake.source_dir, name)


@pytest.mark.parametrize(
    "order", both_orders("emergency_alerts", "earthquake_triggered_refresh")
)
def test_earthquake_alert_triggers_refresh_regardless_of_job_order(lake, order):
    poll_response_id = poll_messages(lake, 0, "지진")
    catalog_response_id = lake.respond(
        "earthquakes", notices_body({}, {}), hour_timestamp(1), "2024"
    )
    results = {name: lake.run(getattr(jobs, name)) for name in order}
    assert rows(results["earthquake_triggered_refresh"]) == [
        (poll_response_id, 1, MIDNIGHT, 1, catalog_response_id, 2)
    ]
    assert values(lake.warehouse.read(OUTBOX), "sn") == [0]


def land_rain(lake, obs_id: int, obs_date: str, amount: float, run_at: str) -> None:
    record = {"rfobscd": obs_id, "ymdhm": obs_date, "rf": amount}
    lake.respond("rain_readings", json_body(content=[record]), run_at, str(obs_id))


def test_rainfall_run_rebuilds_changed_and_dependent_partitions(lake):
    lake.add("gauges", {"obs_id": 1, "kind": "rain"})
    lake.respond(
        "rain_gauges",
        json_body(content=[{"rfobscd": "1", "addr": "A"}]),
        hour_timestamp(0),
    )
    gauge_detail = {"obscd": "1", "bbsnnm": "basin", "hrdtstart": "20200101"}
    lake.respond("rain_gauge_detail", json_body(list=[gauge_detail]), hour_timestamp(0))
    readings = [
        {"obs_date": day(f"2024-0{month}-15"), "rainfall": month}
        for month in (1, 2, 5, 6)
    ]
    lake.add("gauge_readings", *readings, obs_id=1, data_key=at("2024-07-01"))
    lake.run(jobs.rainfall_collection_run)

    lake.add(
        "gauge_readings",
        {**readings[1], "rainfall": 20},
        obs_id=1,
        data_key=at("2024-07-02"),
    )
    rewritten_partitions = lake.rewritten_by(jobs.rainfall_collection_run)
    assert rewritten_partitions[rainfall.LOCAL_SUMMARY.name] == {"month=202402"}
    assert rewritten_partitions[rainfall.DAY_OVER_DAY.name] == {
        "month=202402",
        "month=202405",
    }
    day_over_day_rows = rows(
        lake.warehouse.read(rainfall.DAY_OVER_DAY), "obs_date", "today", "yesterday"
    )
    assert [row[1:] for row in day_over_day_rows] == [
        (1, None),
        (20, 1),
        (5, 20),
        (6, 5),
    ]

    land_rain(lake, 1, "20240902", 9, "2024-09-02")
    latest_df = lake.run(jobs.rainfall_collection_run, since=at("2024-09-01"))
    assert rows(latest_df, "obs_date", "today", "yesterday") == [
        (day("2024-09-02"), 9, 6)
    ]


def test_water_level_run_rebuilds_one_partition_unless_thresholds_change(lake):
    def register_gauge(attn_level: int, hour: int) -> None:
        gauge = {"wlobscd": "1", "attwl": str(attn_level), "wrnwl": "8", "almwl": "9"}
        lake.respond("level_gauges", json_body(content=[gauge]), hour_timestamp(hour))

    lake.add("gauges", {"obs_id": 1, "kind": "level"})
    gauge_detail = {"wlobscd": "1", "bbsncd": "10", "sistartobsdh": "2020010100"}
    lake.respond(
        "level_gauge_detail", json_body(list=[gauge_detail]), hour_timestamp(0)
    )
    register_gauge(2, 0)
    july_reading = {"obs_id": 1, "obs_date": day("2024-07-01"), "water_level": 2.0}
    lake.add("gauge_readings", july_reading, data_key=at("2024-07-02"))
    lake.run(jobs.water_level_collection_run)

    register_gauge(2, 8)
    record = {"wlobscd": "1", "ymdhm": "20240814", "wl": "8"}
    lake.respond("level_readings", json_body(content=[record]), hour_timestamp(8))
    rewritten_partitions = lake.rewritten_by(jobs.water_level_collection_run)
    for mart in (rivers.LEVEL_SUMMARY, rivers.LEVEL_DETAIL):
        assert rewritten_partitions[mart.name] == {"month=202408"}
    assert values(lake.warehouse.read(rivers.LEVEL_SUMMARY), "max_ratio") == [0.2, 0.5]

    register_gauge(4, 16)
    summary_df = lake.run(jobs.water_level_collection_run, since=at(hour_timestamp(16)))
    assert values(summary_df, "max_ratio") == [0.5]
    assert values(lake.warehouse.read(rivers.LEVEL_DETAIL), "level_ratio") == [0.1, 0.5]
