"""Test the business rules of the weather warning jobs with synthetic rows."""

import random
from datetime import timedelta

from hazardlake import examples, jobs
from hazardlake.functions.codes import WARNING_COMMANDS, WARNING_LEVELS
from hazardlake.jobs.raw_layer import WARNING_HISTORY
from hazardlake.runs import RunRange
from tests.support import assert_matches_sql, at, day, rows, text_body, values


def warning(level: str = "주의보", until: str = "noon") -> str:
    return f"L1, 경기도, R1, , 202408140500, , 호우, {level}, 발표, {until},="


def bulletin_line(warning_type: str) -> str:
    return f"202408121500, 202408121600, 202408121450, 100.0, R1, {warning_type}, 2.0, 9.0, 02, 1, 101, ="


def test_latest_fetch_overwrites_day_and_older_replay_is_ignored(lake):
    lake.respond(
        "warning_log", text_body(bulletin_line("W")), "2024-08-13 09:00", "20240812"
    )
    loaded_df = lake.run(jobs.warning_history_load)
    assert rows(loaded_df, "tm_ef", "stn_id", "wrn_id", "wrn_lvl", "wrn_cmd") == [
        (at("2024-08-13 01:00"), 100, "강풍", "주의보", "9.0")
    ]
    lake.respond(
        "warning_log", text_body(bulletin_line("R")), "2024-08-13 18:00", "20240812"
    )
    lake.run(jobs.warning_history_load)
    lake.run(jobs.warning_history_load, runs=RunRange(until=at("2024-08-13 09:00")))
    assert values(lake.warehouse.read(WARNING_HISTORY), "wrn_id") == ["호우"]

    lake.respond("warning_log", text_body(), "2024-08-14 09:00", "20240812")
    lake.run(jobs.warning_history_load)
    assert rows(lake.warehouse.read(WARNING_HISTORY)) == []
    lake.run(jobs.warning_history_load, runs=RunRange(until=at("2024-08-13 18:00")))
    assert rows(lake.warehouse.read(WARNING_HISTORY)) == []


def test_change_detection_ignores_end_time_edits_and_empty_polls(lake):
    lake.respond("current_warnings", text_body(warning("경보")), "2024-08-14 12:00")
    lake.respond("current_warnings", text_body(warning()), "2024-08-14 00:00")
    lake.respond("current_warnings", text_body(), "2024-08-14 04:00")
    edited_body = text_body(warning(until="night"), warning())
    lake.respond("current_warnings", edited_body, "2024-08-14 08:00")
    assert rows(lake.run(jobs.warning_changes), "run_at", "change", "wrn_lvl") == [
        (at("2024-08-14 00:00"), "issued", "주의보"),
        (at("2024-08-14 12:00"), "issued", "경보"),
        (at("2024-08-14 12:00"), "lifted", "주의보"),
    ]
    lifted_message = (
        lake.run(jobs.warning_alert_digests).filter("change = 'lifted'").first().message
    )
    assert lifted_message.split("\n") == [
        "|| 특보 해제 || 현재시각: 2024-08-14 12:00:00 || ",
        "",
        "=" * 34,
        "지역 : 경기도",
        "상세 위치 : N/A",
        "발효시간 : N/A",
        "특보명 : 호우",
        "수준 : 주의보",
        "-" * 34,
        "=" * 34,
    ]


def test_skips_write_when_no_change_is_detected(lake):
    def ingest_poll(line: str, run_at: str) -> tuple[list, int]:
        lake.respond("current_warnings", text_body(line), run_at)
        stored_df = lake.run(jobs.current_warnings_on_change)
        return rows(stored_df, "ed_tm", "data_key"), lake.warehouse.release.number

    initial_state = ([("noon", at("2024-08-14 00:00"))], 1)
    assert ingest_poll(warning(), "2024-08-14 00:00") == initial_state
    assert ingest_poll(warning(until="night"), "2024-08-14 04:00") == initial_state
    escalated_state = ingest_poll(warning("경보", "dawn"), "2024-08-14 08:00")
    assert escalated_state == ([("dawn", at("2024-08-14 08:00"))], 2)


def test_episode_spans_months_until_warning_is_lifted(lake):
    bulletins = [
        ("2024-06-01 00:00", "해제", "경보"),
        ("2024-06-30 23:00", "발표", "예비"),
        ("2024-07-15 00:00", "변경", "주의보"),
        ("2024-08-01 00:00", "발표", "예비"),
        ("2024-08-01 00:00", "변경해제", None),
        ("2024-08-01 03:00", "변경", "경보"),
        ("2024-08-01 06:00", "발표", "9"),
    ]
    input_rows = (
        {"tm_ef": at(t), "wrn_cmd": cmd, "wrn_lvl": level}
        for t, cmd, level in bulletins
    )
    lake.add("warning_history", *input_rows, reg_id="R1", wrn_id="호우")
    assert rows(
        lake.query(jobs.warning_episodes), "started_at", "minutes", "top_level"
    ) == [
        (at("2024-06-30 23:00"), 60 + 31 * 24 * 60, "주의보"),
        (at("2024-08-01 06:00"), None, None),
    ]
    daily_counts = rows(
        lake.query(jobs.warnings_in_force_daily, run_day=day("2024-08-02")).drop(
            "wrn_id"
        )
    )
    assert len(daily_counts) == 34
    assert daily_counts[-2:] == [
        (day("2024-08-01"), 1, 1, 1),
        (day("2024-08-02"), 1, 0, 0),
    ]


def test_random_bulletins_with_skewed_regions_match_reference_sql(lake):
    rng = random.Random(1)
    bulletins = [
        {
            "reg_id": rng.choice(["busy", f"quiet {rng.randrange(40)}"]),
            "tm_ef": at("2024-01-01") + timedelta(seconds=10_830 * rng.randrange(2000)),
            "wrn_cmd": rng.choice([*WARNING_COMMANDS.values(), "발표", None]),
            "wrn_lvl": rng.choice([*WARNING_LEVELS.values(), "예비", "4", None]),
        }
        for _ in range(1500)
    ]
    lake.add("warning_history", *bulletins, wrn_id="호우")
    for job in (jobs.warning_episodes, examples.warnings_in_force_daily):
        assert_matches_sql(lake.query(job), lake.source_dir, job.__name__)
