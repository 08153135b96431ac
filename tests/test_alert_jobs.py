"""Tests for the alert jobs. All notices, emergency messages and log lines are synthetic."""

from pathlib import Path

import pytest

from hazardlake import jobs
from hazardlake.jobs.alerts import emergencies, floods
from hazardlake.runs import RunRange
from tests.support import assert_matches_sql, at, json_body, rows, values


def make_flood_notice(
    notice_no: int, issued_at: str | None = "202408100150", **overrides: str
) -> dict:
    return {
        "no": str(notice_no),
        "sttnm": "7",
        "ancdt": issued_at,
        "ancnm": "강/댐 통제소",
        **overrides,
    }


def poll_floods(lake, run_at: str, *notices: dict) -> None:
    lake.respond("flood_notices", json_body(content=notices), run_at)


def poll_messages(
    lake, run_at: str, text_by_serial: dict[int, str], office: int = 1
) -> int:
    messages = [
        {"SN": serial, "MSG_CN": text} for serial, text in text_by_serial.items()
    ]
    return lake.respond(
        "emergency_messages", json_body(body=messages), run_at, office=office
    )


@pytest.mark.parametrize(
    "last_run",
    ["2024-08-13 11:00", "2024-08-09 11:00", "2024-08-10 11:00"],
    ids=["new", "late", "retry"],
)
def test_incremental_archive_matches_full_recompute(lake, last_run):
    poll_floods(
        lake,
        "2024-08-10 11:00",
        make_flood_notice(1, kind="first"),
        make_flood_notice(2, None),
        make_flood_notice(5),
    )
    poll_floods(
        lake,
        "2024-08-12 11:00",
        make_flood_notice(5, "202408120000"),
        make_flood_notice(3, "202408120000"),
    )
    lake.run(jobs.flood_notice_archive)
    poll_floods(
        lake,
        last_run,
        make_flood_notice(1, kind="again"),
        make_flood_notice(2),
        make_flood_notice(3),
        make_flood_notice(4),
    )

    archive_df = lake.run(jobs.flood_notice_archive)
    assert_matches_sql(archive_df, lake.source_dir, "flood_notice_archive")
    exported_df = floods.ARCHIVE_FILES.read(lake.warehouse, archive_df.schema).select(
        *archive_df.columns
    )
    assert rows(exported_df) == rows(archive_df)
    assert ("20240810", "강_댐_통제소") in rows(exported_df, "issue_day", "issuer_file")


def test_notices_with_empty_or_overlong_issuer_are_archived_once(lake):
    poll_floods(
        lake,
        "2024-08-10 11:00",
        make_flood_notice(1, ancnm=""),
        make_flood_notice(2, "soon", ancnm="강" * 300),
    )
    for _ in range(2):
        assert values(lake.run(jobs.flood_notice_archive), "ancnm") == ["", "강" * 300]
    assert sorted(row["issuer_file"] for row in lake.exported("flood_notices")) == [
        "",
        "강" * 300,
    ]


def test_export_paths_do_not_collide_for_long_issuers_or_days_with_special_characters(
    lake,
):
    long_issuer_notices = [
        make_flood_notice(n, ancnm="강" * 80 + str(n)) for n in (1, 2)
    ]
    poll_floods(
        lake,
        "2024-08-10 11:00",
        *long_issuer_notices,
        make_flood_notice(3, "a*"),
        make_flood_notice(4, "a?"),
        make_flood_notice(5, "a?")
    )
    lake.run(jobs.flood_notice_archive)
    assert (
        len(list(Path(lake.warehouse_dir, "export/flood_notices").glob("*/*/*.csv")))
        == 4
    )


def test_flood_collection_run_archives_and_alerts_including_late_polls(lake):
    def run_collection() -> list[tuple]:
        return [row[3:] for row in rows(lake.run(jobs.flood_collection_run))]

    poll_floods(
        lake,
        "2024-08-12 11:00",
        make_flood_notice(1),
        make_flood_notice(1),
        make_flood_notice(2, ancnm="other"),
    )
    poll_floods(
        lake,
        "2024-08-12 23:00",
        make_flood_notice(1, "202408120000"),
        make_flood_notice(3, None),
    )
    assert run_collection() == [(3, 2, 2, 2), (2, 1, 0, 0)]
    lake.respond(
        "flood_notices",
        json_body(code="990", content=[make_flood_notice(9)]),
        "2024-08-13 11:00",
    )
    written_tables = lake.rewritten_by(jobs.flood_collection_run)
    assert set(written_tables) == {floods.POLL_REPORT.name, floods.COLLECTED_DAYS.name}

    poll_floods(lake, "2024-08-10 11:00", make_flood_notice(1), make_flood_notice(4))
    assert run_collection() == [(3, 1, 1, 1), (2, 1, 0, 0), (0, 0, 0, 0), (2, 2, 2, 1)]
    assert values(lake.warehouse.read(floods.OUTBOX), "notice_no") == [
        "1",
        "1",
        "2",
        "4",
    ]
    assert sorted(row["notice_no"] for row in lake.exported("flood_notices")) == [
        "1",
        "2",
        "4",
    ]


def test_notice_alerts_once_unless_reissued_or_already_archived(lake):
    poll_floods(lake, "2024-08-10 11:00", make_flood_notice(1))
    lake.run(jobs.flood_notice_archive)
    poll_floods(
        lake,
        "2024-08-10 23:00",
        make_flood_notice(1),
        make_flood_notice(2),
        make_flood_notice(2),
        make_flood_notice(3, None),
    )
    lake.run(jobs.flood_alerts)
    poll_floods(
        lake,
        "2024-08-11 11:00",
        make_flood_notice(2),
        make_flood_notice(2, "202408110900"),
    )
    assert rows(lake.run(jobs.flood_alerts), "notice_no", "sent_at") == [
        ("2", at("2024-08-10 23:00")),
        ("2", at("2024-08-11 11:00")),
    ]


def test_poll_arriving_between_alerting_and_archiving_still_alerts(lake):
    cutoff = at("2024-08-10 11:00")
    poll_floods(lake, "2024-08-10 11:00", make_flood_notice(1))
    lake.run(jobs.flood_alerts, runs=RunRange(until=cutoff))
    poll_floods(lake, "2024-08-10 11:05", make_flood_notice(2))
    assert values(lake.run(jobs.flood_notice_archive, run_at=cutoff), "notice_no") == [
        "1"
    ]
    assert values(lake.run(jobs.flood_alerts), "notice_no") == ["1", "2"]
    assert values(lake.run(jobs.flood_notice_archive), "notice_no") == ["1", "2"]


def test_emergency_alerts_track_list_offset_and_reset_daily(lake):
    poll_messages(lake, "2024-08-13 06:00", {5: "five"})
    lake.run(jobs.emergency_alerts)
    poll_messages(lake, "2024-08-13 12:00", {5: "five", 4: "late"})
    poll_messages(lake, "2024-08-13 18:00", {6: "six"})
    poll_messages(lake, "2024-08-14 06:00", {7: "seven"})
    assert values(lake.run(jobs.emergency_alerts), "sn") == [5, 5, 7]


def test_revised_message_updates_only_latest_snapshot(lake):
    special_chars_text = ' say "stay in"; then\nwait\\ '
    poll_messages(lake, "2024-08-14 06:00", {1: special_chars_text})
    poll_messages(lake, "2024-08-14 12:00", {1: "revised"})
    archive_df = lake.run(jobs.emergency_message_archive)
    assert rows(archive_df, "copy_kind", "content") == [
        ("dated", special_chars_text),
        ("latest", "revised"),
    ]
    (daily_row,) = lake.exported("emergency_messages/yyyy=2024/mm=08/dd=14", ";")
    assert daily_row["content"] == special_chars_text

    poll_messages(lake, "2024-08-15 06:00", {2: "next day"})
    lake.run(jobs.emergency_message_archive, runs=RunRange(since=at("2024-08-15")))
    assert [row["sn"] for row in lake.exported(emergencies.DAILY_EXPORT.name, ";")] == [
        "1",
        "2",
    ]
    assert [
        row["sn"] for row in lake.exported(emergencies.LATEST_EXPORT.name, ";")
    ] == ["2"]


def test_log_excerpt_uses_rightmost_match_per_line(lake):
    lines = [
        "x INFO - 3 rows 데이터를 읽었습니다. and more",
        "ERROR - gave up after INFO - 2 건 저장되었습니다.",
        "INFO - 성공적으로 적재된 행 수: 1234567890123",
        "INFO - 성공적으로 적재된 행 수: 7 ERROR - lost\r",
        "ERROR - ",
        "INFO - 5 건 저장되었습니다!",
    ]
    logs = ["\n".join(lines), "", None]
    attempts = ({"log_id": n, "log_text": text} for n, text in enumerate(logs))
    task = {
        "dag_id": "job",
        "task_id": "load",
        "run_id": "run",
        "ended_at": at("2024-08-14"),
    }
    lake.add("task_logs", *attempts, outcome="failed", **task)

    excerpts = rows(lake.run(jobs.task_log_alerts), "log_id", "excerpt")
    assert [text.split("\n") for _, text in excerpts] == [
        [
            "INFO - 3 rows 데이터를 읽었습니다.",
            "INFO - 2 건 저장되었습니다.",
            lines[2],
            "ERROR - lost\r",
        ],
        [""],
        ["로그 정보가 없습니다."],
    ]
    assert rows(lake.query(jobs.task_load_report))[0][3:] == (3, 1, 3, 1, 3, 2, 0, 1)
