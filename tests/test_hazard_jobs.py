"""Tests for the scorecard and earthquake jobs, using synthetic responses and messages."""

import pytest
from pyspark.sql.functions import lit, raise_error

from hazardlake import jobs
from hazardlake.errors import SourceFailedError
from hazardlake.jobs.hazards import scorecard
from hazardlake.jobs.hazards.earthquakes import CATALOG
from hazardlake.runs import RunRange
from tests.support import (
    at,
    items_body,
    json_body,
    notices_body,
    rows,
    text_body,
    values,
)


def read_scorecard_counters(lake, *columns: str) -> list[tuple]:
    return rows(lake.warehouse.read(scorecard.SCORECARD), *columns)


def land_typhoons(lake, count: int, run_at: str = "2024-08-13") -> None:
    lake.respond("typhoons", text_body(*["2024,1,2,1"] * count), run_at, "2024")


def land_earthquakes(lake, count: int, run_at: str, office: int = 1) -> int:
    return lake.respond(
        "earthquakes", notices_body(*[{}] * count), run_at, "2024", office
    )


def land_drought_indices(
    lake, run_at: str, analysis_date: str, *indices: float
) -> None:
    items = (
        {"anldt": analysis_date, "anlval": value, "dv": "SPI3"} for value in indices
    )
    lake.respond("drought_index", items_body(*items), run_at, "area")


def test_each_job_updates_only_its_own_counter(lake):
    land_typhoons(lake, 2)
    land_earthquakes(lake, 3, "2024-08-13")
    lake.run(jobs.typhoon_count)
    lake.run(jobs.earthquake_catalog_refresh)
    assert read_scorecard_counters(lake, "equake", "typhoon", "dust") == [(3, 2, None)]

    land_earthquakes(lake, 0, "2024-08-14")
    assert rows(lake.run(jobs.earthquake_catalog_refresh)) == []
    old_runs = RunRange(until=at("2024-08-13"))
    assert rows(lake.run(jobs.earthquake_catalog_refresh, runs=old_runs)) == []
    assert read_scorecard_counters(lake, "equake", "typhoon", "dust") == [(0, 2, None)]


def test_replaying_old_run_does_not_revert_counter(lake):
    land_typhoons(lake, 2, "2024-08-12")
    land_typhoons(lake, 5, "2024-08-14")
    land_earthquakes(lake, 3, "2024-08-13")
    lake.run(jobs.typhoon_count)
    lake.run(jobs.typhoon_count, runs=RunRange(until=at("2024-08-12")))
    lake.run(jobs.earthquake_catalog_refresh)
    assert read_scorecard_counters(lake, "equake", "typhoon", "equake_at") == [
        (3, 5, at("2024-08-13"))
    ]


def test_weekly_counts_are_idempotent_across_jobs_and_accept_corrections(lake):
    land_drought_indices(lake, "2024-01-04", "20231231", 2.5)
    land_drought_indices(lake, "2024-08-01", "20240722", 2.5, 2.0, -2.5)
    lake.run(jobs.flood_drought_running_totals)
    land_drought_indices(lake, "2024-08-08", "20240804", 3.0, 3.0)
    lake.run(jobs.disaster_scorecard)
    totals_df = lake.run(jobs.flood_drought_running_totals)
    flood_counts = rows(totals_df, "year", "flood_added", "flood")
    assert flood_counts == [(2023, 1, 1), (2024, 1, 1), (2024, 2, 3)]
    assert read_scorecard_counters(lake, "year", "flood", "drought") == [
        (2023, 1, 0),
        (2024, 3, 1),
    ]

    land_drought_indices(lake, "2024-08-08", "20240804", 1.0)
    lake.run(jobs.flood_drought_running_totals)
    assert read_scorecard_counters(lake, "year", "flood", "drought") == [
        (2023, 1, 0),
        (2024, 1, 1),
    ]


def test_failed_source_keeps_previous_count_while_others_update(lake, monkeypatch):
    land_typhoons(lake, 2)
    land_earthquakes(lake, 3, "2024-08-13")
    lake.run(jobs.disaster_scorecard)
    land_typhoons(lake, 5, "2024-08-14")
    land_earthquakes(lake, 4, "2024-08-14")

    count_typhoons = scorecard.COUNTED_FEEDS["typhoons"]
    failing_predicate = raise_error(lit("unreadable file")).isNull()
    monkeypatch.setitem(
        scorecard.COUNTED_FEEDS,
        "typhoons",
        lambda responses: count_typhoons(responses).filter(failing_predicate),
    )
    with pytest.raises(SourceFailedError, match="typhoons"):
        lake.run(jobs.disaster_scorecard)
    assert read_scorecard_counters(lake, "equake", "typhoon") == [(4, 2)]


def test_earthquake_message_refreshes_office_catalog_after_newer_response_lands(lake):
    for office, text in ((1, "지진 (made up)"), (2, "heat")):
        body = json_body(body=[{"SN": 1, "MSG_CN": text}])
        lake.respond("emergency_messages", body, "2024-08-13 12:00", office=office)
        land_earthquakes(lake, 1, "2024-08-13 00:00", office)
    assert values(lake.run(jobs.earthquake_triggered_refresh), "earthquake_count") == [
        None
    ]
    assert rows(lake.warehouse.read(CATALOG)) == []

    land_earthquakes(lake, 3, "2024-08-15")
    catalog_response_id = land_earthquakes(lake, 2, "2024-08-14")
    land_earthquakes(lake, 2, "2024-08-14", office=2)
    triggers_df = lake.run(jobs.earthquake_triggered_refresh)
    assert rows(triggers_df, "catalog_response_id", "earthquake_count") == [
        (catalog_response_id, 2)
    ]
    assert values(lake.warehouse.read(CATALOG), "office_id") == [1, 1]
    assert read_scorecard_counters(lake, "office_id", "equake") == [(1, 2)]
