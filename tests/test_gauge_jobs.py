"""Tests for the business rules of the gauge jobs, using synthetic rows."""

import pytest

from hazardlake import jobs
from hazardlake.jobs.gauges.registers import register_exports
from hazardlake.jobs.raw_layer import RAINFALL
from tests.support import at, day, json_body, rows, values

LOADED_AT = at("2024-08-11 17:30")


def add_readings(
    lake, obs_id: int, value_col: str, readings_by_date: dict, loaded_at=LOADED_AT
) -> None:
    records = (
        {"obs_date": day(date), value_col: reading}
        for date, reading in readings_by_date.items()
    )
    lake.add("gauge_readings", *records, obs_id=obs_id, data_key=loaded_at)


def rain_response(obs_id: int, readings_by_date: dict) -> str:
    return json_body(
        content=[
            {"rfobscd": obs_id, "ymdhm": d, "rf": v}
            for d, v in readings_by_date.items()
        ]
    )


def register_rain_gauges(
    lake, listed: list[int], described: list[int], run_at: str
) -> None:
    entries = [
        {"rfobscd": f" {n} ", "addr": "North hill", "etcaddr": "NULL"} for n in listed
    ]
    lake.respond("rain_gauges", json_body(content=entries), run_at)
    for n in described:
        gauge = {"obscd": str(n), "bbsnnm": "basin"}
        details = [{**gauge, "hrdtstart": start} for start in ("20200101", "")]
        lake.respond(
            "rain_gauge_detail", json_body(list=details), run_at, subject=str(n)
        )


def test_register_contains_only_gauges_with_details_from_latest_list(lake):
    register_rain_gauges(lake, listed=[2, 3], described=[2], run_at="2024-08-14 17:30")
    register_rain_gauges(lake, listed=[1, 2], described=[1], run_at="2024-08-13 17:30")
    register_df = lake.run(jobs.rain_gauge_refresh)
    assert rows(register_df, "obs_id", "etc_addr", "data_key") == [
        (2, None, at("2024-08-14"))
    ]
    full_export, id_export = register_exports(RAINFALL.register)
    assert rows(full_export.read(lake.warehouse, register_df.schema)) == rows(
        register_df
    )
    assert lake.exported(id_export.name) == [{"obs_id": "2"}]


def test_stage_counts_are_cumulative_regardless_of_threshold_order(lake):
    lake.add(
        "gauges",
        {"obs_id": 1, "attn_level": 5.0, "warn_level": 4.0, "danger_level": 3.0},
        {"obs_id": 2, "warn_level": 3.0},
        {"obs_id": 3},
        kind="level",
    )
    for obs_id in (1, 2, 3, 99):
        add_readings(
            lake, obs_id, "water_level", {"2024-08-01": 3.0, "2024-08-02": 9.0}
        )
        add_readings(
            lake, obs_id, "water_level", {"2024-08-02": None}, at("2024-08-12")
        )
    assert rows(lake.run(jobs.water_level_summary)) == [
        (day("2024-08-01"), None, 2, 2, 1)
    ]
    assert lake.spark.table("mart_water_level_summary").count() == 1


def test_severity_is_piecewise_linear_and_null_for_zero_divisor(lake):
    thresholds = {"kind": "level", "warn_level": 3.0, "danger_level": 5.0}
    gauges = ({"obs_id": 1, "attn_level": 2.0}, {"obs_id": 2, "attn_level": 0.0})
    lake.add("gauges", *gauges, **thresholds)
    levels = [-1.0, 2.0, 2.5, 3.0, 5.0, 15.0]
    add_readings(
        lake, 1, "water_level", {f"2024-08-0{n}": x for n, x in enumerate(levels, 1)}
    )
    add_readings(lake, 2, "water_level", {"2024-08-01": 0.0})
    ratios = values(lake.run(jobs.water_level_detail), "level_ratio")
    assert ratios == pytest.approx([-0.1, 0.2, 0.35, 0.5, 0.8, 1.2, None])


def test_provinces_are_filtered_by_raw_name_and_reported_by_normalized_name(lake):
    addresses = ["Big a"] * 13 + ["B. a"] + ["Small a"] * 2 + ["Old a"] * 4
    gauges = ({"obs_id": n, "addr": addr} for n, addr in enumerate(addresses))
    other_river_gauge = {"obs_id": 20, "addr": "Small", "rel_river": "brook"}
    lake.add("gauges", *gauges, other_river_gauge, kind="rain", rel_river="river")
    aliases = [("B.", "Wrong"), ("B.", "Big"), ("Old", "New")]
    mappings = (
        {"entry_no": n, "raw_sido": a, "region_name": b}
        for n, (a, b) in enumerate(aliases)
    )
    lake.add("region_mappings", *mappings, sheet="alias")
    readings = ({"obs_id": n, "rainfall": 14.0 if n == 13 else 0.0} for n in range(21))
    lake.add(
        "gauge_readings", *readings, obs_date=day("2024-08-01"), data_key=LOADED_AT
    )
    assert rows(
        lake.run(jobs.rainfall_local_summary), "rel_river", "sido", "avg_rainfall"
    ) == [
        ("brook", "Small", 0.0),
        ("river", "Big", 1.0),
    ]


def test_day_over_day_uses_previous_row_and_rounds_half_up(lake):
    lake.add(
        "gauges",
        {"obs_id": 1},
        {"obs_id": 2},
        kind="rain",
        rel_river="river",
        addr="North",
    )
    add_readings(
        lake, 1, "rainfall", {"2024-08-01": 0.01, "2024-08-09": 3.0, "2024-08-10": None}
    )
    add_readings(lake, 2, "rainfall", {"2024-08-01": 0.06})
    assert rows(lake.run(jobs.rainfall_day_over_day), "today", "yesterday", "diff") == [
        (0.04, None, None),
        (3.0, 0.04, 2.96),
        (None, 3.0, None),
    ]


def test_collection_run_ignores_later_responses_and_can_backfill_years(lake):
    register_rain_gauges(lake, listed=[1], described=[1], run_at="2024-08-12 09:30")
    multi_year_body = rain_response(1, {"20231231": 2, "20240812": 5})
    lake.respond("rain_readings", multi_year_body, "2024-08-12 09:30")
    lake.respond("rain_readings", rain_response(1, {"20240812": 6}), "2024-08-12 17:30")
    run_at = at("2024-08-12 10:00")
    current_month_df = lake.run(jobs.rainfall_collection_run, run_at=run_at)
    assert rows(current_month_df, "today", "diff") == [(5, None)]
    backfilled_df = lake.run(
        jobs.rainfall_collection_run, run_at=run_at, years=(2023, 2023)
    )
    assert rows(backfilled_df, "today", "diff") == [(5, 3)]


def test_date_gap_or_null_ends_high_water_episode(lake):
    lake.add(
        "gauges",
        {"obs_id": 1, "kind": "level", "attn_level": 2.0, "lat": 36.0, "lon": 127.0},
    )
    lake.add("gauges", {"obs_id": 3}, {"obs_id": 2}, kind="rain", lat=36.1, lon=127.0)
    levels = {3: 2.0, 4: 4.0, 5: 4.0, 7: 3.0, 8: None, 9: 3.0}
    add_readings(
        lake, 1, "water_level", {f"2024-08-0{n}": level for n, level in levels.items()}
    )
    add_readings(
        lake, 2, "rainfall", {"2024-07-31": 50.0, "2024-08-01": 1.0, "2024-08-03": 2.0}
    )
    assert rows(
        lake.query(jobs.high_water_episodes), "start_date", "day_count", "peak_date"
    ) == [
        (day("2024-08-03"), 3, day("2024-08-04")),
        (day("2024-08-07"), 1, day("2024-08-07")),
        (day("2024-08-09"), 1, day("2024-08-09")),
    ]
    rainfall_rows = rows(
        lake.query(jobs.rain_before_high_water), "rain_obs_id", "distance_km", "rain_3d"
    )
    assert rainfall_rows == [(2, 11.119, 3.0), (2, 11.119, None), (2, 11.119, None)]


def test_rolling_windows_use_date_ranges_and_are_exact_for_zeros(lake):
    lake.add("gauges", {"obs_id": 1, "kind": "rain"})
    readings_by_date = {
        "2024-01-01": 1e17,
        "2024-03-30": 0.1,
        "2024-04-02": 0.0,
        "2024-04-09": None,
    }
    add_readings(lake, 1, "rainfall", readings_by_date)
    assert [row[2:] for row in rows(lake.query(jobs.rainfall_rolling_totals))] == [
        (1e17, 1e17, 1e17, 1),
        (0.1, 0.1, 1e17, 2),
        (0.0, 0.1, 0.1, 2),
        (None, None, 0.1, 2),
    ]
