"""Test marts and reports against hand-calculated results. All rows and responses are synthetic."""

from decimal import Decimal

from hazardlake import jobs
from tests.support import (
    assert_same_rows,
    at,
    day,
    items_body,
    json_body,
    rows,
    text_body,
)

LOADED_AT = at("2024-08-11 17:30")


def add_levels(
    lake,
    obs_id: int,
    values_by_day: dict,
    loaded_at=LOADED_AT,
    value: str = "water_level",
) -> None:
    input_rows = (
        {"obs_date": day(f"2024-08-{n:02d}"), value: x}
        for n, x in values_by_day.items()
    )
    lake.add("gauge_readings", *input_rows, obs_id=obs_id, data_key=loaded_at)


def provider_forecast(lake, run_at: str, max_temps: dict[str, float]) -> None:
    weather = {"mintemp_c": 20, "totalprecip_mm": 0.5, "condition": {"text": "Sunny"}}
    days = [
        {"date": date, "day": {**weather, "maxtemp_c": x}}
        for date, x in max_temps.items()
    ]
    lake.respond(
        "provider_forecast", json_body(forecast={"forecastday": days}), run_at, "11B1"
    )


def add_agency_forecast(
    lake, issued_at: str, valid_at: str, max_ta: int, reg_id: str = "11B1"
) -> None:
    timestamps = {
        "tm_fc": at(issued_at),
        "tm_ef": at(valid_at),
        "data_key": at(issued_at),
    }
    lake.add("medium_temps", timestamps, reg_id=reg_id, min_ta=21, max_ta=max_ta)


def fire_page(total: str) -> str:
    footer = f"<tfoot><tr><td>all</td><td>{total}</td></tr></tfoot>"
    return f'<html><div id="Tab02"><table>{footer}</table></div></html>'


def test_comparison_mart_keeps_latest_morning_forecast_per_provider(lake):
    provider_forecast(lake, "2024-08-01 07:00", {"2024-08-02": 29, "2024-08-05": 30})
    provider_forecast(lake, "2024-08-02 07:00", {"2024-08-05": 31})
    add_agency_forecast(lake, "2024-08-01 06:00", "2024-08-05", 33)
    add_agency_forecast(lake, "2024-08-01 18:00", "2024-08-05", 34)
    add_agency_forecast(lake, "2024-08-01 06:00", "2024-08-05", 35, reg_id="11B2")
    timestamps = {"tm_st": at("2024-08-01 06:00"), "tm_ed": at("2024-08-05")}
    lake.add(
        "medium_weather", timestamps, reg_id="11B0", wf_pre_cd="WB09", wf_info="showers"
    )
    mart = lake.run(jobs.provider_comparison_mart)
    assert rows(
        mart, "div_nm", "reg_id", "tm_ef", "min_ta", "max_ta", "wf_pre_cd", "wf_info"
    ) == [
        ("WeatherAPI", "11B1", "20240805", 20, 31, "0.50", "Sunny"),
        ("기상청", "11B1", "20240805", 21, 33, "비", "showers"),
    ]


def test_forecast_errors_by_region_provider_and_lead_time(lake):
    lake.add("weather_stations", {"stn_id": "1", "fct_id": "11B1"})
    observations = ({"tm_id": date} for date in ("20240805", "20240806"))
    lake.add(
        "daily_observations",
        *observations,
        stn_id="1",
        ta_max=Decimal(30),
        data_key=LOADED_AT,
    )
    for issue_day, valid_day, agency_max, provider_max in (
        ("01", "05", 31, 32),
        ("02", "06", 23, 32),
    ):
        add_agency_forecast(
            lake, f"2024-08-{issue_day} 06:00", f"2024-08-{valid_day}", agency_max
        )
        provider_forecast(
            lake, f"2024-08-{issue_day} 07:00", {f"2024-08-{valid_day}": provider_max}
        )
    scores = rows(lake.query(jobs.medium_forecast_verification))
    assert_same_rows(scores, [("11B1", 4, 2, -3.0, 4.0, 5.0)])
    assert_same_rows(rows(lake.query(jobs.provider_accuracy)), [(4, 2, 4.0, 2.0, 1, 1)])


def test_revisions_are_ordered_by_issue_time_and_use_latest_load(lake):
    loads = [(5, 6, 20), (11, 12, 30), (11, 13, 24), (17, 18, -99), (23, 23, 24)]
    make_timestamp = at("2024-08-05").replace
    input_rows = (
        {
            "tm_fc": make_timestamp(hour=issue_hour),
            "data_key": make_timestamp(hour=load_hour),
            "ta": ta,
        }
        for issue_hour, load_hour, ta in loads
    )
    lake.add("short_forecasts", *input_rows, reg_id="11B", tm_ef=at("2024-08-07"))
    revisions = rows(lake.query(jobs.short_forecast_revisions))
    assert revisions == [("11B", at("2024-08-07"), 3, 20, 24, 1, 4)]


def test_bulletin_counts_by_month_and_season_include_duplicates(lake):
    timestamps = ("2023-12-31 23:59", "2024-01-01", "2024-01-01", "2024-09-01")
    lake.add(
        "warning_history", *({"tm_ef": at(ts)} for ts in timestamps), wrn_id="강풍"
    )
    assert rows(lake.run(jobs.seasonal_warning_summary)) == [
        (2023, 12, "Winter", "강풍", 1),
        (2024, 1, "Winter", "강풍", 2),
        (2024, 9, "Fall", "강풍", 1),
    ]


def test_top_three_gauges_are_ranked_by_peak_then_id(lake):
    thresholds = {"attn_level": 1.0, "warn_level": 2.0, "danger_level": 4.0}
    gauges = ({"obs_id": n, **thresholds} for n in range(4))
    lake.add("gauges", *gauges, kind="level", rel_river="10")
    for obs_id, peak in enumerate((1.0, 2.0, 4.0, 2.0)):
        add_levels(lake, obs_id, {1: 0.5, 2: peak})
    ranked_df = lake.query(jobs.basin_worst_gauges)
    assert rows(ranked_df, "place", "obs_id", "peak_ratio") == [
        (1, 2, 0.8),
        (2, 1, 0.5),
        (3, 3, 0.5),
    ]


def test_province_hazard_board_and_upstream_marts(lake):
    mappings = [
        ("iso", "A", "old"),
        ("iso", "A", "KR-1"),
        ("iso", "B", None),
        ("warning", "A", "W1"),
    ]
    fields = ("sheet", "region_name", "code")
    entries = (
        dict(zip(fields, mapping), entry_no=n) for n, mapping in enumerate(mappings)
    )
    lake.add("region_mappings", *entries)
    polls = [(1, "08-13", "XY"), (1, "08-14", "Z"), (2, "08-01", "W"), (2, "08-14", "")]
    for office, run_at, warning_ids in polls:
        lines = (f"L,A,R,,,,{warning_id},,,,=" for warning_id in warning_ids)
        body = text_body(*lines, "short,line")
        lake.respond("current_warnings", body, f"2024-{run_at}", office=office)
    risks = [("08-13 23:00", "14", 70), ("08-14 03:00", "14", 60), ("08-14", "13", 99)]
    for run_at, analysis_day, maxi in risks:
        risk = {"analdate": f"2024-08-{analysis_day} 00", "doname": "A", "maxi": maxi}
        lake.respond("fire_index", items_body(risk), f"2024-{run_at}")
    lake.respond("rain_gauges", json_body(content=[{"rfobscd": "1", "addr": "A hill"}]))
    gauge_detail = {"obscd": "1", "bbsnnm": "basin", "hrdtstart": "20200101"}
    lake.respond("rain_gauge_detail", json_body(list=[gauge_detail]))
    reading = {"rfobscd": "1", "ymdhm": "20240814", "rf": 12}
    lake.respond("rain_readings", json_body(content=[reading]))
    messages = [
        {"SN": n, "RCPTN_RGN_NM": area}
        for n, area in ((1, "A town"), (1, "A"), (2, "Ab"))
    ]
    lake.respond("emergency_messages", json_body(body=messages))

    active_warnings = rows(lake.run(jobs.current_warnings_mart), "wrn_id", "code")
    assert active_warnings == [("W", "W1"), ("Z", "W1")]
    assert rows(
        lake.run(jobs.fire_risk_index_load), "maxi", "iso_3166_code", "created_at"
    ) == [
        (60, "KR-1", at("2024-08-14")),
        (70, "KR-1", at("2024-08-14")),
        (99, "KR-1", at("2024-08-13")),
    ]
    assert rows(lake.run(jobs.province_hazard_board)) == [
        ("A", "KR-1", 2, 70, 12.0, 1),
        ("B", None, 0, None, None, 0),
    ]


def test_fire_count_ignores_total_retracted_by_retry(lake):
    for run_at, total in (
        ("2024-08-01", "5"),
        ("2024-08-02", "99"),
        ("2024-08-02", "-"),
    ):
        lake.respond("fire_page", fire_page(total), run_at, "2024")
    assert rows(lake.run(jobs.forest_fire_count)) == [(1, 2024, 5, at("2024-08-01"))]


def test_gauge_register_changes_count_days_with_reclassified_stage(lake):
    thresholds = {"attn_level": 1.0, "warn_level": 2.0, "danger_level": 3.0}
    gauges = ({"obs_id": n, **thresholds} for n in (1, 2, 3))
    lake.add("gauges", *gauges, kind="level", rel_river="10")
    lake.add("gauges", {"obs_id": 4, "kind": "rain"})
    feed_gauges = [
        {"wlobscd": n, "attwl": "1", "wrnwl": w, "almwl": "3"}
        for n, w in ("12", "24", "42")
    ]
    lake.respond("level_gauges", json_body(content=feed_gauges))
    for obs_id, basin in (("1", "10"), ("2", "11"), ("4", "10")):
        gauge_detail = {
            "wlobscd": obs_id,
            "bbsncd": basin,
            "sistartobsdh": "2020010100",
        }
        lake.respond(
            "level_gauge_detail", json_body(list=[gauge_detail]), subject=obs_id
        )
    for obs_id in (1, 2, 3, 4):
        add_levels(lake, obs_id, {1: 0.5, 2: 2.0, 3: 3.5, 4: None})
    assert rows(lake.query(jobs.gauge_register_changes)) == [
        ("level", 2, "changed", "rel_river,warn_level", 3, 1),
        ("level", 3, "dropped", None, 3, 2),
        ("level", 4, "added", None, 3, 2),
        ("rain", 4, "dropped", None, 0, 0),
    ]


def test_gap_fill_uses_weighted_mean_of_all_gauges_within_radius(lake):
    # Gauges 1 and 2 are co-located, gauge 3 is 1.112 km from them, and gauge 4 is 30.023 km away.
    latitudes = {1: 36.0, 2: 36.0, 3: 36.01, 4: 36.27, 5: None}
    gauges = ({"obs_id": n, "lat": lat} for n, lat in latitudes.items())
    lake.add("gauges", *gauges, kind="rain", lon=127.0)
    rainfall_by_gauge = {
        1: {1: 5.0, 4: None},
        2: {2: 1.0},
        3: {2: 9.0, 3: 0.0},
        4: {4: 7.0},
        5: {2: None},
    }
    for obs_id, values_by_day in rainfall_by_gauge.items():
        add_levels(lake, obs_id, values_by_day, value="rainfall")
    assert_same_rows(
        rows(lake.query(jobs.rainfall_gap_fill)),
        [
            (1, day("2024-08-02"), 2, (100 + 9 / 1.112**2) / (100 + 1 / 1.112**2)),
            (1, day("2024-08-03"), 1, 0.0),
            (1, day("2024-08-04"), 0, None),
            (5, day("2024-08-02"), 0, None),
        ],
    )
