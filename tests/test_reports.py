"""Test temperature spells, outages and forecast/warning/notice verification on synthetic data."""

from decimal import Decimal

from hazardlake import jobs
from tests.support import assert_same_rows, at, day, json_body, rows, text_body

LOADED_AT = at("2024-08-11")


def observe(
    lake, stn_id: str, column: str, values_by_date: dict, loaded_at=LOADED_AT
) -> None:
    records = (
        {"tm_id": str(date), column: Decimal(str(n))}
        for date, n in values_by_date.items()
    )
    lake.add("daily_observations", *records, stn_id=stn_id, data_key=loaded_at)


def test_temperature_spell_spans_months_and_ends_at_gap_sentinel_or_correction(lake):
    max_temps = {
        20240731: 33,
        20240801: 35,
        20240803: 34,
        20240804: 34,
        20240805: 34,
        20240832: 40,
    }
    observe(lake, "1", "ta_max", max_temps)
    observe(lake, "1", "ta_max", {20240804: 32.9}, at("2024-08-12"))
    observe(
        lake,
        "1",
        "ta_min",
        {20240101: -12, 20240102: -15, 20240103: -99, 20240104: -20},
    )
    assert rows(lake.query(jobs.temperature_spells).drop("stn_id")) == [
        ("cold_wave", day("2024-01-01"), day("2024-01-02"), 2, -15),
        ("heat_wave", day("2024-07-31"), day("2024-08-01"), 2, 35),
    ]


def test_daily_max_rain_probability_is_joined_to_each_station(lake):
    lake.add(
        "weather_stations", *({"stn_id": stn_id} for stn_id in "123"), fct_id="11B"
    )
    observe(lake, "1", "rn_day", {20240806: 0.1})
    observe(lake, "2", "rn_day", {20240806: -9})
    observe(lake, "3", "ta_max", {20240806: 30})
    forecasts = (
        {"tm_ef": at(f"2024-08-06 {h}:00"), "rn_st": n}
        for h, n in (("00", 20), (12, 80))
    )
    invalid = {"tm_ef": at("2024-08-06"), "rn_st": 999}
    lake.add(
        "short_forecasts",
        *forecasts,
        invalid,
        reg_id="11B",
        tm_fc=at("2024-08-05 17:00"),
    )
    brier = (0.2**2 + 0.8**2) / 2
    assert_same_rows(
        rows(lake.query(jobs.rain_chance_reliability)), [(1, 80, 2, 1, 0.5, brier)]
    )


def test_region_day_counts_once_with_multiple_stations_and_warnings(lake):
    lake.add("weather_stations", {"stn_id": "1"}, {"stn_id": "2"}, fct_id="11B1")
    observe(
        lake, "1", "ta_max", {20240801: 34, 20240802: 34, 20240811: 30, 20240812: 35}
    )
    observe(lake, "2", "ta_max", {20240801: 30, 20240803: 30})
    commands = {
        "01 06": "발표",
        "01 09": "해제",
        "01 12": "발표",
        "01 18": "해제",
        "10 12": "발표",
    }
    bulletins = (
        {"tm_ef": at(f"2024-08-{t}:00"), "wrn_cmd": c} for t, c in commands.items()
    )
    lake.add("warning_history", *bulletins, reg_id="11B1", wrn_id="폭염")
    assert rows(
        lake.query(jobs.heat_warning_verification, run_day=day("2024-08-11"))
    ) == [("경기도", day("2024-08-01"), 1, 1, 1, 0.5, 0.5, 0)]


def test_heat_outside_warning_history_is_ignored_and_missing_lift_is_not_false_alarm(
    lake,
):
    lake.add("weather_stations", {"stn_id": "1"}, fct_id="11B1")
    observe(
        lake, "1", "ta_max", {20230801: 35, 20250801: 35, 20251201: 5, 20260801: 35}
    )
    warning = {"tm_ef": at("2025-08-01 10:00"), "wrn_id": "폭염", "wrn_cmd": "발표"}
    lake.add(
        "warning_history",
        warning,
        {"tm_ef": at("2025-12-31"), "wrn_id": "대설"},
        reg_id="11B1",
    )
    assert rows(lake.query(jobs.heat_warning_verification).drop("doname")) == [
        (day("2025-08-01"), 1, 0, 0, 1.0, 0.0, 0),
        (day("2025-12-01"), 0, 0, 0, None, None, 1),
    ]


def test_outage_ends_at_first_run_with_usable_response(lake):
    lake.respond("typhoons", None, "2024-08-11 06:00", status=503)
    lake.respond("typhoons", "cut off", "2024-08-12 06:00")
    lake.respond("typhoons", text_body(), "2024-08-13 06:00")
    lake.respond("typhoons", None, "2024-08-13 06:00", status=503)
    lake.respond("typhoons", "", "2024-08-13 18:00")
    assert rows(lake.query(jobs.feed_outages).drop("feed", "office_id")) == [
        (at("2024-08-11 06:00"), at("2024-08-13 06:00"), 2, "broken"),
        (at("2024-08-13 18:00"), None, 1, "empty"),
    ]


def test_flood_notice_is_verified_against_gauge_level_on_issue_date(lake):
    lake.add(
        "gauges", *({"obs_id": n} for n in (1, 2, 3, 5)), kind="level", warn_level=2.0
    )
    lake.add("gauges", {"obs_id": 4, "kind": "level"})
    readings = ({"obs_id": 1, "water_level": 2.0}, {"obs_id": 2, "water_level": 1.9})
    lake.add(
        "gauge_readings", *readings, obs_date=day("2024-08-10"), data_key=LOADED_AT
    )
    notices = [
        {"no": "1", "sttnm": gauge_id, "ancdt": "202408102350"}
        for gauge_id in "112345x"
    ]
    feed_reading = {"wlobscd": "5", "ymdhm": "20240810", "wl": "3"}
    lake.respond("level_readings", json_body(content=[feed_reading]))
    lake.respond("flood_notices", json_body(content=notices))
    assert dict(rows(lake.query(jobs.flood_notice_check), "sttnm", "finding")) == {
        "1": "confirmed",
        "2": "unconfirmed",
        "3": "no_reading",
        "4": "no_threshold",
        "5": "confirmed",
        "x": "unknown_gauge",
    }
