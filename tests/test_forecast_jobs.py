"""Tests for the business rules of the forecast and station jobs, using synthetic rows."""

from decimal import Decimal

from hazardlake import jobs
from tests.support import at, day, rows, text_body, values

ISSUED_AT = at("2024-08-11 05:00")


def region_line(reg_id: str, name: str = "town") -> str:
    return f"{reg_id} 201701060000 210012310000 C {name}"


def forecast_line(reg_id: str, temperature: int) -> str:
    return f"{reg_id},202408140500,202408141200,A02,0,100,2,d,n,W,2,NW,{temperature},0,DB01,0,clear,="


def test_station_upsert_preserves_created_at(lake):
    def build_station_list(name: str) -> str:
        return text_body(*(f"{n} 126 34 1 1 1 1 1 1 100 {name}" for n in (1, 2)))

    created_at = at("2020-01-01")
    audit_fields = {
        "data_key": created_at,
        "created_at": created_at,
        "updated_at": created_at,
    }
    existing_stations = ({"stn_id": "1"}, {"stn_id": "3"})
    lake.add(
        "weather_stations",
        *existing_stations,
        stn_ko="old",
        stn_en="Old",
        **audit_fields,
    )
    lake.respond("station_list", build_station_list("newest"), "2024-08-14")
    lake.respond("station_list", build_station_list("newer"), "2024-08-13")
    merged_df = lake.run(jobs.weather_stations_merge)
    assert rows(merged_df, "stn_id", "stn_ko", "stn_en", "created_at") == [
        ("1", "newest", None, created_at),
        ("2", "newest", None, at("2024-08-13")),
        ("3", "old", "Old", created_at),
    ]


def test_same_day_history_filters_by_run_days_and_replaces_sentinels(lake):
    sentinels = dict.fromkeys(
        ("ta_avg", "ta_min", "ta_max", "ws_max", "hm_min"), Decimal(-9)
    )
    records = (
        {"tm_id": tm_id} for tm_id in ("20200229", "20240229", "20240229", "20240228")
    )
    incomplete_record = {"tm_id": "20160229", "ta_min": Decimal(-99)}
    lake.add(
        "daily_observations",
        *records,
        incomplete_record,
        stn_id="9",
        data_key=ISSUED_AT,
        **sentinels,
    )
    mart_df = lake.run(jobs.same_day_history_mart, run_days=[day("2024-02-29")])
    assert rows(mart_df, "tm_id", "stn_ko", "ta_min", "ws_max", "hm_min", "rn_day") == [
        ("20200229", None, -9, 0, None, None),
        ("20240229", None, -9, 0, None, None),
    ]
    assert rows(
        lake.query(jobs.same_day_anomaly), "obs_date", "prior_years", "record_high"
    ) == [
        (day("2020-02-29"), 0, None),
        (day("2024-02-28"), 0, None),
        (day("2024-02-29"), 1, False),
    ]
