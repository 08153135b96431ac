"""Test that data loaded by one job is visible to downstream jobs. All responses are synthetic."""

from decimal import Decimal

from hazardlake import jobs, streaming
from hazardlake.runs import RunRange
from hazardlake.sources.text_feeds import DAILY_MEASUREMENTS
from tests.support import at, day, json_body, rows, text_body, values

STORED_AT = at("2024-08-11 17:00")


def observation_line(tm_id: str, ta_max: int) -> str:
    measurements = (
        str(ta_max) if name == "ta_max" else "20" for name in DAILY_MEASUREMENTS
    )
    return " ".join([tm_id, "1", *measurements])


def test_same_day_history_combines_last_loaded_line_with_prior_years(lake):
    temperatures = dict.fromkeys(("ta_avg", "ta_min", "ta_max"), Decimal(25))
    lake.add(
        "daily_observations",
        temperatures,
        stn_id="1",
        tm_id="20230901",
        data_key=STORED_AT,
    )
    run_at = "2024-09-01 07:00"
    lake.respond("station_list", text_body("1 126 34 1 1 1 1 1 1 100 hill"), run_at)
    lake.respond(
        "daily_obs",
        text_body(*(observation_line("20240901", n) for n in (22, 31))),
        run_at,
    )

    mart_df = lake.run(jobs.observation_collection_run, runs=RunRange(until=at(run_at)))
    assert rows(mart_df, "stn_ko", "ta_max") == [("hill", 25), ("hill", 31)]
    assert values(lake.run(jobs.same_day_anomaly), "record_high") == [True, None]


def test_failed_station_list_does_not_block_observation_load(lake):
    lake.add("weather_stations", {"stn_id": "1", "stn_ko": "known"})
    lake.respond("station_list", None, status=503)
    lake.respond("daily_obs", text_body(observation_line("20240814", 31)))
    assert rows(lake.run(jobs.observation_collection_run), "stn_ko", "ta_max") == [
        ("known", 31)
    ]


def test_loaded_bulletin_is_counted_and_lifts_stored_warning(lake):
    warning = {
        "reg_id": "11B",
        "wrn_id": "호우",
        "wrn_cmd": "발표",
        "tm_ef": at("2024-08-11"),
    }
    lake.add("warning_history", warning, stn_id=1, data_key=STORED_AT)
    line = "202408130000,202408130000,202408130000,1,11B,R,2,3,0,1,1,="
    lake.respond("warning_log", text_body(line), subject="20240813")
    assert values(lake.run(jobs.warning_collection_run), "total_warnings") == [2]
    assert values(lake.run(jobs.warning_episodes), "ended_at") == [
        at("2024-08-13 09:00")
    ]


def test_marts_and_streams_use_refreshed_gauge_thresholds(lake):
    lake.add("gauges", {"obs_id": 1, "kind": "level", "attn_level": 9.0})
    reading = {"obs_id": 1, "obs_date": day("2024-08-01"), "water_level": 2.0}
    lake.add("gauge_readings", reading, data_key=STORED_AT)
    gauge_record = {"wlobscd": "1", "attwl": "1", "wrnwl": "2", "almwl": "3"}
    lake.respond("level_gauges", json_body(content=[gauge_record]))
    gauge_detail = {"wlobscd": "1", "bbsncd": "10", "sistartobsdh": "2020010100"}
    lake.respond("level_gauge_detail", json_body(list=[gauge_detail]))
    assert rows(lake.run(jobs.water_level_summary)) == []

    lake.run(jobs.level_gauge_refresh)
    for job in (jobs.water_level_summary, streaming.stream_basin_level_counts):
        assert rows(lake.run(job)) == [(day("2024-08-01"), "10", 1, 1, 0)]
