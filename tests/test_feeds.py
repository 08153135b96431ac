"""Tests for the feed parsers, using synthetic irregular and malformed input."""

from decimal import Decimal

import pytest

from hazardlake.sources import json_feeds, pages, text_feeds, xml_feeds
from hazardlake.sources.tables import SCHEMAS
from hazardlake.sources.text_feeds import rejected_lines, valid_lines
from tests.support import (
    at,
    day,
    evaluate_column_function,
    items_body,
    json_body,
    rows,
    text_body,
    values,
)


@pytest.fixture
def landed(spark):
    def create_responses_df(*bodies: str):
        run_at = at("2024-08-14 06:20")
        records = [
            (n, "feed", 1, "asked", run_at, 200, body) for n, body in enumerate(bodies)
        ]
        return spark.createDataFrame(records, SCHEMAS["feed_responses"]).coalesce(1)

    return create_responses_df


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_multi_word_region_names(landed, ending):
    lines = [
        " 11A \t201701060000 210012310000 C   north   ridge ",
        "  ",
        "11B 201701060000 210012310000 C",
        "11C 201713060000 210012310000 C south",
    ]
    parsed_df = text_feeds.short_regions(landed(text_body(*lines, ending=ending)))
    assert rows(valid_lines(parsed_df), "reg_id", "reg_name", "data_key") == [
        ("11A", "north ridge", at("2024-08-14 05:00"))
    ]
    assert rows(rejected_lines(parsed_df), "line", "fault") == [
        (lines[2], "field_count"),
        (lines[3], "unreadable_key"),
    ]


def test_short_forecasts_require_exact_field_count(landed):
    line = (
        "11B , 202408140500,202408141200,A02,1.0,100,2,d,n,W,,NW,-99,lots,DB01,0, 맑음 "
    )
    body = text_body(
        f"{line},=", f"{line},", line, f"{line},=,", f"{line.replace('11B', '')},="
    )
    parsed_df = text_feeds.short_forecasts(landed(body))
    columns = ("reg_id", "step_no", "wind_trend", "ta", "rn_st", "wf_info")
    assert (
        rows(valid_lines(parsed_df), *columns)
        == [("11B", 1, None, -99, None, "맑음")] * 2
    )
    assert values(rejected_lines(parsed_df), "fault") == ["field_count"] * 2 + [
        "unreadable_key"
    ]


def test_blank_medium_temperature_fields_shift_later_fields_left(landed):
    body = text_body(
        "a,202408140600,202408170000, ,100,2,18,24,1,2,1,2,=",
        "b,202408140600,=",
        "c,202408140600,202408170000,A01,100,2,18,24,1,2,1,2,9,9",
        "d,202408140600,soon",
        "e",
        ", ,",
        "=",
    )
    parsed_df = text_feeds.parse_medium_temperatures(landed(body))
    assert rows(valid_lines(parsed_df), "reg_id", "mode_key", "min_ta", "max_h_ta") == [
        ("a", "100", 24, None),
        ("b", None, None, None),
        ("c", "A01", 18, 2),
    ]
    assert rejected_lines(parsed_df).count() == 4


def test_medium_weather_splits_concatenated_confidence_field(landed):
    common_fields = "202408140600,202408170000,A02,100,2,WB04,WB09"
    body = text_body(
        f"a,{common_fields},없음  흐리고 비,70,=",
        f"b,{common_fields},없음,30",
        f"c,{common_fields},높음,흐리고 비,70,=",
        f"d,{common_fields},낮음",
        f"e,{common_fields},=",
    )
    valid_df = valid_lines(text_feeds.medium_weather(landed(body)))
    assert rows(valid_df, "reg_id", "conf_lv", "wf_info", "rn_st") == [
        ("a", "없음", "흐리고", 70),
        ("b", "없음", None, 30),
        ("c", "높음", "흐리고 비", 70),
        ("d", "낮음", None, None),
    ]


def test_station_fields_are_indexed_from_both_ends(landed):
    common_fields = "126.12345675 34.2 167 70.79 1000.00 ---- 17.61 0.825 100 이름"
    body = text_body(
        f"1 {common_fields} Two Words 11B 900 ---- =",
        f"2 {common_fields} 11B 900 915 =",
        "3 126.1 34.2 =",
    )
    valid_df = valid_lines(text_feeds.stations(landed(body)))
    assert rows(valid_df, "stn_id", "stn_en", "fct_id", "basin_cd") == [
        ("1", "Two Words", "11B", "----"),
        ("2", None, None, None),
    ]
    numbers = rows(valid_df, "lon", "ht_pa", "ht_ta", "ht_rn")[0]
    assert numbers == (Decimal("126.1234568"), None, None, Decimal("0.83"))


def test_daily_observations_preserve_sentinels_and_require_valid_date(landed):
    numbers = " ".join(["-99.0", "calm", "100000", *["1"] * 50, "-9"])
    body = text_body(
        f" 20240229 007 {numbers} ", f"20230229 007 {numbers}", "20240229 007 1"
    )
    parsed_df = text_feeds.daily_observations(landed(body))
    columns = ("stn_id", "ws_avg", "wr_day", "wd_max", "te_50", "created_at")
    assert rows(valid_lines(parsed_df), *columns) == [
        ("007", -99, None, None, -9, at("2024-02-29"))
    ]
    assert values(rejected_lines(parsed_df), "fault") == [
        "field_count",
        "unreadable_key",
    ]


def test_current_warnings_drop_extra_fields_and_tolerate_invalid_timestamps(landed):
    body = text_body(
        "L1, 강원도 , R1, , 202408142400, 202408141500, 호우, 경보, 발표, at noon, or so,="
    )
    valid_df = valid_lines(text_feeds.current_warnings(landed(body)))
    assert rows(valid_df, "reg_up_ko", "reg_ko", "tm_fc", "ed_tm") == [
        ("강원특별자치도", None, None, "at noon")
    ]


def test_typhoon_effect_classes_are_not_trimmed(spark):
    lines = [
        "y,1,2,1",
        "y,1,2,1",
        "y,2,2,2,x,=",
        "y,3,2, 1,x",
        "y,4,2,12",
        "y,5,1",
        "#y,6,2,1",
    ]
    bodies = [text_body(*lines), text_body(*lines, ending="\r\n"), text_body()]
    counts = evaluate_column_function(
        spark, lambda _: text_feeds.count_affecting_typhoons(), *bodies, column="body"
    )
    assert counts == [3, 3, 0]


def test_malformed_json_value_does_not_affect_other_records(landed):
    records = [
        {"rfobscd": " 7 ", "ymdhm": "20240801", "rf": 0.00001},
        None,
        {"rfobscd": 7, "ymdhm": "20240802", "rf": {"not": "a number"}},
        {"rfobscd": "7", "ymdhm": "20240832", "rf": 1},
        {"ymdhm": "20240803", "rf": 1},
    ]
    responses_df = landed(
        json_body(content=records), json_body(code="990"), json_body(content="none")
    )
    assert rows(
        json_feeds.readings(responses_df, "rain_readings"), "obs_date", "rainfall"
    ) == [
        (day("2024-08-01"), 0.00001),
        (day("2024-08-02"), None),
    ]


@pytest.mark.parametrize("stray", [1, "", "text", [], [{}], True])
def test_non_object_json_elements_are_skipped(landed, stray):
    reading = {"rfobscd": "7", "ymdhm": "20240801", "rf": 2.5}
    responses_df = landed(
        json_body(content=[reading, stray, reading], body=[stray, {"SN": 4}])
    )
    parsed_df = json_feeds.readings(responses_df, "rain_readings")
    assert rows(parsed_df, "pos", "rainfall") == [(0, 2.5), (2, 2.5)]
    assert values(json_feeds.emergency_messages(responses_df), "sn") == [4]


def test_provider_forecast_days_are_flattened_even_if_incomplete(landed):
    complete_day = {
        "date": "2024-08-15",
        "day": {"maxtemp_c": 30, "condition": {"text": " rain "}},
    }
    body = json_body(
        forecast={"forecastday": [complete_day, {"date": "2024-08-16"}, None]}
    )
    parsed_df = json_feeds.parse_provider_forecasts(
        landed(body, json_body(error="quota"))
    )
    assert rows(
        parsed_df, "reg_id", "forecast_date", "max_temp_c", "condition_text"
    ) == [
        ("asked", "20240815", 30.0, "rain"),
        ("asked", "20240816", None, None),
    ]


def test_flood_notices_preserve_raw_values_and_skip_no_data_responses(landed):
    notice = {"no": " 1", "sttnm": ""}
    responses_df = landed(
        json_body(content=[notice]), json_body(code="990", content=[notice])
    )
    notices_df = json_feeds.flood_notices(responses_df)
    assert rows(notices_df, "notice_no", "sttnm", "kind") == [(" 1", "", None)]


def test_emergency_messages_sort_by_serial_then_position(landed):
    records = [
        {"MSG_CN": "no serial"},
        {"SN": 10, "MSG_CN": "z\r\ny\nx"},
        None,
        {"SN": 9, "MSG_CN": ""},
        {"SN": 10, "MSG_CN": " a "},
    ]
    messages = (
        json_feeds.parse_emergency_polls(landed(json_body(body=records)))
        .first()
        .messages
    )
    assert [(m.sn, m.content) for m in messages] == [
        (9, None),
        (10, "z y\nx"),
        (10, " a "),
        (None, "no serial"),
    ]


def test_empty_xml_elements_are_counted(landed):
    events = '<info/><info id="2"><eqPt> a &amp; b </eqPt><magMl>big</magMl></info><info> </info>'
    responses_df = landed(
        f"<response><notices>{events}</notices></response>", "<response/>"
    )
    assert rows(xml_feeds.earthquakes(responses_df), "pos", "place", "magnitude") == [
        (0, None, None),
        (1, "a & b", None),
        (2, None, None),
    ]
    assert rows(responses_df.select(xml_feeds.earthquake_count())) == [(0,), (3,)]


def test_fire_indices_normalize_province_names(landed):
    body = items_body(
        {"doname": " 전북특별자치도", "analdate": "2024-08-14 03", "maxi": "70.0"}
    )
    assert rows(
        xml_feeds.parse_fire_indices(landed(body)), "doname", "analdate", "maxi"
    ) == [("전라북도", at("2024-08-14 03:00"), 70)]


def test_dust_days_are_parsed_from_first_body_row_of_target_table(spark):
    month_cells = (
        "<td class='n'> 1 </td><TD><b>2</b></TD><td>.<td>x</td>" + "<td>10</td>" * 8
    )
    other_table = "<table><tbody><tr><td>0</td><td>500</td></tr></tbody></table>"
    table = f"<thead><tr><th>a<th>9</thead><tbody><tr><th>2024</th>{month_cells}<tr><td>0<td>900</tbody>"
    bodies = [
        f"{other_table}<table class='grid' id='pm10-stat'>{table}</table>{other_table}",
        f"<table id='pm10-stat'><thead></thead></table>{other_table}",
        f"<!-- <table id='pm10-stat'> -->{other_table}<table data-id='pm10-stat'>{table}</table>",
        f"<table id='pm10-stats'>{table}</table>",
    ]
    assert evaluate_column_function(
        spark, lambda _: pages.parse_dust_days(), *bodies, column="body"
    ) == [73, 0, 0, 0]
    assert evaluate_column_function(
        spark, lambda _: pages.parse_dust_days((2, 13)), bodies[0], column="body"
    ) == [83]


def test_fire_total_is_parsed_only_from_target_tab(spark):
    def build_table(total: str) -> str:
        return f"<table><tfoot><tr><td>all</td><td><i> {total} </i></td></tr></tfoot></table>"

    bodies = [
        f'{build_table("1")}<div id="Tab02"><div>title</div><div>{build_table("202")}</div></div>{build_table("3")}',
        f'<div id="Tab02"><div>no figures yet</div></div><div id="Tab03">{build_table("3")}</div>',
        f"<section id=Tab02>{build_table('1,202')}</section>",
        build_table("4"),
    ]
    totals = evaluate_column_function(
        spark, lambda _: pages.parse_fire_total(), *bodies, column="body"
    )
    assert totals == [202, None, None, None]
