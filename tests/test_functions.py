"""Tests for column functions and run parameters."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from hazardlake.functions import audit, codes, messages, parsing, periods
from hazardlake.runs import RunRange, get_backfill_range
from hazardlake.session import session_setting
from tests.support import at, day, evaluate_column_function


def assert_column_results(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, function, *cases))) == cases


def cast_to_timestamp(col):
    return col.cast("timestamp_ntz")


def test_to_text_trims_only_ascii_whitespace(spark):
    cases = {" a b\t\r\n": "a b", "\x0b\x0c ": None, "": None, None: None, "　a": "　a"}
    assert_column_results(spark, parsing.to_text, cases)


def test_parses_integers(spark):
    valid_cases = {"7": 7, " -07 ": -7, "+2.0": 2, "2.": 2, "2147483647": 2147483647}
    invalid_inputs = [
        "2.5",
        "1e3",
        "1,000",
        "seven",
        "2147483648",
        "",
        "-",
        ".0",
        "７",
        "1 2",
        None,
    ]
    assert_column_results(
        spark, parsing.to_int, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_column_results(
        spark, parsing.to_long, {"7000000001.0": 7000000001, "9" * 20: None}
    )


def test_parses_doubles_and_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["1e3", "NaN", "Infinity", "1.5d", "0x1p3", ".", "9" * 400, None]
    )
    assert_column_results(
        spark, parsing.to_double, {" -1.25": -1.25, ".5": 0.5, "3": 3.0} | invalid_cases
    )
    assert_column_results(
        spark, parsing.json_number, {"1.0E-4": 0.0001, "1e999": None, "true": None}
    )
    rounding_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "9.995": None,
        "1e0": None,
    }
    assert_column_results(
        spark, lambda col: parsing.to_decimal(col, 3, 2), rounding_cases
    )


def test_parses_degrees_minutes_seconds(spark):
    invalid_cases = dict.fromkeys(
        ["36-30", "36-30-1.5", "36-3a-0", "-36-30-0", "36.5", "", None]
    )
    assert_column_results(
        spark,
        parsing.to_degrees,
        {" 36-30-45 ": 36 + 30 / 60 + 45 / 3600} | invalid_cases,
    )


def test_dates_and_timestamps_must_be_valid_and_match_format(spark):
    invalid_inputs = [
        "202402300000",
        "202408132400",
        "202408131260",
        "2024081312",
        "2024081312000",
        "",
    ]
    cases = {" 202402291259 ": at("2024-02-29 12:59")} | dict.fromkeys(
        [*invalid_inputs, None]
    )
    assert_column_results(spark, parsing.to_time, cases)
    assert_column_results(
        spark, parsing.to_date, {"20240814": day("2024-08-14"), "2024-08-14": None}
    )
    hourly_cases = {"2024-08-14 03": at("2024-08-14 03:00"), "2024-8-14 03": None}
    assert_column_results(
        spark, lambda col: parsing.to_time(col, "yyyy-MM-dd HH"), hourly_cases
    )


def test_timestamps_in_session_time_zone_dst_gap_are_preserved(spark):
    with session_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        assert_column_results(
            spark, parsing.to_time, {"202403100230": at("2024-03-10 02:30")}
        )
        df = spark.range(1).select(
            periods.timestamp_ntz_literal(at("2024-03-10 03:30:00.5")).alias("t")
        )
        issue_hour_df = df.select(audit.issue_hour("t").alias("t"))
        assert (
            issue_hour_df.select(periods.format_timestamp("t")).first()[0]
            == "2024-03-10 02:00:00"
        )


def test_maps_months_to_seasons(spark):
    cases = {
        "12": "Winter",
        "2": "Winter",
        "3": "Spring",
        "8": "Summer",
        "9": "Fall",
        None: "Fall",
    }
    assert_column_results(spark, lambda month: periods.season(month.cast("int")), cases)


@pytest.mark.parametrize("run_day", ["2024-01-01", "2024-01-04", "2024-01-07"])
def test_previous_week_runs_from_monday_to_sunday(spark, run_day):
    cases = {
        "2023-12-24": False,
        "2023-12-25": True,
        "2023-12-31": True,
        "2024-01-01": False,
    }
    assert_column_results(
        spark,
        lambda d: periods.in_previous_week(d.cast("date"), lit(day(run_day))),
        cases,
    )


def test_last_seen_time_uses_run_time_when_under_an_hour_old(spark):
    run_at = at("2024-08-14 17:00")
    cases = {
        "2024-08-14 17:00": run_at,
        "2024-08-14 16:00:01": run_at,
        "2024-08-14 16:00": at("2024-08-14 16:00"),
        "2024-08-14 18:00": at("2024-08-14 18:00"),
        None: None,
    }
    assert_column_results(
        spark,
        lambda col: audit.last_seen_time(
            cast_to_timestamp(col), periods.timestamp_ntz_literal(run_at)
        ),
        cases,
    )


def test_exact_region_ids_take_precedence_over_prefixes(spark):
    cases = {
        "11B10101": "서울특별시",
        "11B101010": "경기도",
        "11B202019": "인천광역시",
        "11E00102": "경상북도",
        "11E00103": "북한",
        "21F20000": "전라남도",
        "11b10101": "북한",
        " 11B10101": "북한",
    }
    assert_column_results(spark, codes.region_province, cases)


def test_unmapped_codes_pass_through_unchanged(spark):
    cases = {"2": "주의보", "3.0": "경보", "9.0": "9.0", "x": "x", None: None}
    assert_column_results(
        spark, lambda code: codes.numeric_label(code, codes.WARNING_LEVELS), cases
    )
    assert_column_results(
        spark,
        lambda code: codes.replace_values(code, codes.WARNING_TYPES),
        {"R": "호우", "r": "r"},
    )


def test_render_template_fills_nulls_and_preserves_braces_in_values(spark):
    cases = {None: "[N/A]", "{value} %s": "[{value} %s]"}
    assert_column_results(spark, lambda _: messages.render_template("[{value}]"), cases)


def test_run_range_bounds_are_inclusive(spark):
    run_range = RunRange(at("2024-08-14 06:00"), at("2024-08-14 12:00"))
    timestamps = [
        "2024-08-14 05:59:59",
        "2024-08-14 06:00",
        "2024-08-14 12:00",
        "2024-08-14 12:00:01",
    ]
    df = spark.createDataFrame([(at(ts),) for ts in timestamps], "t timestamp_ntz")
    assert df.filter(run_range.covers("t")).count() == 2
    assert df.filter(run_range.from_midnight().covers("t")).count() == 3


@pytest.mark.parametrize(
    ("run_day", "last_day"),
    [
        ("2024-08-14", "2024-07-31"),
        ("2024-01-20", "2023-12-31"),
        ("2025-03-01", "2024-12-31"),
    ],
)
def test_backfill_range_excludes_current_month(run_day, last_day):
    assert get_backfill_range(2023, 2024, day(run_day)) == (
        day("2023-01-01"),
        day(last_day),
    )


def test_backfill_range_rejects_start_year_after_end_year():
    with pytest.raises(ValueError, match="lies after"):
        get_backfill_range(2024, 2023, day("2024-08-14"))
