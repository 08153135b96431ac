"""Parsers for the weather agency's line-based text feeds.

Each parser turns responses into one row per data line, with lineage columns and typed values.
Invalid lines also carry a rejection reason in ``fault`` and their raw text in ``line``. Use
``valid_lines`` and ``rejected_lines`` to split the output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    transform,
    try_element_at,
    when,
)

from hazardlake.functions.audit import audit_columns, issue_hour
from hazardlake.functions.codes import WARNING_PROVINCE_NAMES, replace_values
from hazardlake.functions.parsing import (
    strip,
    to_decimal,
    to_int,
    to_long,
    to_text,
    to_time,
)
from hazardlake.sources.responses import LINEAGE_COLUMNS, ORIGIN_COLUMNS

# Maps the fields of a line, in positional order, to their converters. None skips a field.
LineSchema = Mapping[str, Callable[[Column], Column] | None]

LINE_END_FIELD = "="
# The confidence value "none". The medium-range weather feed follows it with a space, not a comma.
NO_CONFIDENCE = "없음"
# Effect codes indicating that a typhoon affected the area.
TYPHOON_EFFECTS = ("1", "2")

REGION_FIELDS: LineSchema = {
    "reg_id": to_text,
    "tm_st": to_time,
    "tm_ed": to_time,
    "reg_sp": to_text,
}
SHORT_FORECAST_FIELDS: LineSchema = {
    "reg_id": to_text,
    "tm_fc": to_time,
    "tm_ef": to_time,
    "mode_key": to_text,
    "step_no": to_int,
    "issuing_office": None,
    "issue_count": None,
    "forecaster_id": None,
    "forecaster_name": None,
    "wind_from": to_text,
    "wind_trend": to_text,
    "wind_to": to_text,
    "ta": to_int,
    "rn_st": to_int,
    "wf_sky_cd": to_text,
    "wf_pre_cd": to_text,
    "wf_info": to_text,
}
MEDIUM_TEMPERATURE_FIELDS: LineSchema = {
    "reg_id": to_text,
    "tm_fc": to_time,
    "tm_ef": to_time,
    "mode_key": to_text,
    "stn_id": to_text,
    "cnt_cd": to_text,
    "min_ta": to_int,
    "max_ta": to_int,
    "min_l_ta": to_int,
    "min_h_ta": to_int,
    "max_l_ta": to_int,
    "max_h_ta": to_int,
}
MEDIUM_WEATHER_FIELDS: LineSchema = {
    "reg_id": to_text,
    "tm_st": to_time,
    "tm_ed": to_time,
    "mode_key": to_text,
    "stn_id": to_text,
    "cnt_cd": to_text,
    "wf_sky_cd": to_text,
    "wf_pre_cd": to_text,
    "conf_lv": to_text,
    "wf_info": to_text,
    "rn_st": to_int,
}
STATION_FIELDS: LineSchema = {
    "stn_id": to_text,
    "lon": partial(to_decimal, precision=10, scale=7),
    "lat": partial(to_decimal, precision=10, scale=7),
    "stn_sp": to_text,
    "ht_m": partial(to_decimal, precision=5, scale=2),
    "ht_pa": partial(to_decimal, precision=5, scale=2),
    "ht_ta": partial(to_decimal, precision=3, scale=2),
    "ht_wd": partial(to_decimal, precision=4, scale=2),
    "ht_rn": partial(to_decimal, precision=3, scale=2),
    "stn_ad": to_text,
    "stn_ko": to_text,
}
STATION_CLOSING_FIELDS = ("fct_id", "law_id", "basin_cd")
# Measurement fields of a daily observation, which follow the date and station ID.
DAILY_MEASUREMENTS = """
    ws_avg wr_day wd_max ws_max ws_max_tm wd_ins ws_ins ws_ins_tm ta_avg ta_max ta_max_tm ta_min
    ta_min_tm td_avg ts_avg tg_min hm_avg hm_min hm_min_tm pv_avg ev_s ev_l fg_dur pa_avg ps_avg
    ps_max ps_max_tm ps_min ps_min_tm ca_tot ss_day ss_dur ss_cmb si_day si_60m_max si_60m_max_tm
    rn_day rn_d99 rn_dur rn_60m_max rn_60m_max_tm rn_10m_max rn_10m_max_tm rn_pow_max
    rn_pow_max_tm sd_new sd_new_tm sd_max sd_max_tm te_05 te_10 te_15 te_30 te_50
""".split()
BULLETIN_FIELDS: LineSchema = {
    "tm_fc": to_time,
    "tm_ef": to_time,
    "tm_in": to_time,
    "stn_id": to_long,
    "reg_id": to_text,
    "wrn_id": to_text,
    "wrn_lvl": to_text,
    "wrn_cmd": to_text,
    "wrn_grd": to_int,
    "cnt": to_int,
    "rpt": to_int,
}
CURRENT_WARNING_FIELDS: LineSchema = {
    "reg_up": to_text,
    "reg_up_ko": lambda name: replace_values(to_text(name), WARNING_PROVINCE_NAMES),
    "reg_id": to_text,
    "reg_ko": to_text,
    "tm_fc": to_time,
    "tm_ef": to_time,
    "wrn_id": to_text,
    "wrn_lvl": to_text,
    "wrn_cmd": to_text,
    "ed_tm": to_text,
}


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from a parser's output."""
    return parsed_df.filter(col("fault").isNull()).drop("line", "fault")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines from a parser's output, with their lineage and rejection reason."""
    return parsed_df.filter(col("fault").isNotNull()).select(
        *LINEAGE_COLUMNS, "line", "fault"
    )


def _split_body_lines() -> Column:
    """Split the body into lines on one literal character, three times as fast as a regex split."""
    return F.split(replace("body", lit("\r\n"), lit("\n")), "\n")


def _is_data_line(line: Column) -> Column:
    return line.rlike(r"^(?!#)\s*+\S")


def _split_on_whitespace(line: Column) -> Column:
    return F.split(strip(line), r"\s+")


def _split_on_commas(line: Column) -> Column:
    return F.split(line, ",")


def _drop_line_terminator(fields: Column) -> Column:
    has_terminator = try_element_at(fields, lit(-1)).eqNullSafe(LINE_END_FIELD)
    return F.slice(fields, 1, size(fields) - has_terminator.cast("int"))


def _split_non_blank_fields(line: Column) -> Column:
    """Split on commas and drop blank fields, shifting later fields left."""
    return _drop_line_terminator(
        regexp_extract_all(line, lit(r"[^,\s](?:[^,]*[^,\s])?"), 0)
    )


def _parse_lines(
    responses: DataFrame, split: Callable[[Column], Column], layout: LineSchema
) -> DataFrame:
    """Return one row per data line, with its ``fields`` parsed by position using ``layout``."""
    line, fields = col("line"), col("fields")
    typed_columns = [
        convert(get(fields, index)).alias(name)
        for index, (name, convert) in enumerate(layout.items())
        if convert is not None
    ]
    return (
        responses.select(
            *ORIGIN_COLUMNS, posexplode(_split_body_lines()).alias("pos", "line")
        )
        .filter(_is_data_line(line))
        .withColumn("fields", split(line))
        .select("*", *typed_columns)
    )


def _validate_lines(
    lines: DataFrame, has_valid_size: Column, has_invalid_key: Column | None = None
) -> DataFrame:
    reason = when(~has_valid_size, "field_count")
    if has_invalid_key is not None:
        reason = reason.when(has_invalid_key, "unreadable_key")
    return (
        lines.withColumn("fault", reason)
        .withColumn("line", when(col("fault").isNotNull(), col("line")))
        .drop("fields")
    )


def _any_null(*columns: str) -> Column:
    return reduce(or_, map(isnull, columns))


def _parse_region_lists(responses: DataFrame, data_key: Column) -> DataFrame:
    num_fields = size("fields")
    num_leading = len(REGION_FIELDS)
    region_name = array_join(F.slice("fields", num_leading + 1, num_fields), " ")
    lines = _parse_lines(responses, _split_on_whitespace, REGION_FIELDS).withColumns(
        {"reg_name": region_name, **audit_columns(data_key, "tm_st")}
    )
    return _validate_lines(lines, num_fields > num_leading, _any_null("tm_st", "tm_ed"))


def short_regions(responses: DataFrame) -> DataFrame:
    """Parse the short-range region list, using the same ``data_key`` as the run's forecasts."""
    return _parse_region_lists(responses, issue_hour("run_at"))


def parse_medium_regions(responses: DataFrame) -> DataFrame:
    """Parse the medium-range region list. Region names may contain spaces."""
    return _parse_region_lists(responses, col("run_at"))


def short_forecasts(responses: DataFrame) -> DataFrame:
    """Parse short-range land forecasts, which have a fixed field count plus a terminator field."""
    lines = _parse_lines(responses, _split_on_commas, SHORT_FORECAST_FIELDS)
    lines = lines.withColumns(audit_columns(issue_hour("run_at"), "tm_fc"))
    has_valid_size = size("fields") == len(SHORT_FORECAST_FIELDS) + 1
    return _validate_lines(lines, has_valid_size, _any_null("reg_id", "tm_fc", "tm_ef"))


def parse_medium_temperatures(responses: DataFrame) -> DataFrame:
    """Parse medium-range temperatures. Fields after the issue time are optional."""
    num_fields = size("fields")
    lines = _parse_lines(responses, _split_non_blank_fields, MEDIUM_TEMPERATURE_FIELDS)
    lines = lines.withColumns(audit_columns("run_at", "tm_fc"))
    return _validate_lines(
        lines, num_fields >= 2, isnull("tm_fc") | ((num_fields > 2) & isnull("tm_ef"))
    )


def medium_weather(responses: DataFrame) -> DataFrame:
    """Parse medium-range weather per zone, splitting merged confidence and weather text fields."""
    is_merged = col("conf_lv").contains(NO_CONFIDENCE)
    tokens = F.split("conf_lv", " +")
    fixes = {
        "conf_lv": get(tokens, 0),
        "wf_info": get(tokens, 1),
        "rn_st": to_int(col("wf_info")),
    }
    repaired = {
        name: when(is_merged, fix).otherwise(col(name)) for name, fix in fixes.items()
    }
    lines = _parse_lines(responses, _split_non_blank_fields, MEDIUM_WEATHER_FIELDS)
    lines = lines.withColumns({**repaired, **audit_columns("run_at", "tm_st")})
    return _validate_lines(
        lines, col("conf_lv").isNotNull(), _any_null("tm_st", "tm_ed")
    )


def stations(responses: DataFrame) -> DataFrame:
    """Parse surface stations.

    The English name may contain spaces, so the trailing fields are indexed from the end.
    """
    num_fields = size("fields")
    num_leading = len(STATION_FIELDS)
    num_trailing = len(STATION_CLOSING_FIELDS)
    num_name_words = num_fields - (num_leading + num_trailing)
    tail_columns = {
        "stn_en": array_join(F.slice("fields", num_leading + 1, num_name_words), " ")
    }
    for offset, name in enumerate(STATION_CLOSING_FIELDS, start=-num_trailing):
        tail_columns[name] = try_element_at("fields", lit(offset))
    lines = _parse_lines(
        responses,
        lambda line: _drop_line_terminator(_split_on_whitespace(line)),
        STATION_FIELDS,
    )
    lines = lines.withColumns(
        {name: when(num_name_words > 0, value) for name, value in tail_columns.items()}
    )
    return _validate_lines(lines, num_fields >= num_leading)


def daily_observations(responses: DataFrame) -> DataFrame:
    """Parse daily surface observations. The sentinel values -9 and -99 are kept as numbers."""
    num_measurements = len(DAILY_MEASUREMENTS)
    obs_date = to_time(col("tm_id"), "yyyyMMdd")
    values = transform(
        F.slice("fields", 3, num_measurements), lambda text: to_decimal(text, 9, 4)
    )
    lines = (
        _parse_lines(
            responses, _split_on_whitespace, {"tm_id": to_text, "stn_id": to_text}
        )
        .withColumn("numbers", values)
        .selectExpr(
            "*",
            *(
                f"get(numbers, {i}) AS {name}"
                for i, name in enumerate(DAILY_MEASUREMENTS)
            ),
        )
        .drop("numbers")
        .withColumns(audit_columns("run_at", obs_date))
    )
    return _validate_lines(
        lines, size("fields") == num_measurements + 2, isnull("created_at")
    )


def warning_bulletins(responses: DataFrame) -> DataFrame:
    """Parse a day's warning bulletins, keeping times and codes as reported by the feed."""
    lines = _parse_lines(responses, _split_on_commas, BULLETIN_FIELDS)
    has_valid_size = size("fields") == len(BULLETIN_FIELDS) + 1
    return _validate_lines(lines, has_valid_size, _any_null("tm_fc", "tm_ef", "tm_in"))


def current_warnings(responses: DataFrame) -> DataFrame:
    """Parse the active warnings in each poll and normalise province names."""
    lines = _parse_lines(responses, _split_on_commas, CURRENT_WARNING_FIELDS)
    return _validate_lines(lines, size("fields") >= len(CURRENT_WARNING_FIELDS))


def has_warnings() -> Column:
    """Check whether ``current_warnings`` yields a valid row, without splitting the body."""
    min_commas = len(CURRENT_WARNING_FIELDS) - 1
    return col("body").rlike(rf"(?:\A|\n)(?!#)(?:[^,\n]*+,){{{min_commas}}}")


def count_affecting_typhoons() -> Column:
    """Count the typhoon list lines whose effect code exactly matches one of ``TYPHOON_EFFECTS``."""

    def affects_area(line: Column) -> Column:
        return _is_data_line(line) & get(F.split(line, ","), 3).isin(*TYPHOON_EFFECTS)

    return size(F.filter(_split_body_lines(), affects_area)).cast("bigint")
