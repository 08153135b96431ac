"""Parsers for the JSON feeds, producing one row per record with lineage columns.

Every value is read as a string and cast afterwards, so a malformed value becomes null without
invalidating the whole response.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    from_json,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from hazardlake.functions.audit import audit_columns
from hazardlake.functions.parsing import (
    empty_to_null,
    json_number,
    strip,
    to_date,
    to_degrees,
    to_double,
    to_long,
    to_text,
    to_time,
)
from hazardlake.sources.records import (
    FieldMapping,
    array_at,
    record_schema,
    explode_typed_records,
    typed_columns,
)
from hazardlake.sources.responses import ORIGIN_COLUMNS

# Response code returned by the flood feed when there are no notices.
NO_DATA_CODE = "990"


def _clean_registry_text(text: Column) -> Column:
    """Trim a gauge registry value, treating blanks and the literal string NULL as missing."""
    trimmed = strip(text)
    return when(~trimmed.isin("", "NULL"), trimmed)


def _identity(text: Column) -> Column:
    return text


def _replace_crlf_with_space(text: Column) -> Column:
    return empty_to_null(replace(text, lit("\r\n"), lit(" ")))


_parse_iso_date = partial(to_date, layout="yyyy-MM-dd")
_parse_day_timestamp = partial(to_time, layout="yyyyMMdd")
_parse_hour_timestamp = partial(to_time, layout="yyyyMMddHH")

RAIN_GAUGE_FIELDS: FieldMapping = {
    "obs_id": ("rfobscd", to_long),
    "obs_name": ("obsnm", _clean_registry_text),
    "gov_agency": ("agcnm", _clean_registry_text),
    "addr": ("addr", _clean_registry_text),
    "etc_addr": ("etcaddr", _clean_registry_text),
    "lat": ("lat", to_degrees),
    "lon": ("lon", to_degrees),
}
RAIN_GAUGE_DETAIL_FIELDS: FieldMapping = {
    "obs_id": ("obscd", to_long),
    "rel_river": ("bbsnnm", _clean_registry_text),
    "opened_at": ("opendt", _parse_iso_date),
    "first_at": ("hrdtstart", _parse_day_timestamp),
    "last_at": ("hrdtend", _parse_day_timestamp),
}
LEVEL_GAUGE_FIELDS: FieldMapping = {
    "obs_id": ("wlobscd", to_long),
    "obs_name": ("obsnm", _clean_registry_text),
    "gov_agency": ("agcnm", _clean_registry_text),
    "lat": ("lat", to_degrees),
    "lon": ("lon", to_degrees),
    "attn_level": ("attwl", to_double),
    "warn_level": ("wrnwl", to_double),
    "danger_level": ("almwl", to_double),
}
LEVEL_GAUGE_DETAIL_FIELDS: FieldMapping = {
    "obs_id": ("wlobscd", to_long),
    "river": ("rivnm", _clean_registry_text),
    "rel_river": ("bbsncd", _clean_registry_text),
    "opened_at": ("obsopndt", _parse_iso_date),
    "first_at": ("sistartobsdh", _parse_hour_timestamp),
    "last_at": ("siendobsdh", _parse_hour_timestamp),
}
READING_FIELDS: Mapping[str, FieldMapping] = {
    "rain_readings": {
        "obs_id": ("rfobscd", to_long),
        "obs_date": ("ymdhm", to_date),
        "rainfall": ("rf", json_number),
    },
    "level_readings": {
        "obs_id": ("wlobscd", to_long),
        "obs_date": ("ymdhm", to_date),
        "water_level": ("wl", to_double),
        "flow": ("fw", to_double),
    },
}
FLOOD_NOTICE_FIELDS: FieldMapping = {
    "notice_no": ("no", _identity),
    "sttnm": ("sttnm", _identity),
    "ancdt": ("ancdt", _identity),
    "ancnm": ("ancnm", _identity),
    "kind": ("kind", _identity),
    "obsnm": ("obsnm", _identity),
    "rvrnm": ("rvrnm", _identity),
    "sttcurdt": ("sttcurdt", _identity),
    "sttcurhgt": ("sttcurhgt", _identity),
    "sttcursealvl": ("sttcursealvl", _identity),
    "wrnaranm": ("wrnaranm", _identity),
}
EMERGENCY_MESSAGE_FIELDS: FieldMapping = {
    "sn": ("SN", to_long),
    "crt_dt": ("CRT_DT", empty_to_null),
    "area": ("RCPTN_RGN_NM", empty_to_null),
    "urgency": ("EMRG_STEP_NM", empty_to_null),
    "disaster_type": ("DST_SE_NM", empty_to_null),
    "content": ("MSG_CN", _replace_crlf_with_space),
}
# Numeric fields under "day" in the secondary provider's forecast.
PROVIDER_NUMERIC_FIELDS = {
    "max_temp_c": "maxtemp_c",
    "min_temp_c": "mintemp_c",
    "avg_temp_c": "avgtemp_c",
    "max_wind_kph": "maxwind_kph",
    "total_precip_mm": "totalprecip_mm",
    "avg_humidity": "avghumidity",
}


def _parse_record_array(path: Sequence[str], record_type: str) -> Column:
    """Parse an array of records, replacing non-object elements with null.

    One non-object element makes Spark return null for the whole array, so fall back to parsing
    each element individually.
    """

    def parse_record(text: Column) -> Column:
        return when(text.startswith("{"), from_json(text, record_type))

    parse_array = partial(array_at, partial(from_json, "body"), path)
    return coalesce(
        parse_array(record_type), transform(parse_array("string"), parse_record)
    )


def _parse_top_level_array(name: str, fields: FieldMapping) -> Column:
    return _parse_record_array([name], record_schema(fields))


def parse_content_records(responses: DataFrame, fields: FieldMapping) -> DataFrame:
    """Parse the records under ``content``. Responses without records produce no rows."""
    return explode_typed_records(
        responses, _parse_top_level_array("content", fields), fields
    )


def parse_gauge_details(responses: DataFrame, fields: FieldMapping) -> DataFrame:
    """Parse the first element under ``list``, which holds the gauge's current details."""
    return explode_typed_records(
        responses, F.slice(_parse_top_level_array("list", fields), 1, 1), fields
    )


def readings(responses: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's daily readings, dropping rows without a gauge ID or date."""
    return (
        parse_content_records(responses, READING_FIELDS[feed])
        .dropna(subset=["obs_id", "obs_date"])
        .withColumn("data_key", col("run_at"))
    )


def flood_notices(responses: DataFrame) -> DataFrame:
    """Parse flood notices as raw strings, skipping responses with the no-data code."""
    is_no_data = from_json("body", "code string")["code"].eqNullSafe(NO_DATA_CODE)
    return parse_content_records(responses.filter(~is_no_data), FLOOD_NOTICE_FIELDS)


def emergency_messages(responses: DataFrame) -> DataFrame:
    """Parse emergency text messages into one row per occurrence, without deduplicating."""
    fields = EMERGENCY_MESSAGE_FIELDS
    return explode_typed_records(
        responses, _parse_top_level_array("body", fields), fields
    )


def parse_emergency_polls(responses: DataFrame) -> DataFrame:
    """Return one row per response, ``messages`` sorted by serial (nulls last), then position."""

    def with_sort_key(record: Column, position: Column) -> Column:
        message = struct(*typed_columns(record, EMERGENCY_MESSAGE_FIELDS))
        serial = message["sn"]
        return struct(serial.isNull(), serial, position, message.alias("message"))

    records = array_compact(_parse_top_level_array("body", EMERGENCY_MESSAGE_FIELDS))
    messages = sort_array(transform(records, with_sort_key))["message"]
    return responses.select(*ORIGIN_COLUMNS, messages.alias("messages"))


def parse_provider_forecasts(responses: DataFrame) -> DataFrame:
    """Parse and flatten the secondary provider's daily forecasts for the requested region."""
    numeric_ddl = ", ".join(
        f"{field} string" for field in PROVIDER_NUMERIC_FIELDS.values()
    )
    day_schema = (
        f"struct<date string, day struct<{numeric_ddl}, condition struct<text string>>>"
    )
    days = _parse_record_array(["forecast", "forecastday"], day_schema)

    def make_parser(field: str) -> Callable[[Column], Column]:
        return lambda day: json_number(day[field])

    fields: FieldMapping = {
        "forecast_date": ("date", lambda text: to_text(translate(text, "-", ""))),
        **{
            name: ("day", make_parser(field))
            for name, field in PROVIDER_NUMERIC_FIELDS.items()
        },
        "condition_text": ("day", lambda day: to_text(day["condition"]["text"])),
    }
    return (
        explode_typed_records(responses, days, fields)
        .select(col("subject").alias("reg_id"), "*")
        .withColumns(audit_columns("run_at", "run_at"))
    )
