"""Validation and deduplication of landed API responses for downstream jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    from_json,
    from_xml,
    get,
    hour,
    lit,
    ltrim,
    regexp_replace,
    struct,
    when,
)

from hazardlake.operators.keyed import first_per_key

TEXT_FEEDS = (
    "short_regions",
    "medium_regions",
    "short_forecast",
    "medium_temp",
    "medium_sky",
    "station_list",
    "daily_obs",
    "warning_log",
    "current_warnings",
    "typhoons",
)
JSON_FEEDS = (
    "rain_gauges",
    "level_gauges",
    "rain_gauge_detail",
    "level_gauge_detail",
    "rain_readings",
    "level_readings",
    "provider_forecast",
    "flood_notices",
    "emergency_messages",
)
XML_FEEDS = ("earthquakes", "drought_index", "fire_index")
HTML_FEEDS = ("dust_page", "fire_page")
FEEDS = (*TEXT_FEEDS, *JSON_FEEDS, *XML_FEEDS, *HTML_FEEDS)

# Markers that enclose a complete text response.
START_MARKER = "#START7777"
END_MARKER = "#7777END"
# Short-range forecasts are issued three times a day and fetched in the following hour.
SHORT_RANGE_FEEDS = ("short_regions", "short_forecast")
SHORT_RANGE_RUN_HOURS = (6, 12, 18)

# Columns that identify a request to a feed. Retries share the same values.
REQUEST_COLUMNS = ("office_id", "subject", "run_at")
# Lineage of a parsed record: its source response and its position in the body.
ORIGIN_COLUMNS = ("response_id", *REQUEST_COLUMNS)
LINEAGE_COLUMNS = (*ORIGIN_COLUMNS, "pos")
# Order by run time first, so a late-arriving run does not supersede a newer one.
RESPONSE_ORDER = ("run_at", "response_id")
RECORD_ORDER = (*RESPONSE_ORDER, "pos")
# Streams use arrival order instead.
ARRIVAL_ORDER = ("response_id", "pos")

_END_SENTINEL = "end_of_landed_body"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_XML_EPILOGUE = r"(?:\s++|<!--(?>.*?-->)|<\?(?>.*?\?>))*+\z"


def _is_complete_text(body: Column) -> Column:
    return body.contains(START_MARKER) & body.contains(END_MARKER)


def _is_complete_json(body: Column) -> Column:
    """Check that an appended sentinel parses, since Spark ignores content after a JSON value."""
    wrapped = concat(lit("["), body, lit(f',{{"{_END_SENTINEL}":"yes"}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{_END_SENTINEL}:string>>", _STRICT_JSON_OPTIONS
    )
    return body.rlike(r"^\s*\{") & get(parsed, 1)[_END_SENTINEL].isNotNull()


def strip_xml_bom(body: Column) -> Column:
    """Strip the leading byte order mark, which Spark's XML parser rejects."""
    return ltrim(body, lit("\ufeff"))


def _expand_self_closing_tag(body: Column) -> Column:
    """Expand the last XML tag from ``<a/>`` to ``<a></a>`` if it is self-closing."""
    self_closing_pattern = rf"(?s)^(.*<([^\s<>/]++)[^<>]*)/>{_XML_EPILOGUE}"
    return regexp_replace(body, self_closing_pattern, "$1></$2>")


def _is_complete_xml(body: Column) -> Column:
    """Check that a sentinel inserted before the last tag parses as a child of the root.

    Spark stops parsing at the end of the root element and would otherwise miss trailing content.
    """
    expanded = when(body.contains("/>"), _expand_self_closing_tag(body)).otherwise(body)
    with_sentinel = regexp_replace(
        expanded, rf"(?s)^.*(?=</[^<>]++>{_XML_EPILOGUE})", f"$0<{_END_SENTINEL}/>"
    )
    parsed = from_xml(
        strip_xml_bom(with_sentinel), f"{_END_SENTINEL} string, _corrupt_record string"
    )
    return parsed.eqNullSafe(struct(lit(""), lit(None).cast("string")))


_BODY_VALIDATORS = (
    (TEXT_FEEDS, _is_complete_text),
    (JSON_FEEDS, _is_complete_json),
    (XML_FEEDS, _is_complete_xml),
    (HTML_FEEDS, lambda body: body.contains("</html>")),
)


def response_rejection_reason(feeds: Iterable[str] = FEEDS) -> Column:
    """Return a response's rejection reason, or null if it is valid. Never raises on bad content.

    Feeds not in ``feeds`` are treated as unknown.
    """
    feed = col("feed")
    body = col("body")
    known_feeds = list(feeds)
    reason = (
        when(~col("status").eqNullSafe(200), "http_error")
        .when(body.isNull() | ~body.rlike(r"\S"), "empty")
        .when(~feed.isin(known_feeds), "unknown_feed")
    )
    for format_feeds, is_complete in _BODY_VALIDATORS:
        if matching_feeds := [name for name in known_feeds if name in format_feeds]:
            reason = reason.when(
                feed.isin(matching_feeds) & ~is_complete(body), "broken"
            )
    if scheduled_feeds := [name for name in known_feeds if name in SHORT_RANGE_FEEDS]:
        is_off_schedule = ~hour("run_at").isin(*SHORT_RANGE_RUN_HOURS)
        reason = reason.when(feed.isin(scheduled_feeds) & is_off_schedule, "wrong_hour")
    return reason


def get_latest_records(records: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return the latest parsed record for each key."""
    return first_per_key(records, list(keys), [desc(column) for column in RECORD_ORDER])


def get_latest_responses(responses: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return the latest response for each key."""
    return first_per_key(
        responses, list(keys), [desc(column) for column in RESPONSE_ORDER]
    )


@dataclass(frozen=True)
class Responses:
    """Landed responses. ``validated`` means invalid responses have already been filtered out."""

    rows: DataFrame
    validated: bool = False

    def usable(self, *feeds: str) -> DataFrame:
        """Return all valid responses, including retries. Needs no shuffle, so it suits streams."""
        df = self.rows.filter(col("feed").isin(*feeds))
        return (
            df
            if self.validated
            else df.filter(response_rejection_reason(feeds).isNull())
        )

    def accepted(self, *feeds: str) -> DataFrame:
        """Deduplicate retries, keeping the latest valid response for each request."""
        return first_per_key(
            self.usable(*feeds), ["feed", *REQUEST_COLUMNS], [desc("response_id")]
        )

    def set_aside(self, accepted_df: DataFrame) -> DataFrame:
        """Return the responses not in ``accepted_df``, with the rejection reason as ``verdict``.

        The join key is the unique response ID, so a heavily retried request does not cause skew.
        """
        rejected_df = self.rows.join(
            accepted_df.select("response_id"), "response_id", "left_anti"
        )
        return rejected_df.withColumn(
            "verdict", coalesce(response_rejection_reason(), lit("superseded"))
        )

    def latest(self, feed: str, keys: Iterable[str] = ("office_id",)) -> DataFrame:
        """Return the latest accepted response per ``keys`` (request columns; office by default)."""
        return get_latest_responses(self.usable(feed), keys)

    def about_years(self) -> Responses:
        """Filter to responses whose subject is a four-digit year and add it as ``year``."""
        subject = col("subject")
        df = self.rows.filter(subject.rlike(r"^\d{4}\z"))
        return Responses(df.withColumn("year", subject.try_cast("int")), self.validated)

    def latest_per_year(self, feed: str) -> DataFrame:
        """Return the latest accepted response for each office and requested ``year``."""
        return self.about_years().latest(feed, ("office_id", "year"))
