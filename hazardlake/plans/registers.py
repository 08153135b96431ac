"""Rain and river gauge registers, built from station lists and per-station details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from hazardlake.functions.audit import audit_columns, last_seen_time
from hazardlake.functions.periods import start_of_day
from hazardlake.operators.keyed import force_sort_merge_join
from hazardlake.sources import json_feeds
from hazardlake.sources.responses import LINEAGE_COLUMNS, Responses, get_latest_records

THRESHOLD_COLUMNS = ("attn_level", "warn_level", "danger_level")
# Fields that affect a gauge's published history, by gauge kind.
CHANGE_DETECTION_FIELDS = {
    "rain": ("addr", "rel_river"),
    "level": ("attn_level", "danger_level", "rel_river", "warn_level"),
}
_SITE_COLUMNS = (
    "rel_river",
    "lat",
    "lon",
    "gov_agency",
    "opened_at",
    "first_at",
    "last_at",
)


def _join_gauge_details(gauges: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join each gauge's latest list and detail records, keeping the list's lineage columns."""
    latest_details = get_latest_records(details, ["obs_id"]).drop(*LINEAGE_COLUMNS)
    return get_latest_records(gauges, ["obs_id"]).join(latest_details, "obs_id")


def rain_register(responses: Responses) -> DataFrame:
    """Return one row per rain gauge in the latest lists that has a known service start time."""
    gauges = _join_gauge_details(
        json_feeds.parse_content_records(
            responses.latest("rain_gauges"), json_feeds.RAIN_GAUGE_FIELDS
        ),
        json_feeds.parse_gauge_details(
            responses.accepted("rain_gauge_detail"), json_feeds.RAIN_GAUGE_DETAIL_FIELDS
        ),
    )
    audit_cols = audit_columns(start_of_day("run_at"), "first_at", "last_at")
    return (
        gauges.dropna(subset=["first_at"])
        .withColumns(audit_cols)
        .select("obs_id", "obs_name", *_SITE_COLUMNS, "addr", "etc_addr", *audit_cols)
    )


def level_register(responses: Responses) -> DataFrame:
    """Return one row per river gauge in the latest lists.

    Gauges missing a basin, a service start time or any threshold are dropped.
    """
    gauges = _join_gauge_details(
        json_feeds.parse_content_records(
            responses.latest("level_gauges"), json_feeds.LEVEL_GAUGE_FIELDS
        ),
        json_feeds.parse_gauge_details(
            responses.accepted("level_gauge_detail"),
            json_feeds.LEVEL_GAUGE_DETAIL_FIELDS,
        ),
    )
    audit_cols = audit_columns(
        "run_at", "first_at", last_seen_time(col("last_at"), col("run_at"))
    )
    return (
        gauges.dropna(subset=[*THRESHOLD_COLUMNS, "rel_river", "first_at"])
        .withColumns(audit_cols)
        .select(
            "obs_id",
            "obs_name",
            "river",
            *_SITE_COLUMNS,
            *THRESHOLD_COLUMNS,
            *audit_cols,
        )
    )


def detect_gauge_changes(
    kind: str, old_gauges: DataFrame, new_gauges: DataFrame
) -> DataFrame:
    """Return the 'added', 'dropped' and 'changed' gauges with their ``old`` and ``new`` values."""
    fields = CHANGE_DETECTION_FIELDS[kind]
    before = col("old")
    after = col("new")
    changed_fields = concat_ws(
        ",", *(when(~before[f].eqNullSafe(after[f]), f) for f in fields)
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .otherwise("changed")
    )
    return (
        old_gauges.select("obs_id", struct(*fields).alias("old"))
        .join(
            new_gauges.select("obs_id", struct(*fields).alias("new")), "obs_id", "full"
        )
        .filter((change_type != "changed") | (changed_fields != ""))
        .select(
            lit(kind).alias("kind"),
            "obs_id",
            change_type.alias("change"),
            when(change_type == "changed", changed_fields).alias("changed_fields"),
            before,
            after,
        )
    )


def _highest_stage_reached(thresholds_col: str) -> Column:
    """Return the name of the highest flood stage the water level reaches, or null if none."""
    level = col("water_level")
    thresholds = col(thresholds_col)
    return coalesce(
        *(when(level >= thresholds[name], name) for name in reversed(THRESHOLD_COLUMNS))
    )


def with_affected_days(gauge_changes: DataFrame, readings: DataFrame) -> DataFrame:
    """For each gauge change, count days with a non-null reading and days whose stage changes."""
    value = when(col("kind") == "rain", col("rainfall")).otherwise(col("water_level"))
    stage_changed = ~_highest_stage_reached("old").eqNullSafe(
        _highest_stage_reached("new")
    )
    return (
        gauge_changes.join(force_sort_merge_join(readings), "obs_id", "left")
        .groupBy("kind", "obs_id", "change", "changed_fields")
        .agg(
            count(value).alias("reading_days"),
            count_if(stage_changed).alias("regraded_days"),
        )
    )
