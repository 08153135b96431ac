"""Earthquakes, drought and fire indices, and the province dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    year,
)

from hazardlake.functions.audit import audit_columns
from hazardlake.functions.parsing import first_word
from hazardlake.functions.periods import day_of, in_previous_week, start_of_day
from hazardlake.operators.ordered import asof_join_forward
from hazardlake.plans import provinces
from hazardlake.sources import xml_feeds

# The three-month standardised precipitation index, and the absolute value above which it is extreme.
DROUGHT_INDEX_KIND = "SPI3"
EXTREME_INDEX_THRESHOLD = 2

OFFICE_YEAR_KEY = ("office_id", "year")
INDEX_HAZARDS = ("flood", "drought")


def build_earthquake_catalog(responses: DataFrame) -> DataFrame:
    """Parse earthquake list responses into numbered events, taking the year from ``subject``."""
    audit_cols = audit_columns("run_at", "issued_at", "run_at")
    event_cols = ["place", "lat", "lon", "magnitude", "intensity", "eq_time"]
    return (
        xml_feeds.earthquakes(responses)
        .withColumns(
            {"year": col("subject").try_cast("int"), "item_no": col("pos") + 1}
        )
        .withColumns(audit_cols)
        .select(*OFFICE_YEAR_KEY, "item_no", *event_cols, *audit_cols)
    )


def find_quake_triggers(emergency_alerts: DataFrame) -> DataFrame:
    """Return the polls that raised earthquake alerts, with their earthquake message counts."""
    return (
        emergency_alerts.filter("is_quake")
        .groupBy("response_id", "office_id", "run_at")
        .agg(count("*").alias("quake_messages"))
    )


def with_next_list(
    triggers: DataFrame, quake_lists: DataFrame, first_by: str = "run_at"
) -> DataFrame:
    """As-of join each trigger to the first list fetched at or after it, by office and year."""
    candidates = quake_lists.select(
        *OFFICE_YEAR_KEY, "run_at", "response_id", "earthquake_count"
    )
    keyed_triggers = triggers.withColumn("year", year("run_at"))
    return asof_join_forward(
        keyed_triggers, candidates, OFFICE_YEAR_KEY, "run_at", "list", first_by
    ).select(
        *triggers.columns,
        col("list.response_id").alias("catalog_response_id"),
        "list.earthquake_count",
    )


def get_weekly_runs(responses: DataFrame) -> DataFrame:
    """Return the runs that fetched index responses, including runs with no index values."""
    return responses.select("office_id", col("run_at").alias("data_key"))


def extract_weekly_indices(responses: DataFrame) -> DataFrame:
    """Extract the SPI3 values for the last complete week before each fetch."""
    is_spi3 = col("index_kind") == DROUGHT_INDEX_KIND
    return (
        xml_feeds.parse_drought_indices(responses)
        .filter(is_spi3 & in_previous_week(col("anldt"), day_of("run_at")))
        .withColumnRenamed("run_at", "data_key")
        .select("office_id", "anldt", "anlrst", "anlval", "hjdcd", "data_key")
    )


def filter_extreme_indices(indices: DataFrame) -> DataFrame:
    """Keep extreme index values and label them 'flood' (wet) or 'drought' (dry)."""
    value = col("anlval")
    audit_cols = audit_columns("data_key", start_of_day("anldt"), "data_key")
    return (
        indices.filter(F.abs(value) > EXTREME_INDEX_THRESHOLD)
        .withColumns(
            {"hazard": when(value > 0, "flood").otherwise("drought"), **audit_cols}
        )
        .select(
            "office_id", "anldt", "anlrst", "anlval", "hjdcd", "hazard", *audit_cols
        )
    )


def count_weekly_extremes(extremes: DataFrame) -> DataFrame:
    """Count floods and droughts per office, event year and run."""
    return extremes.groupBy("office_id", year("anldt").alias("year"), "data_key").agg(
        *(
            count_if(col("hazard") == name).alias(f"{name}_added")
            for name in INDEX_HAZARDS
        )
    )


def with_running_totals(counts: DataFrame) -> DataFrame:
    """Add year-to-date totals. Each window partition has one row per weekly run in a year."""
    ytd_window = Window.partitionBy(*OFFICE_YEAR_KEY).orderBy("data_key")
    return counts.withColumns(
        {name: F.sum(f"{name}_added").over(ytd_window) for name in INDEX_HAZARDS}
    )


def extract_fire_risk(responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """Extract the fire risk per district and add the province map code."""
    indices = xml_feeds.parse_fire_indices(responses)
    code_lookup = provinces.build_map_code_lookup(mappings)
    enriched = provinces.with_map_code(indices, "doname", code_lookup, "iso_3166_code")
    return enriched.withColumns(audit_columns("run_at", "analdate", "run_at"))


def build_province_dashboard(
    code_lookup: DataFrame,
    warnings: DataFrame,
    fire_indices: DataFrame,
    rainfall: DataFrame,
    messages: DataFrame,
    day: date,
) -> DataFrame:
    """Build one row per province in ``code_lookup``. Each source is aggregated before the join."""
    metric_dfs = [
        warnings.groupBy(col("reg_up_ko").alias("province")).agg(
            count_distinct(struct("reg_id", "wrn_id")).alias("warning_count")
        ),
        fire_indices.filter(day_of("analdate") == day)
        .groupBy(col("doname").alias("province"))
        .agg(F.max("maxi").alias("max_fire_index")),
        rainfall.filter(col("obs_date") == day)
        .groupBy(col("sido").alias("province"))
        .agg(F.max("today").alias("max_rainfall")),
        messages.filter(col("day") == day)
        .groupBy(first_word("area").alias("province"))
        .agg(count_distinct("office_id", "sn").alias("message_count")),
    ]
    dashboard = code_lookup.toDF("province", "iso_code").dropna(subset=["province"])
    for metric_df in metric_dfs:
        dashboard = dashboard.join(metric_df, "province", "left")
    return dashboard.fillna(0, ["warning_count", "message_count"])
