"""Flood notices. Polls overlap, so most notices are received more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    least,
    lit,
    substring,
    translate,
    when,
)

from hazardlake.functions.messages import FLOOD_ALERT, render_template
from hazardlake.functions.parsing import to_double, to_long, to_time
from hazardlake.operators.keyed import first_per_key, force_sort_merge_join
from hazardlake.plans.readings import READING_KEY
from hazardlake.plans.registers import THRESHOLD_COLUMNS
from hazardlake.sources.json_feeds import FLOOD_NOTICE_FIELDS
from hazardlake.sources.responses import RECORD_ORDER

# The archive is keyed by notice number and gauge; a reissue at a different time triggers a new alert.
NOTICE_KEY = ("notice_no", "sttnm")
ALERT_KEY = (*NOTICE_KEY, "ancdt")
# Columns that identify one archive output.
OUTPUT_KEY = ("issue_day", "issuer_file")


def deduplicate_issues(
    notices: DataFrame, order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Keep the first record by ``order`` for each notice and issue time."""
    return first_per_key(notices, ALERT_KEY, order)


def get_first_seen_notices(notices: DataFrame) -> DataFrame:
    """Return the first record of each notice across all offices and polls."""
    return first_per_key(notices, NOTICE_KEY, RECORD_ORDER)


def archive_rows(notices: DataFrame, *kept: str) -> DataFrame:
    """Return first-seen notices that have an issue time and issuer, adding the output key columns."""
    valid_notices = get_first_seen_notices(notices).dropna(subset=["ancdt", "ancnm"])
    return valid_notices.select(
        *kept,
        *FLOOD_NOTICE_FIELDS,
        substring("ancdt", 1, 8).alias("issue_day"),
        translate("ancnm", " /", "__").alias("issuer_file"),
    )


def build_flood_alerts(
    notices: DataFrame, order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Render one alert per notice and non-null issue time, using the first record by ``order``."""
    return deduplicate_issues(notices.dropna(subset=["ancdt"]), order).select(
        *ALERT_KEY,
        "response_id",
        col("run_at").alias("sent_at"),
        render_template(FLOOD_ALERT).alias("message"),
    )


def build_poll_report(
    polls: DataFrame, notices: DataFrame, issues: DataFrame
) -> DataFrame:
    """Count the notices, alerts, archived rows and archive outputs of each poll.

    ``issues`` is the output of ``deduplicate_issues`` across all polls.
    """
    output_count = count_distinct(*OUTPUT_KEY)
    count_dfs = [
        notices.groupBy("response_id").agg(count("*").alias("notice_count")),
        issues.groupBy("response_id").agg(count("ancdt").alias("alert_count")),
        archive_rows(issues, "response_id")
        .groupBy("response_id")
        .agg(count("*").alias("archived_count"), output_count.alias("output_count")),
    ]
    report = polls.select("response_id", "office_id", "run_at")
    for count_df in count_dfs:
        report = report.join(count_df, "response_id", "left")
    return report.fillna(0)


def verify_notices(
    notices: DataFrame, readings: DataFrame, gauges: DataFrame
) -> DataFrame:
    """Check each dated notice against its river gauge's water level on the issue date.

    ``finding`` is 'confirmed' if the level reaches any of the gauge's thresholds and 'unconfirmed'
    otherwise. Missing data is reported as 'unknown_gauge', 'no_threshold' or 'no_reading'.
    """
    level = col("water_level")
    threshold = col("lowest_threshold")
    issued_notices = deduplicate_issues(notices.dropna(subset=["ancdt"])).select(
        *ALERT_KEY,
        "kind",
        to_double(col("sttcurhgt")).alias("reported_level"),
        to_long(col("sttnm")).alias("obs_id"),
        to_time(col("ancdt")).cast("date").alias("obs_date"),
    )
    gauge_thresholds = gauges.select(
        "obs_id",
        lit(True).alias("registered"),
        least(*THRESHOLD_COLUMNS).alias("lowest_threshold"),
    )
    finding = (
        when(isnull("registered"), "unknown_gauge")
        .when(threshold.isNull(), "no_threshold")
        .when(level.isNull(), "no_reading")
        .when(level >= threshold, "confirmed")
        .otherwise("unconfirmed")
    )
    return (
        issued_notices.join(gauge_thresholds, "obs_id", "left")
        .join(force_sort_merge_join(readings), list(READING_KEY), "left")
        .select(
            *ALERT_KEY,
            "kind",
            "reported_level",
            level,
            threshold,
            finding.alias("finding"),
        )
    )
