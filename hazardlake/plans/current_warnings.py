"""Active warnings. Each poll of an office is a full snapshot of its warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    sort_array,
    when,
)

from hazardlake.functions import messages
from hazardlake.functions.codes import lookup_label
from hazardlake.functions.periods import format_timestamp
from hazardlake.operators.snapshots import get_latest_snapshots, diff_snapshots
from hazardlake.plans import provinces
from hazardlake.sources import text_feeds

OFFICE_KEY = ("office_id",)
POLL_KEY = ("office_id", "run_at")
# Natural key of a warning. Excludes ed_tm, a free-text end time whose wording varies between polls.
WARNING_COLUMNS = (
    "reg_up",
    "reg_up_ko",
    "reg_id",
    "reg_ko",
    "tm_fc",
    "tm_ef",
    "wrn_id",
    "wrn_lvl",
    "wrn_cmd",
)


def build_snapshot_rows(polls: DataFrame) -> DataFrame:
    """Parse polls into one row per poll and warning. Empty polls do not produce a snapshot."""
    return text_feeds.valid_lines(text_feeds.current_warnings(polls))


def summarize_polls(responses: DataFrame) -> DataFrame:
    """Return each poll's latest response ID and whether it contains any warnings (``lists``)."""
    return responses.groupBy(*POLL_KEY).agg(
        F.max("response_id").alias("response_id"),
        bool_or(text_feeds.has_warnings()).alias("lists"),
    )


def get_latest_polls(responses: DataFrame) -> DataFrame:
    """Return the responses of each office's latest non-empty poll, without parsing them."""
    return get_latest_snapshots(
        responses.filter(text_feeds.has_warnings()), OFFICE_KEY, ["run_at"]
    )


def in_force(snapshots: DataFrame) -> DataFrame:
    """Return the active warnings from each office's latest snapshot."""
    return get_latest_snapshots(
        snapshots.select(*POLL_KEY, *WARNING_COLUMNS, "ed_tm"), OFFICE_KEY, ["run_at"]
    )


def with_province_code(
    warnings: DataFrame, mappings: DataFrame, sheet: str
) -> DataFrame:
    """Add each warning's province ``code`` from the given mapping sheet."""
    code_lookup = provinces.build_map_code_lookup(mappings, sheet)
    return provinces.with_map_code(warnings, "reg_up_ko", code_lookup, "code")


def detect_warning_changes(snapshots: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the warnings issued or lifted in each snapshot. A level change emits one of each."""
    change_type = when(col("appeared"), "issued").otherwise("lifted")
    differences = diff_snapshots(
        snapshots, baseline, OFFICE_KEY, "run_at", WARNING_COLUMNS
    )
    return differences.select(*POLL_KEY, change_type.alias("change"), *WARNING_COLUMNS)


def get_last_changed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each office's latest snapshot in which a warning was issued or lifted.

    ``compared_with`` is the timestamp of the previous snapshot, or null if there is none.
    """
    run_at = col("run_at")
    changed_at = col("changed_at")
    last_changes = (
        detect_warning_changes(snapshots, snapshots.limit(0))
        .groupBy(*OFFICE_KEY)
        .agg(F.max(run_at))
    )
    polls = (
        snapshots.select(*POLL_KEY)
        .distinct()
        .join(last_changes.toDF(*OFFICE_KEY, "changed_at"), list(OFFICE_KEY))
        .groupBy(*OFFICE_KEY, changed_at)
        .agg(F.max(when(run_at < changed_at, run_at)))
    )
    return snapshots.join(polls.toDF(*POLL_KEY, "compared_with"), list(POLL_KEY))


def build_digests(warning_changes: DataFrame) -> DataFrame:
    """Render one digest per poll and change type. Its size is bounded by a single response."""
    block = messages.render_template(
        messages.WARNING_BLOCK, tm_ef=format_timestamp("tm_ef")
    )
    message = messages.render_template(
        messages.WARNING_DIGEST,
        heading=lookup_label(col("change"), messages.WARNING_HEADINGS),
        run_at=format_timestamp("run_at"),
    )
    return (
        warning_changes.groupBy(*POLL_KEY, "change")
        .agg(
            count("*").alias("warning_count"),
            array_join(sort_array(collect_list(block)), "\n").alias("blocks"),
        )
        .select(*POLL_KEY, "change", "warning_count", message.alias("message"))
    )
