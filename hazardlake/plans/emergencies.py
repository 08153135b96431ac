"""Emergency text messages. Each poll of an office returns the day's cumulative message list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, greatest, lit, posexplode

from hazardlake.functions.messages import EMERGENCY_ALERT, render_template
from hazardlake.functions.periods import day_of
from hazardlake.operators.keyed import first_per_key
from hazardlake.operators.ordered import with_previous
from hazardlake.sources import json_feeds
from hazardlake.sources.responses import (
    ARRIVAL_ORDER,
    RESPONSE_ORDER,
    get_latest_responses,
)

# Korean for "earthquake".
EARTHQUAKE_KEYWORD = "지진"

OFFICE_DAY_KEY = ("office_id", "day")
MESSAGE_COLUMNS = tuple(json_feeds.EMERGENCY_MESSAGE_FIELDS)
MESSAGE_KEY = ("office_id", "sn")


def _is_quake() -> Column:
    keyword_matches = (
        col(name).contains(EARTHQUAKE_KEYWORD) for name in ("disaster_type", "content")
    )
    return greatest(*keyword_matches, lit(False)).alias("is_quake")


def parse_message_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, adding sorted ``messages``, ``message_count`` (may be 0) and ``day``."""
    message_count = coalesce(array_size("messages"), lit(0))
    derived_cols = {"day": day_of("run_at"), "message_count": message_count}
    return json_feeds.parse_emergency_polls(responses).withColumns(derived_cols)


def get_non_empty_polls(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that contain at least one message."""
    return parse_message_responses(responses).filter("message_count > 0")


def _with_previous_count(polls: DataFrame) -> DataFrame:
    return with_previous(
        polls, OFFICE_DAY_KEY, RESPONSE_ORDER, "message_count", "previous_count"
    ).fillna({"previous_count": 0})


def _numbered(polls: DataFrame, *extra_cols: str) -> DataFrame:
    poll_cols = [*OFFICE_DAY_KEY, *RESPONSE_ORDER, *extra_cols]
    exploded = polls.select(
        *poll_cols, posexplode("messages").alias("index", "message")
    )
    return exploded.select(*poll_cols, (col("index") + 1).alias("seq"), "message.*")


def get_daily_message_snapshots(polls: DataFrame) -> DataFrame:
    """Return the messages of the latest poll whose message count changed, per office and day."""
    changed_polls = _with_previous_count(polls).filter(
        "message_count != previous_count"
    )
    return _numbered(get_latest_responses(changed_polls, OFFICE_DAY_KEY))


def get_latest_messages(polls: DataFrame) -> DataFrame:
    """Return the messages from each office's latest poll."""
    return _numbered(get_latest_responses(polls, ["office_id"]))


def get_previous_counts(message_counts: DataFrame) -> DataFrame:
    """For each non-empty response, return the message count of the previous one that day, or 0."""
    lagged_counts = _with_previous_count(message_counts.filter("message_count > 0"))
    return lagged_counts.select(*RESPONSE_ORDER, "previous_count")


def build_alerts_by_position(polls: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Build an alert for each message whose position exceeds the poll's ``previous_count``.

    ``previous_counts`` is the output of ``get_previous_counts``.
    """
    return (
        _numbered(polls.join(previous_counts, list(RESPONSE_ORDER)), "previous_count")
        .filter(col("seq") > col("previous_count"))
        .select(
            "response_id",
            "seq",
            "office_id",
            "run_at",
            "sn",
            _is_quake(),
            render_template(EMERGENCY_ALERT).alias("message"),
        )
    )


def get_first_seen_messages(responses: DataFrame) -> DataFrame:
    """Deduplicate messages by office and serial number, keeping the first version received."""
    messages = json_feeds.emergency_messages(responses).dropna(subset=["sn"])
    return first_per_key(messages, MESSAGE_KEY, ARRIVAL_ORDER).select(
        *MESSAGE_KEY,
        col("run_at").alias("first_seen_at"),
        *(name for name in MESSAGE_COLUMNS if name not in MESSAGE_KEY),
        _is_quake(),
    )
