"""Generate synthetically corrupted copies of the sample tables for edge-case tests.

Only the input tables' constraints are preserved: required columns and unique keys.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

from hazardlake.sources.responses import TEXT_FEEDS
from hazardlake.sources.tables import SCHEMAS
from tests.support import LakeFixture, read_sample_rows

REQUIRED_COLUMNS = {
    "feed_responses": {"response_id", "feed", "office_id", "run_at"},
    "gauges": {"obs_id", "kind", "first_at", "data_key"},
    "gauge_readings": {"obs_id", "obs_date", "data_key"},
    "forecast_regions": {"reg_id", "horizon", "tm_st", "tm_ed", "data_key"},
    "short_forecasts": {"reg_id", "tm_fc", "tm_ef", "data_key"},
    "medium_temps": {"reg_id", "tm_fc", "data_key"},
    "medium_weather": {"reg_id", "tm_st", "tm_ed", "data_key"},
    "weather_stations": {"stn_id", "data_key", "created_at", "updated_at"},
    "daily_observations": {"stn_id", "tm_id", "data_key"},
    "warning_history": {"stn_id", "data_key"},
    "region_mappings": {"entry_no", "sheet"},
    "task_logs": {
        "log_id",
        "dag_id",
        "run_id",
        "task_id",
        "attempt",
        "outcome",
        "ended_at",
    },
}
UNIQUE_KEY_TABLES = {"gauges", "weather_stations", "region_mappings", "task_logs"}
# In these tables, rows that match on all required columns are exact duplicates.
VERSIONED_TABLES = {"gauge_readings", "daily_observations"}

EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 95.0]
EDGE_CASE_FIELDS = [
    "",
    " ",
    "\t7 ",
    "2.0",
    "1e3",
    "many",
    "99999999999",
    "202402300000",
    "202408132400",
]


def _corrupt_row(
    row: dict, table: str, sample_rows: list[dict], rng: random.Random
) -> dict:
    row = dict(row)
    for name, value in row.items():
        if name in REQUIRED_COLUMNS[table] or rng.random() > 0.04:
            continue
        if isinstance(value, float):
            row[name] = rng.choice(EDGE_CASE_DOUBLES)
        elif isinstance(value, str):
            row[name] = rng.choice(
                [None, "", f"{value} ", rng.choice(sample_rows)[name]]
            )
        else:
            row[name] = rng.choice([None, rng.choice(sample_rows)[name]])
    return row


def _corrupt_lines(body: str, rng: random.Random) -> str:
    lines = body.split("\n")
    for index, line in enumerate(lines):
        if line.strip() and not line.startswith("#") and rng.random() < 0.2:
            separator = "," if "," in line else None
            fields = line.split(separator)
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            lines[index] = (separator or " ").join(fields)
    return "\n".join(lines)


def _make_dirty_responses(responses: list[dict], rng: random.Random) -> list[dict]:
    """Add retries with different bodies, shuffle the arrival order and corrupt text feed lines."""
    retries = []
    for response in rng.sample(responses, len(responses) // 8):
        feed_responses = [
            other for other in responses if other["feed"] == response["feed"]
        ]
        retries.append({**response, "body": rng.choice(feed_responses)["body"]})
    responses = responses + retries
    rng.shuffle(responses)
    for response_id, response in enumerate(responses):
        response["response_id"] = response_id
        if response["feed"] in TEXT_FEEDS and response["body"]:
            response["body"] = _corrupt_lines(response["body"], rng)
    return responses


def make_dirty_rows(sample_dir: Path, table: str, seed: int = 7) -> list[dict]:
    """Return a sample table's rows with nulls, edge-case values and duplicate rows and keys."""
    rng = random.Random(seed)
    clean_rows = read_sample_rows(sample_dir, table)
    dirty_rows = [_corrupt_row(row, table, clean_rows, rng) for row in clean_rows]
    if table == "feed_responses":
        return _make_dirty_responses(dirty_rows, rng)
    if table in UNIQUE_KEY_TABLES:
        return dirty_rows
    duplicate_rows = rng.sample(clean_rows, len(clean_rows) // 8)
    dirty_rows += [_corrupt_row(row, table, clean_rows, rng) for row in duplicate_rows]
    if table in VERSIONED_TABLES:
        first_row_by_key: dict[tuple, dict] = {}
        key_columns = sorted(REQUIRED_COLUMNS[table])
        dirty_rows = [
            first_row_by_key.setdefault(tuple(row[name] for name in key_columns), row)
            for row in dirty_rows
        ]
    rng.shuffle(dirty_rows)
    return dirty_rows


def load_dirty_data(lake: LakeFixture, sample_dir: Path, seed: int = 7) -> LakeFixture:
    for table in SCHEMAS:
        lake.add(table, *make_dirty_rows(sample_dir, table, seed))
    return lake
