"""Daily dashboard of all hazards by province."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazardlake.jobs.gauges.readings import freshest_readings
from hazardlake.jobs.raw_layer import RAINFALL, RawLayer
from hazardlake.operators.keyed import null_safe_anti_join, null_safe_semi_join
from hazardlake.plans import (
    current_warnings,
    emergencies,
    hazards,
    provinces,
    rainfall,
    registers,
)
from hazardlake.plans.current_warnings import OFFICE_KEY
from hazardlake.runs import RunRange
from hazardlake.session import checkpoint, run_in_parallel
from hazardlake.sources import xml_feeds
from hazardlake.sources.responses import Responses
from hazardlake.sources.tables import Source


def _read_active_warnings(source: Source, recent_runs: RunRange) -> DataFrame:
    """Read each office's latest snapshot, scanning older polls only if it has no recent one."""
    feed = "current_warnings"
    latest_polls = checkpoint(
        current_warnings.get_latest_polls(source.responses(recent_runs).accepted(feed))
    )
    polls = source.responses().rows.filter(col("feed") == feed)
    missing_offices = checkpoint(
        null_safe_anti_join(
            polls.select(*OFFICE_KEY).distinct(), latest_polls, OFFICE_KEY
        )
    )
    if not missing_offices.isEmpty():
        older_polls = Responses(
            null_safe_semi_join(polls, missing_offices, OFFICE_KEY)
        ).accepted(feed)
        latest_polls = latest_polls.unionByName(
            current_warnings.get_latest_polls(older_polls)
        )
    return current_warnings.build_snapshot_rows(latest_polls)


def _read_fire_indices(source: Source, day: date) -> DataFrame:
    """Read fire risk indices, parsing only the responses that may contain data for ``day``."""
    may_contain_day = xml_feeds.may_contain_text(day.isoformat())
    responses = source.responses().rows.filter(col("feed") == "fire_index")
    min_run_at = responses.filter(may_contain_day).select(F.min("run_at")).first()[0]
    candidate_responses = source.responses(
        RunRange(min_run_at) if min_run_at else RunRange.from_day(day)
    )
    return xml_feeds.parse_fire_indices(
        candidate_responses.accepted("fire_index").filter(may_contain_day)
    )


def province_hazard_board(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_day: date | None = None,
) -> DataFrame:
    """Return active warnings and the day's fire risk, rainfall and emergency messages by province.

    ``run_day`` defaults to the date of the latest response. The job reads landed responses
    directly, parses only the relevant ones, and reads only that day's stored readings.
    """
    raw = RawLayer.open(spark, source_dir, warehouse_dir)
    source, mappings, run_day = (
        raw.source,
        raw.mappings(),
        run_day or raw.source.run_day(),
    )
    map_codes = provinces.build_map_code_lookup(mappings)
    recent_runs = RunRange.from_day(run_day)
    messages = source.responses(recent_runs).accepted("emergency_messages")
    # Some of these inputs are read more than once, so precompute them in parallel.
    rain_readings, gauges, polls, warnings, fire_indices = run_in_parallel(
        spark,
        lambda: checkpoint(freshest_readings(raw, RAINFALL, run_day)),
        lambda: checkpoint(registers.rain_register(source.responses())),
        lambda: checkpoint(emergencies.get_non_empty_polls(messages)),
        lambda: _read_active_warnings(source, recent_runs),
        lambda: _read_fire_indices(source, run_day),
    )
    reporting_gauges = rainfall.select_reporting_gauges(
        gauges, provinces.build_alias_lookup(mappings), map_codes
    )
    return hazards.build_province_dashboard(
        map_codes,
        warnings,
        fire_indices,
        rainfall.compare_day_over_day(
            rainfall.summarize_by_area(rain_readings, reporting_gauges)
        ),
        emergencies.get_daily_message_snapshots(polls),
        run_day,
    )
