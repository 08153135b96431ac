"""Test the physical plan properties needed to handle large and skewed inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import spark_partition_id

from hazardlake import jobs
from hazardlake.jobs.raw_layer import WATER_LEVEL, RawLayer
from hazardlake.operators import skew
from hazardlake.plans import hazards, observations, readings, rivers, short_range
from hazardlake.runs import RunRange
from tests.support import at, day, rows


@pytest.fixture
def raw(spark, samples) -> RawLayer:
    """Open the sample tables in an isolated session so tests can change its configuration."""
    return RawLayer.open(spark.newSession(), str(samples / "sf0.001"), None)


def level_summary(raw: RawLayer):
    return rivers.summarize_levels(raw.readings(WATER_LEVEL), raw.gauges(WATER_LEVEL))


def get_query_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def first_stage(plan: str, table: str) -> str:
    """Return the plan operators from the table's scan up to its first shuffle."""
    plan_prefix = plan[: plan.index("\n", plan.index(f"/{table}.parquet"))]
    return plan_prefix.rpartition("Exchange hashpartitioning")[2]


def test_filters_are_pushed_down_and_retries_are_deduplicated_before_shuffle(raw):
    accepted_df = raw.source.responses(RunRange(since=at("2024-08-14"))).accepted(
        "typhoons"
    )
    stage = first_stage(get_query_plan(accepted_df), "feed_responses")
    assert "EqualTo(feed,typhoons)" in stage
    assert "GreaterThanOrEqual(run_at,2024-08-14T00:00)" in stage
    assert re.search("WindowGroupLimit .* 1, Partial", stage)


def test_small_gauge_table_is_broadcast_to_filter_readings_before_aggregation(raw):
    stage = first_stage(get_query_plan(level_summary(raw)), "gauge_readings")
    assert stage.index("partial_max_by") < stage.index("BroadcastHashJoin")


def test_large_gauge_table_is_joined_after_hot_keys_are_aggregated(raw, monkeypatch):
    broadcast_rows = rows(level_summary(raw))
    monkeypatch.setattr(readings, "MAX_BROADCAST_IDS", 1)
    raw.source.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert rows(level_summary(raw)) == broadcast_rows
    plan = get_query_plan(level_summary(raw))
    stage = first_stage(plan, "gauge_readings")
    assert "partial_max_by" in stage
    assert not re.search("Join|flow|rainfall", stage)
    assert "Broadcast" not in plan


def test_skewed_forecasts_are_deduplicated_before_region_join(raw):
    mart_df = short_range.build_mart_rows(
        raw.short_forecasts(), raw.short_regions(), raw.mappings()
    )
    stage = first_stage(get_query_plan(mart_df), "short_forecasts")
    assert re.search("WindowGroupLimit .* 1, Partial", stage)
    assert "Join" not in stage


LOOKUP_JOINS = {
    "doname": lambda raw: hazards.extract_fire_risk(
        raw.source.responses().usable("fire_index"), raw.mappings()
    ),
    "reg_id": lambda raw: short_range.get_latest_town_forecasts(
        raw.short_forecasts(), raw.short_regions(), raw.mappings()
    ),
    "stn_id": lambda raw: observations.get_same_day_history(
        raw.observations(), raw.stations(), [day("2024-08-10")]
    ),
    "word": lambda raw: jobs.emergency_type_classifier(
        raw.source.spark, raw.source.folder
    ),
}


@pytest.mark.parametrize("key", LOOKUP_JOINS)
def test_lookup_join_is_broadcast_when_small_and_salted_when_large(
    raw, monkeypatch, key
):
    raw.source.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    broadcast_df = LOOKUP_JOINS[key](raw)
    assert re.search(rf"BroadcastHashJoin \[{key}#", get_query_plan(broadcast_df))
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    salted_df = LOOKUP_JOINS[key](raw)
    assert re.search(
        rf"hashpartitioning\({key}#\d+, {skew.SALT_COLUMN}#", get_query_plan(salted_df)
    )
    assert rows(salted_df) == rows(broadcast_df) != []


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(raw):
    spark = raw.source.spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(9_000).selectExpr("id", "if(id % 3 > 0, id, 0) AS key")
    lookup_df = spark.range(9_000).toDF("key")
    joined_df = skew.salted_join(facts_df, lookup_df, ["key"], ["id"], rows_per_part=50)
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 1_600
