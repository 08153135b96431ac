"""Test approximations against exact results and evaluate models on held-out data."""

import math
import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from hazardlake import examples, jobs, sql_definitions
from hazardlake.jobs.gauges.rivers import CLEANED_SUMMARY
from hazardlake.models import climate_groups
from tests.support import (
    assert_same_rows,
    at,
    day,
    json_body,
    rows,
    run_sql,
    read_sample_rows,
    values,
)


@pytest.fixture
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


def select(sample_dir: str, statement: str, **sources: str) -> list[tuple]:
    subqueries = {
        name: f"({sql_definitions.load(source)})" for name, source in sources.items()
    }
    return run_sql(sample_dir, statement.format(**subqueries))[1]


def rmse(pairs) -> float:
    return math.sqrt(np.mean([(float(a) - float(b)) ** 2 for a, b in pairs]))


def test_level_percentile_rank_error_is_within_half_percent(spark, sample_dir):
    exact = select(
        sample_dir,
        """SELECT rel_river, month(obs_date), list(level_ratio ORDER BY level_ratio)
        FROM {detail} WHERE level_ratio IS NOT NULL GROUP BY ALL""",
        detail="water_level_detail",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows(jobs.approx_level_percentiles(spark, sample_dir))
    }
    assert len(actual) == len(exact)
    for basin, month, ratios in exact:
        count, *estimates = actual[basin, month]
        assert count == len(ratios)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                ratios[min_rank - 1] - 1e-12 <= estimate <= ratios[max_rank - 1] + 1e-12
            )


def test_approx_region_counts_are_within_five_percent(lake):
    july = ({"reg_id": str(n), "tm_ef": at("2024-07-01")} for n in range(40_000))
    august = (
        {"reg_id": str(n), "tm_ef": at("2024-08-01")}
        for n in [*range(20_000, 50_000)] * 2
    )
    empty_region = {"reg_id": "", "tm_ef": at("2023-01-01")}
    lake.add("warning_history", *july, *august, empty_region, {}, wrn_id="W")
    assert rows(lake.query(jobs.approx_warned_regions).drop("wrn_id")) == [
        ("2023", 1, 1),
        ("2023-01", 1, 1),
        ("2024", 100_000, pytest.approx(50_000, rel=0.05)),
        ("2024-07", 40_000, pytest.approx(40_000, rel=0.05)),
        ("2024-08", 60_000, pytest.approx(30_000, rel=0.05)),
        ("all", 100_001, pytest.approx(50_001, rel=0.05)),
    ]


def test_rating_curve_fit_recovers_parameters_and_requires_enough_varied_points(lake):
    lake.add(
        "gauges", *({"obs_id": n} for n in (1, 2, 3)), kind="level", danger_level=4.0
    )
    levels = {
        1: [1 + n / 10 for n in range(30)],
        2: [1 + n / 10 for n in range(29)],
        3: [2.0] * 30,
    }
    for obs_id, series in levels.items():
        points = (
            {
                "obs_date": day("2024-01-01") + timedelta(n),
                "water_level": x,
                "flow": 3 * x**1.5,
            }
            for n, x in enumerate([*series, 0.0])
        )
        lake.add("gauge_readings", *points, obs_id=obs_id, data_key=at("2024-08-01"))
    assert_same_rows(rows(lake.query(jobs.rating_curve_fit)), [(1, 30, 3.0, 1.5, 24.0)])


def test_per_station_bias_correction_outperforms_global_correction(spark, sample_dir):
    corrected_df = examples.forecast_bias_correction(spark, sample_dir)
    pairs = select(
        sample_dir,
        "SELECT stn_id, tm_fc, valid_day, forecast_max, observed_max, error FROM {pairs}",
        pairs="forecast_pairs",
    )
    held_out = [pair for pair in pairs if pair[2] >= day("2024-08-08")]
    assert_same_rows(
        rows(corrected_df.drop("corrected_max")), [pair[:5] for pair in held_out]
    )
    mean_error = np.mean([pair[5] for pair in pairs if pair[2] < day("2024-08-08")])
    baseline_rmse = rmse((pair[5], mean_error) for pair in held_out)
    assert rmse(rows(corrected_df, "corrected_max", "observed_max")) < baseline_rmse


def test_bias_correction_is_noop_without_training_data(spark, sample_dir):
    corrected_df = jobs.forecast_bias_correction(
        spark, sample_dir, first_day=day("2000-01-01")
    )
    assert rmse(rows(corrected_df, "corrected_max", "forecast_max")) == 0


def test_level_model_outperforms_persistence_baseline(spark, sample_dir):
    predictions_df = examples.next_day_level_model(spark, sample_dir)
    expected = select(
        sample_dir,
        """SELECT obs_id, a.obs_date, b.water_level, a.water_level
        FROM {current} a JOIN {current} b USING (obs_id) JOIN gauges USING (obs_id)
        WHERE kind = 'level' AND b.obs_date = a.obs_date - 1 AND a.obs_date >= '2024-01-01'
            AND a.water_level + b.water_level IS NOT NULL""",
        current="current_readings",
    )
    assert_same_rows(rows(predictions_df.drop("predicted_level")), expected)
    persistence_rmse = rmse(row[2:] for row in expected)
    assert (
        rmse(rows(predictions_df, "predicted_level", "water_level"))
        < 0.8 * persistence_rmse
    )


def test_level_model_does_not_leak_same_day_or_future_data(lake, samples):
    for table in ("gauges", "gauge_readings"):
        lake.add(table, *read_sample_rows(samples / "sf0.001", table))
    cutoff = day("2024-03-01")

    def collect_predictions() -> list[tuple]:
        predictions_df = lake.query(examples.next_day_level_model).filter(
            f"obs_date <= '{cutoff}'"
        )
        return rows(predictions_df, "obs_id", "obs_date", "predicted_level")

    expected = collect_predictions()
    updates = [
        r
        for r in read_sample_rows(samples / "sf0.001", "gauge_readings")
        if r["obs_date"] >= cutoff
    ]
    for reading in updates:
        reading["data_key"] += timedelta(days=999)
        for column in ("rainfall", "water_level"):
            reading[column] = None if reading[column] is None else reading[column] + 50
    lake.add("gauge_readings", *updates)
    assert_same_rows(collect_predictions(), expected)


def test_fault_detection_flags_injected_spikes_but_not_real_floods(lake, samples):
    readings = read_sample_rows(samples / "sf0.01", "gauge_readings")
    gauges = read_sample_rows(samples / "sf0.01", "gauges")
    lake.add("gauges", *gauges)
    lake.add("gauge_readings", *readings)
    gauge_ids = {gauge["obs_id"] for gauge in gauges}
    valid_readings = (
        r for r in readings if r["water_level"] and r["obs_id"] in gauge_ids
    )
    readings_by_key = {(r["obs_id"], r["obs_date"]): r for r in valid_readings}
    rng = random.Random(1)
    spike_keys = set(rng.sample(sorted(readings_by_key), 200))
    # Synthetic sensor faults: single-day spikes of two to six metres.
    spikes = (
        {
            **readings_by_key[key],
            "water_level": readings_by_key[key]["water_level"] + rng.uniform(2, 6),
            "data_key": at("2025-01-01"),
        }
        for key in sorted(spike_keys)
    )
    lake.add("gauge_readings", *spikes)

    classified = rows(
        lake.query(jobs.gauge_fault_detection), "obs_id", "obs_date", "verdict"
    )
    fault_keys = {row[:2] for row in classified if row[2] == "fault"}
    flood_keys = {row[:2] for row in classified if row[2] == "flood"}
    assert len(fault_keys & spike_keys) >= 0.9 * len(spike_keys)
    assert len(fault_keys - spike_keys) <= 0.02 * len(flood_keys - spike_keys)


def test_fault_detection_flags_spike_after_gap_but_not_flood_peak(lake):
    # Synthetic levels: a sensor spike after a null reading, a flood, and a jump on the last day.
    baseline = [1.0] * 15
    levels = [*baseline, None, 6.0, *baseline, 3.5, 4.2, 3.4, 2.5, 1.6, *baseline, 7.0]
    lake.add(
        "gauges", {"obs_id": 1, "kind": "level", "attn_level": 4.0, "danger_level": 5.0}
    )
    start = day("2024-01-01")
    readings = (
        {"obs_date": start + timedelta(n), "water_level": x}
        for n, x in enumerate(levels)
    )
    lake.add("gauge_readings", *readings, obs_id=1, data_key=at("2024-08-01"))
    classified_df = lake.query(jobs.gauge_fault_detection)
    assert rows(classified_df, "water_level", "verdict", "false_danger") == [
        (4.2, "flood", False),
        (6.0, "fault", True),
        (7.0, "suspect", False),
    ]


def test_flood_requires_corroboration_and_summary_excludes_faults(lake):
    # Synthetic levels. Gauge 3 has rain just across a tile boundary; gauges 4 and 5 rise together
    # on opposite sides of another boundary.
    baseline = [1.0] * 15
    jump = [*baseline, 8.0, 8.0, *baseline]
    series = dict.fromkeys((1, 3, 4, 5), jump) | {
        2: [9.0, *baseline],
        6: [*baseline, 8.0, 8.0],
    }
    latitudes = {1: 10.2, 2: 15.2, 3: 20.49, 4: 25.49, 5: 25.51, 6: 30.2}
    gauges = (
        {"obs_id": n, "lat": lat, "rel_river": str(n)} for n, lat in latitudes.items()
    )
    lake.add(
        "gauges", *gauges, kind="level", lon=127.2, attn_level=4.0, danger_level=5.0
    )
    lake.add("gauges", {"obs_id": 9, "kind": "rain", "lat": 20.51, "lon": 127.2})
    start = day("2024-01-01")
    loaded_at = at("2024-08-01")
    for obs_id, levels in series.items():
        readings = (
            {"obs_date": start + timedelta(n), "water_level": x}
            for n, x in enumerate(levels)
        )
        lake.add("gauge_readings", *readings, obs_id=obs_id, data_key=loaded_at)
    heavy_rain = {"obs_id": 9, "obs_date": day("2024-01-15"), "rainfall": 150.0}
    lake.add("gauge_readings", heavy_rain, data_key=loaded_at)

    assert rows(
        lake.run(jobs.gauge_fault_detection), "obs_id", "verdict", "false_danger"
    ) == [
        *[(1, "fault", True)] * 2,
        (2, "fault", True),
        *((n, "flood", False) for n in (3, 3, 4, 4, 5, 5)),
        *[(6, "suspect", False)] * 2,
    ]
    counts_df = (
        lake.warehouse.read(CLEANED_SUMMARY).groupBy("rel_river").sum("danger_count")
    )
    assert rows(counts_df) == [(basin, 2) for basin in "3456"]


def test_each_station_is_assigned_to_nearest_centroid(spark, samples):
    sample_dir = str(samples / "sf0.1")
    clustered = rows(jobs.station_climate_groups(spark, sample_dir))
    expected_features = select(
        sample_dir,
        """SELECT stn_id, avg(ta_avg - day_mean), avg(ta_max - ta_min)
        FROM (
            SELECT *, avg(ta_avg) OVER (PARTITION BY tm_id) AS day_mean
            FROM {current} WHERE -99 NOT IN (ta_avg, ta_min, ta_max)
        )
        GROUP BY stn_id HAVING count(*) >= 15""",
        current="current_observations",
    )
    assert_same_rows([row[:3] for row in clustered], expected_features)
    points = np.array([row[1:3] for row in clustered])
    labels = np.array([row[3] for row in clustered])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_matches_distinct_climates_up_to_k_despite_duplicates(
    lake, distinct
):
    temperatures = [*range(distinct), *[0] * 200]
    observations = (
        {"stn_id": str(n), "tm_id": str(date), "ta_avg": Decimal(temperature)}
        for n, temperature in enumerate(temperatures)
        for date in range(20240101, 20240101 + climate_groups.MIN_DAYS)
    )
    common_fields = {
        "ta_min": Decimal(0),
        "ta_max": Decimal(9),
        "data_key": at("2024-08-01"),
    }
    lake.add("daily_observations", *observations, **common_fields)
    points = set(rows(lake.query(jobs.station_climate_groups), "warmth", "group_no"))
    assert len(points) == distinct
    assert {label for _, label in points} == set(range(min(distinct, 5)))


def test_classifier_meets_accuracy_threshold_on_held_out_messages(spark, samples):
    sample_dir = str(samples / "sf0.1")
    predictions = rows(jobs.emergency_type_classifier(spark, sample_dir))
    labelled = [row for row in predictions if row[2] not in (None, "기타")]
    assert np.mean([label == predicted for _, _, label, predicted in labelled]) >= 0.85


def test_classifier_predicts_only_training_labels(lake):
    def add_messages(run_at: str, first_serial: int, *messages: tuple) -> None:
        numbered = enumerate(messages, first_serial)
        records = [
            {"SN": n, "DST_SE_NM": label, "MSG_CN": text}
            for n, (label, text) in numbered
        ]
        lake.respond("emergency_messages", json_body(body=records), run_at)

    # These messages are synthetic.
    add_messages(
        "2024-08-14", 10, ("new", "[heat] river"), (None, "???"), ("rain", None)
    )
    assert values(lake.query(jobs.emergency_type_classifier), "predicted_type") == [
        None,
        None,
    ]
    add_messages(
        "2024-08-13",
        1,
        ("sun", "heat"),
        ("sun", "shade"),
        ("rain", "river"),
        ("기타", "River!"),
    )
    predictions = rows(
        lake.query(jobs.emergency_type_classifier), "sn", "predicted_type"
    )
    assert predictions == [(4, "rain"), (10, "rain"), (11, "sun")]
