"""Tests for the command-line interface."""

import pytest

from hazardlake import cli
from hazardlake.jobs.gauges.rainfall import LOCAL_SUMMARY
from tests.support import json_body, text_body, values


def folders(lake) -> list[str]:
    return ["--source-dir", lake.source_dir, "--warehouse-dir", lake.warehouse_dir]


def test_passes_options_to_job_and_writes_result(lake, tmp_path):
    lake.respond("typhoons", text_body("2024,1,2,1"), "2024-08-13", "2024")
    lake.respond("typhoons", text_body(), "2024-08-14", "2024")
    output_dir = str(tmp_path / "result")
    options = ["--until", "2024-08-13T12:00", "--output-dir", output_dir]
    assert cli.main(["typhoon_count", *folders(lake), *options]) == 0
    assert values(lake.spark.read.parquet(output_dir), "typhoon") == [1]


def test_collection_run_filters_readings_by_time_range(lake):
    for day in (12, 13, 14):
        reading = {"rfobscd": "1", "ymdhm": f"202408{day}", "rf": day}
        lake.respond("rain_readings", json_body(content=[reading]), f"2024-08-{day}")
    gauge_detail = {"obscd": "1", "bbsnnm": "basin", "hrdtstart": "20200101"}
    lake.respond(
        "rain_gauges", json_body(content=[{"rfobscd": "1", "addr": "A"}]), "2024-08-01"
    )
    lake.respond("rain_gauge_detail", json_body(list=[gauge_detail]), "2024-08-01")
    options = ["--since", "2024-08-13", "--run-at", "2024-08-13T12:00"]
    assert cli.main(["rainfall_collection_run", *folders(lake), *options]) == 0
    assert values(lake.warehouse.read(LOCAL_SUMMARY), "avg_rainfall") == [13]


def test_rejects_options_not_supported_by_job(lake):
    with pytest.raises(SystemExit):
        cli.main(["typhoon_count", *folders(lake), "--cells", "2", "13"])
