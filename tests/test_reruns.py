"""Test daily incremental runs, reruns and interrupted runs of jobs that maintain tables."""

import inspect

import pytest

from hazardlake import examples
from hazardlake.storage import Warehouse
from tests.roughen import load_dirty_data
from tests.support import SAMPLE_RUNS, LakeFixture, at

SAMPLE_DAYS = {"same_day_history_mart": {"run_days": examples.STORED_WEEK}}


@pytest.fixture(scope="module")
def rough_dir(spark, samples, tmp_path_factory) -> str:
    lake = LakeFixture(spark, tmp_path_factory.mktemp("rough"))
    return load_dirty_data(lake, samples / "sf0.01", seed=11).source_dir


def get_table_row_counts(warehouse: Warehouse) -> dict[str, int]:
    return {
        view: warehouse.spark.table(view).count() for view in warehouse.create_views()
    }


def test_every_job_accepts_session_and_source_dir():
    for job in SAMPLE_RUNS.values():
        inspect.signature(job).bind("session", "folder")
