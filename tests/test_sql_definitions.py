"""Compare each job's output with its reference SQL definition, where one exists."""

import pytest

from hazardlake import sql_definitions
from hazardlake.cli import JOBS
from tests.roughen import load_dirty_data
from tests.support import LakeFixture, assert_same_rows

EXACT_JOBS = [name for name in JOBS if sql_definitions.exists(name)]


@pytest.fixture(scope="module")
def rough_dir(spark, samples, tmp_path_factory) -> str:
    lake = LakeFixture(spark, tmp_path_factory.mktemp("rough"))
    return load_dirty_data(lake, samples / "sf0.01").source_dir


@pytest.mark.parametrize(
    "other", [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (1, None)]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
