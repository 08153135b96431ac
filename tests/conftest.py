"""Fixtures for the local Spark session, shared sample tables and per-test input directories."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from hazardlake.session import build_session, get_checkpoint_dir
from tests.support import LakeFixture

_OUTCOME_KEY = pytest.StashKey[Future]()
_READ_ONLY_FIXTURES = ("samples", "sample_dir", "rough_dir", "frame", "landed")
# The optimising JIT compiler costs more than it saves on thousands of tiny queries. Without its
# native library, Hadoop spawns a process for every file it writes, so process launch must be fast.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "-Xms2g -XX:+UseParallelGC -XX:ParallelGCThreads=3 -XX:+UseTransparentHugePages",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    get_checkpoint_dir(session)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> LakeFixture:
    """Provide empty input tables and an empty warehouse in an isolated Spark session."""
    return LakeFixture(spark.newSession(), tmp_path)


@pytest.fixture(autouse=True)
def side_by_side(request) -> None:
    """Run a module's self-contained tests concurrently when pytest reaches the first one.

    Jobs on small inputs leave most cores idle. Each test gets its own session and directories,
    and its result is reported individually in the normal test order.
    """
    if _OUTCOME_KEY in request.node.stash or not _is_self_contained(request.node):
        return
    session, path_factory = map(request.getfixturevalue, ("spark", "tmp_path_factory"))
    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(max_workers=6) as pool:
        for test in filter(_is_self_contained, tests):
            isolated_lake = LakeFixture(
                session.newSession(), path_factory.mktemp("lake")
            )
            overrides = {
                "spark": isolated_lake.spark,
                "lake": isolated_lake,
                **_get_test_params(test),
            }
            args = [
                overrides[name] if name in overrides else request.getfixturevalue(name)
                for name in signature(test.function).parameters
            ]
            test.stash[_OUTCOME_KEY] = pool.submit(test.function, *args)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stored result of a test that already ran; defer to pytest for all others."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _get_test_params(test: pytest.Function) -> dict[str, object]:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _is_self_contained(test: pytest.Function) -> bool:
    fixtures = (
        signature(test.function).parameters.keys() - _get_test_params(test).keys()
    )
    return bool(fixtures) and fixtures <= {"spark", "lake", *_READ_ONLY_FIXTURES}
