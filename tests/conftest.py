"""Shared Spark session and dataset fixtures.

Plans are checked against SQL and brute-force references on a small synthetic town dataset full of edge cases. To check
them on another dataset, pass ``--dataset sf0.01``, which is resolved relative to ``TEST_DATA_DIR``.
"""

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import town
from tests.support.storm import StormDataset
from tidemark.runtime import build_session
from tidemark.sources.store import Store, Table

SYNTHETIC_DATASET = "town"

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # With tiny tables, query planning and file creation dominate the runtime. These settings speed up both.
    "spark.driver.extraJavaOptions": (
        "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="a folder in TEST_DATA_DIR to compare the plans on",
    )


def pytest_generate_tests(metafunc):
    if "storm" in metafunc.fixturenames:
        metafunc.parametrize(
            "storm",
            metafunc.config.getoption("dataset", None) or [SYNTHETIC_DATASET],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidemark-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def storm(request, tmp_path_factory) -> StormDataset:
    if request.param == SYNTHETIC_DATASET:
        return StormDataset(
            town.write(tmp_path_factory.mktemp(SYNTHETIC_DATASET), **town.tables())
        )
    return StormDataset(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def large_storm(data_root) -> StormDataset:
    """Return a realistic dataset large enough to evaluate a model or a sketch."""
    return StormDataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def result_of(spark, storm) -> Callable[[Callable], DataFrame]:
    """Return a function that runs a plan on the dataset and memoizes the result across tests."""
    return cache(lambda plan: plan(spark, storm.folder))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def crash(monkeypatch):
    """Return a function that injects a failure just before the ``nth`` commit to the given table."""

    def inject_failure(table: str, nth: int = 1) -> None:
        original_commit, attempts = Table._commit, []

        def failing_commit(self, *args):
            if self.path.endswith(f"/{table}"):
                attempts.append(self)
                if len(attempts) == nth:
                    raise InterruptedError("made-up crash")
            original_commit(self, *args)

        monkeypatch.setattr(Table, "_commit", failing_commit)

    return inject_failure
