"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cinelake.session import start_session
from cinelake.sources.location import Location
from tests.hostile import write_adversarial_extract
from tests.support import LARGE_INPUT_OPTIONS, configured, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Fast JIT compilation and small memory pages speed up the thousands of tiny test jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1"
            " -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """A realistic catalogue of about a thousand films."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """A small adversarial catalogue with many nulls, duplicates, ties and malformed values."""
    return write_adversarial_extract(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A catalogue whose tables have no rows."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small datasets."""
    with configured(spark, LARGE_INPUT_OPTIONS):
        yield


@pytest.fixture
def fail_publishing(monkeypatch):
    """Inject a given number of failures just before publishing a path that contains a substring."""
    original_publish = Location.publish_as
    pending_failures = []

    def publish_or_fail(self, target):
        for substring in list(pending_failures):
            if substring in target.path:
                pending_failures.remove(substring)
                raise OSError(f"failure made up for the test at {substring}")
        original_publish(self, target)

    monkeypatch.setattr(Location, "publish_as", publish_or_fail)
    yield lambda substring, times=1: pending_failures.extend([substring] * times)
    assert not pending_failures, "a planned failure never happened"


@pytest.fixture(params=["sample", "hostile", "empty"])
def folder(request) -> str:
    """Parametrize over the three catalogues, forcing the large-input code paths for `hostile`."""
    if request.param == "hostile":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
