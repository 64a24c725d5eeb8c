"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airtally import balance
from airtally.queries.sandbox import Sandbox
from airtally.session import build_session
from airtally.sources.partitions import NUM_BUCKETS_KEY
from tests.awkward import write_dataset

pytest.register_assert_rewrite("tests.comparing")


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session with task retries. Its time zone is far from UTC, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a sample dataset with enough sensors and days to evaluate estimates and models."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small dataset of edge cases and dirty data, and return its path."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_dataset(output_dir, seed=1)
    return output_dir


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the large sample and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def sandbox(spark: SparkSession) -> Sandbox:
    """Provide an isolated directory and database for one test."""
    return Sandbox(spark)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every job onto the code path for tables too large to broadcast."""
    monkeypatch.setattr(balance, "BROADCAST_ROWS", -1)


@pytest.fixture
def many_buckets(spark: SparkSession) -> Iterator[None]:
    """Raise the bucket count for new tables to simulate a large cluster."""
    spark.conf.set(NUM_BUCKETS_KEY, "16")
    yield
    spark.conf.unset(NUM_BUCKETS_KEY)
