"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from moodtape.session import build_session
from tests import awkward_data
from tests.helpers import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "10g",
        "spark.ui.showConsoleProgress": "false",
        # One test simulates shuffle file loss more often than the default retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: 10,000 fills and a handoff table with a learnable signal."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset ten times the sample's size, with thousands of days for model tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small synthetic tables with many instances of every export data quality issue."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["small-data methods", "large-data methods"])
def either_method(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with defaults, and with low thresholds that force large-data code paths."""
    with session_settings(spark, LARGE_DATA_CONF if "large" in request.param else {}):
        yield
