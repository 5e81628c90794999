"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("trendlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-test-"))
    yield session


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(test_data_root) -> str:
    """The smallest scale folder; fast enough for every test."""
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(test_data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(test_data_root, "odd")
