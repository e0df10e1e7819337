"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 samples comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("emporium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="emporium-catalog-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-tests-"))
    yield session


@pytest.fixture(scope="session")
def sample(spark) -> str:
    """The smallest sample of the raw exports."""
    return str(data_dir() / "sf0.001")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="emporium-test-")
