"""Shared fixtures: one local Spark session and the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("dimflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="dimflow-test-"))
    yield session


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest table set."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Folder of the table set the oracle comparisons use."""
    return data_dir("sf0.01")
