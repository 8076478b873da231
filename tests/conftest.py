"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def table_root(scale: str) -> str:
    """Folder of one table set, e.g. ``table_root("sf0.01")``.

    A set that the test data folder does not hold (such as ``odd``) skips
    the test instead of failing it.
    """
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(root):
        pytest.skip(f"table set {scale} is not present in {os.environ['TEST_DATA_DIR']}")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kopek-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("kopek-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="kopek-run-")
