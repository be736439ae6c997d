"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sample scale folders (sf0.001, sf0.01, sf0.1 and
odd) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("salesatlas-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    shared = session.conf.get("spark.checkpoint.dir", None)
    if not shared:
        shared = os.path.join(scratch, "checkpoints")
        session.sparkContext.setCheckpointDir(shared)
    # Tables written by the jobs under test go to a folder of this test run.
    session.conf.set("salesatlas.workspace", os.path.join(shared, f"tests-{os.path.basename(scratch)}"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
