"""Shared fixtures: one local Spark session per test run, and the folder of test tables named by
the TEST_DATA_DIR environment variable (it holds sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakeops-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(work / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def rows(df, *order):
    """Collected rows as plain tuples, sorted by ``order`` columns when given."""
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]
