"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from marketlens.schemas import RAW_SCHEMAS


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="marketlens-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="marketlens-run-")


@pytest.fixture(scope="session")
def small_exports(spark) -> str:
    """A folder of small exports, made up for the tests: two persons, one with two zip prefixes, and an order without review."""
    day, price = dt.datetime(2018, 1, 10), Decimal("10.00")
    given = {
        "shoppers": [("c1", "u1", 1, "x", "SP"), ("c2", "u1", 2, "y", "RJ"), ("c3", "u2", 1, "x", "SP")],
        "purchase_orders": [(f"o{i}", f"c{i}", "delivered", day + dt.timedelta(days=200 * i), None, None, day + dt.timedelta(days=201 * i + 3), day) for i in (1, 2, 3)],
        "order_lines": [("o1", 1, "p1", "s1", day, price, price), ("o1", 2, "p1", "s1", day, price, price), ("o2", 1, "p2", "s1", day, price, price), ("o3", 1, "p1", "s1", day, price, price)],
        "order_reviews": [("r1", "o1", 5, "good", "text", day, day), ("r2", "o1", 1, None, None, day, day), ("r3", "o2", 4, None, "text", day, day)],
        "merchants": [("s1", 9, "z", "MG")],
    }
    folder = tempfile.mkdtemp(prefix="marketlens-exports-")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
