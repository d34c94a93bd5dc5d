"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from parcelwise.session import build_session
from tests import small_market
from tests.support import read_input_rows, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Generated tables with about 8,000 orders, enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Generated tables with about 800 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory) -> str:
    """Tables with five orders, whose expected results can be computed by hand."""
    return write_tables(tmp_path_factory.mktemp("small"), **small_market.BASE_TABLES)


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """The ``small_dir`` orders plus a dozen edge cases with missing, duplicate and out-of-order values."""
    models = read_input_rows(tiny_dir, "model_runs")
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **small_market.EDGE_CASE_TABLES,
        model_runs=models,
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Tables that are all empty except for the stored models."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        model_runs=read_input_rows(tiny_dir, "model_runs"),
    )


@pytest.fixture
def settings(spark) -> Iterator:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
