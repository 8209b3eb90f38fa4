"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views over its tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from staylens.session import ensure_checkpoint_root
from staylens.sources.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[4]").appName("staylens-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def tables(spark, sf_dir) -> Tables:
    return Tables(spark, sf_dir)


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)
