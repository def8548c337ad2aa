"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storetally import SPARK_SETTINGS
from storetally.inputs import TABLE_FIELDS
from storetally.storage import Warehouse
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a time zone far from the shop's: results must not depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny queries, for which the JVM's optimising compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sf0.01 sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory taking an input table name or schema, then dicts or tuples. Missing fields are null."""
    return lambda schema, *records: spark.createDataFrame(
        make_arrow_table(schema, records)
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a function that writes records as input tables and returns their directory. Omitted tables are empty."""
    return lambda **records: write_tables(
        tmp_path / "input", {name: records.get(name, []) for name in TABLE_FIELDS}
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), grain="month", buckets=2)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(key, value):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        set_conf(key, value)

    yield override_conf
    for key, value in original_conf.items():
        set_conf(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
