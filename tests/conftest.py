"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from skyledger.ingest.airports import parse_airport_lines, build_static_airport_lookup
from tests.awkward import generate_edge_case_tables
from tests.tables import AIRPORT_FILE, create_df, lines, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def airports(spark):
    """Build a small airport lookup from ``AIRPORT_FILE``."""
    return build_static_airport_lookup(
        parse_airport_lines(create_df(spark, "airport_csv_lines", lines(AIRPORT_FILE)))
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset with one week of realistic traffic."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def training_dir():
    """Return the path to a dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset with many ties, boundary values and malformed records, and return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty, and return its path."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
