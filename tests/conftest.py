"""Shared fixtures: a single Spark session and the data directories that queries run against."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rimelake.session import settings
from rimelake.sources.versioned import VersionedTable
from tests.awkward import write_edge_case_lake
from tests.support import LARGE_DATA_CONF, write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tiny inputs benefit from codegen caching, but not from an optimising JIT or large pages.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the time zone, so the tests use one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def table(spark, tmp_path):
    """Return a versioned table that doesn't exist yet, at a path that needs URI escaping."""
    return VersionedTable(spark, str(tmp_path / "a table 100%"))


@pytest.fixture(scope="session")
def sample_lakes():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_lake(sample_lakes):
    return str(sample_lakes / "sf0.001")


@pytest.fixture(scope="session")
def medium_lake(sample_lakes):
    return str(sample_lakes / "sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(spark, tmp_path_factory):
    return write_edge_case_lake(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_lake(spark, tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty"))
