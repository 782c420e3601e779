"""Shared fixtures for the Spark session, test data directories and databases."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbline.session import build_session
from curbline.sinks.database import CatalogDatabase, JdbcDatabase
from curbline.sinks.warehouse import Warehouse
from curbline.storage import unique_name
from tests import awkward_rows
from tests.support import write_tables

# The suite runs hundreds of tiny jobs, which are faster with the JVM's optimizing compiler
# disabled, generated code shared between jobs, and no checksum file written per data file.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a Spark session tuned for small jobs, storing its files under ``base_dir``."""
    settings = {
        **TEST_SPARK_CONF,
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("curbline tests", "local[4]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, unique_name("test"), str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_rows.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def jdbc_url():
    """Return the URL of an in-memory Derby database embedded in the test JVM (no server needed)."""
    return "jdbc:derby:memory:curbline;create=true"


@pytest.fixture(params=["catalog", "jdbc"])
def database(request, spark, warehouse, jdbc_url):
    if request.param == "catalog":
        return CatalogDatabase(warehouse)
    return JdbcDatabase(spark, jdbc_url, unique_name("test"))
