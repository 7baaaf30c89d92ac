"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from quotelytics.session import CHECKPOINT_DIR, build_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a non-exchange time zone, since results must not depend on it."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("quotelytics-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
