"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import documents, odd_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    """Return edge-case documents with extra columns that collide with operator column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_clashing_columns(documents(spark, odd_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    """Return an empty, Parquet-backed documents DataFrame."""
    path = str(tmp_path_factory.mktemp("empty") / "documents.parquet")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
