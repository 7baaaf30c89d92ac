"""Readers for the quote history and recorded raw inputs, each stored as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from quotelytics import schema
from quotelytics.sources.tables import file_stream

SCHEMAS = {
    "quotes": schema.QUOTE_HISTORY_SCHEMA,
    "quote_pages": schema.QUOTE_PAGES_SCHEMA,
    "snapshot_lines": schema.SNAPSHOT_LINES_SCHEMA,
    "raw_messages": schema.RAW_MESSAGES_SCHEMA,
    "quote_messages": schema.QUOTE_MESSAGES_SCHEMA,
    "watchlist": schema.WATCHLIST_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed quote history."""
    return read_table(spark, data_dir, "quotes")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning it if needed for parallel parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition freshly read text to one partition per core if it has too few partitions.

    Text compresses so well that a file too small to be split can still be slow to process. Input
    that already has enough parallelism is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with one file per core per trigger and no ordering guarantee."""
    # Streaming reads reject a single-file path but accept a glob matching a file or directory.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
