"""Queries for page ingestion, the snapshot archive and the daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.jobs import archiving, reports
from quotelytics.operators import envelopes, pages, turnover
from quotelytics.operators.daily import OUTCOMES
from quotelytics.schema import QUOTE_MESSAGES_SCHEMA
from quotelytics.session import new_work_folder
from quotelytics.sources.archive import read_snapshots
from quotelytics.sources.datasets import read_for_parsing, read_table
from quotelytics.sources.topics import FolderTopic


def ingest_pages_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw responses as deduplicated CSV snapshots, and read them back."""
    work_dir = new_work_folder(spark, "ingest")
    pages_df = read_for_parsing(spark, data_dir, "quote_pages")
    archiving.ingest_pages(pages_df, f"{work_dir}/archive", f"{work_dir}/quarantine")
    return read_snapshots(spark, f"{work_dir}/archive")


def ingest_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and quote count of each request to the quote service."""
    return pages.summarize_pages(read_for_parsing(spark, data_dir, "quote_pages"))


def ingest_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote counts before and after deduplication, and completion status, per crawl round."""
    return pages.summarize_rounds(read_for_parsing(spark, data_dir, "quote_pages"))


def load_archive_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's valid lines into a typed table partitioned by trade date."""
    work_dir = new_work_folder(spark, "load")
    lines = read_for_parsing(spark, data_dir, "snapshot_lines")
    return archiving.load_quotes(
        lines, f"{work_dir}/quotes", f"{work_dir}/quarantine"
    ).read(spark)


def archive_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archive lines, and return them with their rejection reasons."""
    lines = read_for_parsing(spark, data_dir, "snapshot_lines")
    quarantine = archiving.quarantine_lines(lines, new_work_folder(spark, "quarantine"))
    return quarantine.read(spark).drop("trade_date")


def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each market's daily counts of rising, flat and falling stocks from the archive."""
    work_dir = new_work_folder(spark, "market-report")
    lines = read_for_parsing(spark, data_dir, "snapshot_lines")
    report = reports.publish_market_report(
        lines, f"{work_dir}/report", f"{work_dir}/quarantine"
    )
    return report.read(spark).drop("line_count")


def daily_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stock's daily average, high, low and return from the archive."""
    work_dir = new_work_folder(spark, "stock-report")
    lines = read_for_parsing(spark, data_dir, "snapshot_lines")
    return reports.publish_stock_report(
        lines, f"{work_dir}/report", f"{work_dir}/quarantine"
    ).read(spark)


def pages_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline end to end: raw responses to CSV archive to market report."""
    work_dir = new_work_folder(spark, "ingest-and-report")
    report = reports.ingest_and_report(
        read_for_parsing(spark, data_dir, "quote_pages"),
        f"{work_dir}/archive",
        f"{work_dir}/report",
        f"{work_dir}/quarantine",
    )
    quote_count = F.col("line_count").alias("quote_count")
    return report.read(spark).select("trade_date", "market", quote_count, *OUTCOMES)


def publish_archive_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived lines to a topic in file order, and read the messages back."""
    metadata_schema = "trade_date date, send_no bigint, round_no bigint, line_no bigint"
    topic = FolderTopic(
        new_work_folder(spark, "quote-topic"),
        f"{QUOTE_MESSAGES_SCHEMA}, {metadata_schema}",
    )
    archiving.publish_lines(read_table(spark, data_dir, "snapshot_lines"), topic)
    return envelopes.unwrap(topic.read(spark)).select(
        "trade_date",
        "send_no",
        "round_no",
        "line_no",
        "msg_key",
        F.col("line").alias("payload"),
        F.col("msg_value").alias("envelope"),
    )


def archive_replay_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to compute each day's final turnover leaderboard."""
    return turnover.replay_leaderboards(
        read_for_parsing(spark, data_dir, "snapshot_lines")
    )
