"""Data quality queries for the feed, the archive and the quote history."""

from pyspark.sql import DataFrame, SparkSession

from quotelytics.operators import audits, envelopes, estimates, lateness
from quotelytics.sources.datasets import read_for_parsing, read_quotes, read_table


def quote_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote topic's invalid messages with their rejection reasons."""
    messages = read_for_parsing(spark, data_dir, "quote_messages")
    return envelopes.find_invalid_messages(messages)


def relay_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw-topic offset ranges that the relay never delivered."""
    return audits.find_offset_gaps(read_for_parsing(spark, data_dir, "quote_messages"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency from quote time to arrival on the topic."""
    return estimates.estimate_feed_latency(
        read_for_parsing(spark, data_dir, "quote_messages")
    )


def archive_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's lines against the raw topic's, per stock and day."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    return audits.reconcile(lines, read_table(spark, data_dir, "raw_messages"))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's stock coverage with the full day and the previous snapshot."""
    return audits.snapshot_coverage(read_for_parsing(spark, data_dir, "snapshot_lines"))


def late_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that arrived too late for some or all of their alert windows."""
    return lateness.find_late_quotes(read_quotes(spark, data_dir))


def quote_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing fields that exclude quotes, or entire stocks, from the alert analyses."""
    return audits.completeness_profile(read_quotes(spark, data_dir))


def volume_rollback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose cumulative volume is below a value reported earlier that day."""
    return audits.find_volume_rollbacks(read_quotes(spark, data_dir))


def crawl_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 seconds with no quotes during a trading session."""
    return audits.crawl_outages(read_quotes(spark, data_dir))
