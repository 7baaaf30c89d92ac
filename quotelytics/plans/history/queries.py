"""Queries that filter, sort, merge and summarize the quote history."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.jobs import upkeep
from quotelytics.operators import envelopes, estimates, history, selection
from quotelytics.operators.lines import filter_valid, parse_lines
from quotelytics.operators.snapshots import parse_snapshot_quotes
from quotelytics.session import cached, new_work_folder
from quotelytics.sources.datasets import read_for_parsing, read_quotes, read_table

_SUMMARY_LOADS = 3


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes for the stocks whose names are on the watchlist."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return selection.filter_by_watchlist(read_quotes(spark, data_dir), watchlist)


def trading_session_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes within collection hours, labelled by trading session."""
    return selection.filter_trading_hours(read_quotes(spark, data_dir)).select(
        "seq", "code", "price", "trade_date", "local_time", "session_name"
    )


def export_quotes_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history globally sorted by time, and read it back."""
    export_dir = new_work_folder(spark, "export")
    return upkeep.export_by_time(read_quotes(spark, data_dir), export_dir).read(spark)


def compact_unchanged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by collapsing consecutive unchanged quotes into one row."""
    table_dir = new_work_folder(spark, "compacted")
    table = upkeep.compact_history(read_quotes(spark, data_dir), table_dir)
    return table.read(spark).select(
        "seq",
        "trade_date",
        "code",
        "price",
        "volume",
        "epoch_s",
        "last_epoch_s",
        "quote_count",
    )


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-stock daily summary by upserting the history in three incremental loads."""
    quotes = read_quotes(spark, data_dir)
    table_dir = new_work_folder(spark, "daily-summary")
    min_seq, max_seq = quotes.agg(F.min("seq"), F.max("seq")).fillna(0).first()
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // _SUMMARY_LOADS
        for i in range(_SUMMARY_LOADS + 1)
    ]
    for start, end in pairwise(bounds):
        upkeep.merge_into_summary(
            quotes.where(F.col("seq").between(start, end - 1)), table_dir
        )
    return upkeep.read_summary(spark, table_dir)


def merge_quote_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history, the archive and both topics into one quote per stock and second."""
    raw_lines = envelopes.decode_raw_records(
        read_for_parsing(spark, data_dir, "raw_messages")
    )
    payload_lines = envelopes.unwrap(
        read_for_parsing(spark, data_dir, "quote_messages")
    )
    parsed_sources = {
        "archive": parse_snapshot_quotes(
            read_for_parsing(spark, data_dir, "snapshot_lines")
        ),
        "raw_topic": filter_valid(parse_lines(raw_lines)),
        "quote_topic": filter_valid(parse_lines(payload_lines)),
    }
    table_dir = new_work_folder(spark, "merged-quotes")
    upkeep.merge_source(read_quotes(spark, data_dir), "history", table_dir)
    for source, parsed_df in parsed_sources.items():
        with cached(parsed_df.select("code", "epoch_s", "price", "volume")) as quotes:
            upkeep.merge_source(quotes, source, table_dir)
    return upkeep.read_merged_quotes(spark, table_dir)


def stock_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name history of each stock code, with validity periods."""
    return history.build_name_history(read_quotes(spark, data_dir))


def stock_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stock codes connected by shared or reassigned names."""
    return history.find_identity_groups(read_quotes(spark, data_dir))


def approx_active_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stock counts per minute, per day and overall from stored minute sketches."""
    table_dir = new_work_folder(spark, "minute-sketches")
    sketches = upkeep.store_minute_sketches(read_quotes(spark, data_dir), table_dir)
    return estimates.estimate_active_stocks(sketches.read(spark))
