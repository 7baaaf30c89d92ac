"""Maintenance jobs for tables derived from the quote history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.operators import daily, estimates, history
from quotelytics.operators.selection import priced_quotes
from quotelytics.sources.tables import Table, schema_of, write_by_date

_SUMMARY_SCHEMA = (
    "trade_date date, code string, first_epoch_s bigint, first_seq bigint, first_price double, "
    "last_epoch_s bigint, last_seq bigint, last_price double, high double, low double, "
    "price_sum double, quote_count bigint, newest_seq bigint"
)
_MERGED_QUOTES_SCHEMA = (
    "epoch_s bigint, code string, trade_date date, price double, volume bigint, "
    "source_rank int, source_bits int"
)


def export_by_time(quotes: DataFrame, export_dir: str) -> Table:
    """Export all quotes to a new directory, sorted by time across files in filename order."""
    sorted_quotes = history.sort_by_time(quotes)
    sorted_quotes.write.parquet(export_dir)
    return Table(export_dir, schema_of(sorted_quotes))


def compact_history(quotes: DataFrame, table_dir: str) -> Table:
    """Compact each run of unchanged quotes into one row and write them partitioned by date."""
    return write_by_date(
        history.compact_quotes(quotes).hint("rebalance", "trade_date"), table_dir
    )


def store_minute_sketches(quotes: DataFrame, table_dir: str) -> Table:
    """Write per-minute sketches, partitioned by date, that can be rolled up to longer periods."""
    sketches = estimates.build_minute_sketches(quotes)
    return write_by_date(sketches.hint("rebalance", "trade_date"), table_dir)


def merge_into_summary(batch: DataFrame, table_dir: str) -> None:
    """Merge a batch of quotes into the daily summary, rewriting only the affected partitions.

    Batches must arrive in ``seq`` order. Each date tracks its maximum ``seq`` as a high-water mark
    and accepts only newer quotes. This prevents double counting when a batch is replayed, overlaps
    the previous one, or was written for only some of its dates.
    """

    def merge_new_quotes(existing: DataFrame, quotes: DataFrame) -> DataFrame:
        # Small enough to broadcast: one row per date in the batch.
        high_water_marks = F.broadcast(
            existing.groupBy("trade_date").agg(F.max("newest_seq").alias("mark"))
        )
        new_quotes = quotes.join(high_water_marks, "trade_date", "left").where(
            F.col("mark").isNull() | (F.col("seq") > F.col("mark"))
        )
        return daily.merge_summaries(existing.unionByName(daily.summarize(new_quotes)))

    quotes = priced_quotes(batch).select(
        *daily.STOCK_DAY_KEYS, "epoch_s", "seq", "price"
    )
    Table(table_dir, _SUMMARY_SCHEMA, "trade_date").merge(
        batch.sparkSession, quotes, merge_new_quotes
    )


def read_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the daily summary, with one row per date and code."""
    summary = Table(table_dir, _SUMMARY_SCHEMA, "trade_date").read(spark)
    return summary.select(
        *daily.STOCK_DAY_KEYS,
        "quote_count",
        "first_price",
        "last_price",
        "high",
        "low",
        (F.col("price_sum") / F.col("quote_count")).alias("avg_price"),
        "last_epoch_s",
    )


def merge_source(quotes: DataFrame, source: str, table_dir: str) -> None:
    """Upsert quotes from one of ``history.SOURCES`` into a table keyed by code and second.

    The merge is idempotent, and sources may be merged in any order.
    """
    Table(table_dir, _MERGED_QUOTES_SCHEMA, "trade_date").merge(
        quotes.sparkSession,
        history.tag_source_quotes(quotes, source),
        lambda existing, updates: history.deduplicate_by_source_priority(
            existing.unionByName(updates)
        ),
    )


def read_merged_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the merged quotes, each with its highest-priority source and its source count."""
    return (
        Table(table_dir, _MERGED_QUOTES_SCHEMA, "trade_date")
        .read(spark)
        .select(
            "code",
            "epoch_s",
            "price",
            "volume",
            F.get(F.lit(list(history.SOURCES)), "source_rank").alias("source"),
            F.bit_count("source_bits").alias("source_count"),
        )
    )
