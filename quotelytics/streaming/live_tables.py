"""Tables maintained incrementally by streaming queries.

Spark's state store holds the running aggregates and emits the rows that a batch changed. These are
totals rather than deltas, so upserting a replayed batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.operators import daily
from quotelytics.operators.bars import bar_measures
from quotelytics.operators.snapshots import (
    TIME_ORDER,
    snapshot_lines,
    parse_snapshot_quotes,
)
from quotelytics.session import cached
from quotelytics.sources import archive
from quotelytics.sources.tables import Table, empty, schema_of
from quotelytics.streaming.app import StreamApp

ROUNDS_PER_RANGE = 32
_BREADTH_SCHEMA = "trade_date date, market string, rise bigint, const bigint, fall bigint, line_count bigint"


def start_latest_quotes(
    app: StreamApp, quotes: DataFrame, num_buckets: int = 8
) -> Table:
    """Maintain one row per code with its latest quote and message count.

    A late message never replaces a newer quote. Only the buckets of changed codes are rewritten.
    """
    quote = F.struct("msg_offset", "name", "price", "volume", "epoch_s")
    latest = (
        quotes.groupBy("code")
        .agg(
            F.max_by(quote, F.struct("epoch_s", "msg_offset")).alias("quote"),
            F.count("*").alias("message_count"),
        )
        .select("code", "quote.*", "message_count")
        .withColumn("bucket", F.pmod(F.hash("code"), F.lit(num_buckets)))
    )
    table = Table(app.path("latest_quotes"), schema_of(latest), "bucket")

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(app.spark, batch, ["code"])

    app.on_each_batch(latest, "latest_quotes", upsert_batch, "update")
    return table


def start_breadth(app: StreamApp, lines: DataFrame) -> Table:
    """Update each date's market breadth as snapshot files arrive, in any order."""
    daily_bars = (
        parse_snapshot_quotes(lines)
        .where(F.col("code").isNotNull())
        .groupBy(*daily.STOCK_DAY_KEYS)
        .agg(*bar_measures(F.struct(*TIME_ORDER)))
        .withColumnRenamed("quote_count", "line_count")
    )
    stock_days = Table(app.path("stock_days"), schema_of(daily_bars), "trade_date")
    schema = schema_of(daily.breadth(empty(app.spark, stock_days.schema), "line_count"))
    breadth = Table(app.path("breadth"), schema, "trade_date")

    def update_breadth(batch: DataFrame, _: int) -> None:
        affected_dates = stock_days.upsert(app.spark, batch, list(daily.STOCK_DAY_KEYS))
        if affected_dates:
            current_bars = stock_days.read(app.spark).where(
                F.col("trade_date").isin(affected_dates)
            )
            breadth.replace_partitions(daily.breadth(current_bars, "line_count"))

    app.on_each_batch(daily_bars, "breadth", update_breadth, "update")
    return breadth


def start_archive_breadth(app: StreamApp, archive_dir: str) -> Table:
    """Like :func:`start_breadth`, but also handle rounds rewritten by late pages or reruns.

    A running aggregate cannot retract rows, so each stock's first and last quotes are stored per
    range of rounds, and a batch recomputes only the ranges in which a file has changed.
    """
    breadth = Table(app.path("breadth"), _BREADTH_SCHEMA, "trade_date")

    def update_breadth(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        with cached(batch.distinct()) as affected_ranges:
            ranges_by_date = affected_ranges.groupBy("trade_date").agg(
                F.collect_list("round_range")
            )
            for trade_date, ranges in ranges_by_date.collect():
                partitions = affected_ranges.where(F.col("trade_date") == trade_date)
                range_stats = _first_last_per_range(
                    archive.read_lines(spark, archive_dir, [trade_date]), ranges
                )
                range_table = Table(
                    app.path(f"stock_ranges/{trade_date}"),
                    schema_of(range_stats),
                    "round_range",
                )
                range_table.replace_partitions(range_stats, partitions)
                breadth.replace_partitions(
                    _breadth_of_ranges(range_table.read(spark)), partitions
                )

    changes = snapshot_lines(archive.stream_changes(app.spark, archive_dir))
    app.on_each_batch(
        changes.select("trade_date", _round_range()), "archive_breadth", update_breadth
    )
    return breadth


def _round_range() -> Column:
    return F.call_function("div", F.col("round_no"), F.lit(ROUNDS_PER_RANGE)).alias(
        "round_range"
    )


def _first_last_per_range(lines: DataFrame, ranges: list[int]) -> DataFrame:
    """Return each stock's ``first`` and ``last`` quotes and ``line_count`` per given range."""
    quotes = parse_snapshot_quotes(
        snapshot_lines(lines).where(_round_range().isin(ranges))
    )
    quote = F.struct(*TIME_ORDER, "price")
    aggregates = {
        "first": F.min(quote),
        "last": F.max(quote),
        "line_count": F.count("*"),
    }
    return (
        quotes.where(F.col("code").isNotNull())
        .groupBy(*daily.STOCK_DAY_KEYS, _round_range())
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def _breadth_of_ranges(range_stats: DataFrame) -> DataFrame:
    stock_days = range_stats.groupBy(*daily.STOCK_DAY_KEYS).agg(
        F.min("first")["price"].alias("open_price"),
        F.max("last")["price"].alias("close_price"),
        F.sum("line_count").alias("line_count"),
    )
    return daily.breadth(stock_days, "line_count")
