"""Alerts for watchlist stocks whose live price breaks out of their latest stored daily range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.operators.selection import filter_by_watchlist, priced_quotes
from quotelytics.session import materialize
from quotelytics.sources.tables import BatchTable
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.carried import StateSpec
from quotelytics.streaming.ordered import (
    POSITION_COLUMNS,
    OrderedBatch,
    foreach_ordered_batch,
)

_ALERT_KEY = ["trade_date", "code", "side"]
_ALERT_SCHEMA = (
    "trade_date date, code string, side string, "
    "msg_offset bigint, name string, price double, bound double"
)


def get_latest_daily_ranges(history: DataFrame) -> DataFrame:
    """Return each code's ``high`` and ``low`` on its latest trade date in the history."""
    return (
        priced_quotes(history)
        .groupBy("code", "trade_date")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .groupBy("code")
        .agg(*(F.max_by(bound, "trade_date").alias(bound) for bound in ("high", "low")))
    )


def start_breakout_alerts(
    app: StreamApp, quotes: DataFrame, history: DataFrame, watchlist: DataFrame
) -> BatchTable:
    """Emit an alert for the first breakout per date, code and side.

    Deduplication state is partitioned by date, so a batch reads only the dates it contains.
    """
    daily_ranges = materialize(get_latest_daily_ranges(history), "last-day-ranges")
    alerts = app.batch_table("breakout_alerts", _ALERT_SCHEMA)
    state = StateSpec(
        "raised", "trade_date date, code string, side string", F.col("trade_date")
    )

    def write_new_alerts(batch: OrderedBatch) -> None:
        seen_df = batch.recall(state, batch.dates)
        new_df = _find_first_breakouts(batch.rows, daily_ranges).join(
            seen_df, _ALERT_KEY, "left_anti"
        )
        alerts.write(new_df, batch.batch_id)
        written_df = alerts.read_batch(seen_df.sparkSession, batch.batch_id)
        batch.save(state, seen_df.unionByName(written_df.select(*_ALERT_KEY)))

    watchlist_quotes = filter_by_watchlist(quotes.where(F.col("price") > 0), watchlist)
    prices = watchlist_quotes.select(
        *POSITION_COLUMNS, "trade_date", "code", "price", "name"
    )
    foreach_ordered_batch(app, prices, "breakout_alerts", write_new_alerts)
    return alerts


def _find_first_breakouts(quotes: DataFrame, daily_ranges: DataFrame) -> DataFrame:
    """Return the first breakout per date, code and side.

    Only the first quote at each price can be a first breakout, so only those are joined.
    """
    is_above = F.col("price") > F.col("high")
    is_below = F.col("price") < F.col("low")
    return (
        quotes.groupBy("trade_date", "code", "price")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("name", "msg_offset").alias("name"),
        )
        .join(daily_ranges, "code")
        .where(is_above | is_below)
        .withColumn("side", F.when(is_above, "above").otherwise("below"))
        .withColumn("bound", F.when(is_above, F.col("high")).otherwise(F.col("low")))
        .groupBy(*_ALERT_KEY)
        .agg(F.min(F.struct("msg_offset", "name", "price", "bound")).alias("first"))
        .select(*_ALERT_KEY, "first.*")
    )
