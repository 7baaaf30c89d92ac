"""Queries that run the streaming jobs over recorded input and return their output.

Jobs that depend on arrival order replay the input in offset order through a file-backed topic.
All others stream the table's files directly. The decoder and the three alert analyses quarantine
invalid messages; other consumers of the same topic only skip them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.jobs import reports
from quotelytics.operators import envelopes
from quotelytics.session import new_work_folder
from quotelytics.sources import archive
from quotelytics.sources.datasets import read_quotes, read_table, stream_table
from quotelytics.sources.topics import FolderTopic
from quotelytics.streaming import (
    applications,
    heavy_stocks,
    intake,
    live_tables,
    trends,
    turnover,
    windowed,
)
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.breakouts import start_breakout_alerts
from quotelytics.streaming.late_quotes import start_side_output
from quotelytics.streaming.windowed import Watermark

# Replay even small inputs in multiple micro-batches, so state carries over as in a live stream.
_MIN_TRIGGERS = 2


def _new_app(spark: SparkSession, label: str) -> StreamApp:
    return StreamApp(spark, new_work_folder(spark, label), catch_up=True)


def _create_replay_topic(app: StreamApp, data_dir: str) -> FolderTopic:
    """Create a topic preloaded with the recorded quote messages."""
    topic = FolderTopic(app.path("quote_topic"))
    topic.load(
        read_table(app.spark, data_dir, "quote_messages"), "recording", _MIN_TRIGGERS
    )
    return topic


def _read_quote_stream(app: StreamApp, topic: FolderTopic) -> DataFrame:
    return envelopes.decode(topic.read_stream(app.spark))


def _read_unordered_quote_stream(app: StreamApp, data_dir: str) -> DataFrame:
    return envelopes.decode(stream_table(app.spark, data_dir, "quote_messages"))


def _archive_landing_pages(spark: SparkSession, data_dir: str) -> str:
    """Stream the raw pages into a new archive and return its path."""
    with _new_app(spark, "page-archive") as app:
        pages_df = stream_table(spark, data_dir, "quote_pages")
        intake.start_page_archive(app, pages_df, app.path("archive"))
    return app.path("archive")


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses as they arrive, deduplicating each crawl round across micro-batches."""
    return archive.read_snapshots(spark, _archive_landing_pages(spark, data_dir))


def stream_pages_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses as they arrive, and publish the daily market report from that archive."""
    lines = archive.read_lines(spark, _archive_landing_pages(spark, data_dir))
    work_dir = new_work_folder(spark, "market-report")
    report = reports.publish_market_report(
        lines, f"{work_dir}/report", f"{work_dir}/quarantine"
    )
    return report.read(spark).withColumnRenamed("line_count", "quote_count")


def stream_archive_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily market breadth as snapshot files arrive."""
    with _new_app(spark, "live-breadth") as app:
        breadth = live_tables.start_breadth(
            app, stream_table(spark, data_dir, "snapshot_lines")
        )
    return breadth.read(spark)


def relay_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay each raw record once in an envelope with source metadata, and read the messages back."""
    with _new_app(spark, "relay") as app:
        topic = FolderTopic(app.path("quote_topic"))
        intake.start_relay(app, stream_table(spark, data_dir, "raw_messages"), topic)
    return envelopes.unwrap(topic.read(spark), with_origin=True).select(
        *envelopes.ORIGIN_COLUMNS,
        "msg_key",
        "line",
        F.col("msg_value").alias("envelope"),
    )


def stream_drop_relay_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that the relay delivered more than once."""
    with _new_app(spark, "repeat-filter") as app:
        messages = _create_replay_topic(app, data_dir).read_stream(spark)
        deduplicated = intake.start_deduplication(app, messages)
    return deduplicated.read(spark)


def stream_decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the quote topic into a typed table."""
    with _new_app(spark, "decode") as app:
        quotes = intake.decode(app, stream_table(spark, data_dir, "quote_messages"))
        table = intake.start_quote_table(app, quotes)
    return table.read(spark)


def stream_latest_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each stock's latest quote into a table."""
    with _new_app(spark, "latest-quotes") as app:
        table = live_tables.start_latest_quotes(
            app, _read_unordered_quote_stream(app, data_dir)
        )
    return table.read(spark).drop("bucket")


def stream_heavy_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (stocks with at least 5% of the topic's messages) using bounded state."""
    with _new_app(spark, "heavy-stocks") as app:
        summaries = heavy_stocks.start_message_counts(
            app, _read_unordered_quote_stream(app, data_dir)
        )
    return heavy_stocks.report(summaries.read_latest(spark))


def stream_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route quotes to a side output if they arrive after all their alert windows have closed."""
    with _new_app(spark, "late-quotes") as app:
        outputs = start_side_output(
            app, _read_quote_stream(app, _create_replay_topic(app, data_dir))
        )
    return outputs.late.read(spark).select(
        "msg_offset", "name", "code", "price", "epoch_s", "lag_s"
    )


def stream_fast_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON alert whenever a stock moves by more than 0.25% within 30 seconds."""
    with _new_app(spark, "fast-change") as app:
        topic = _create_replay_topic(app, data_dir)
        watermark = Watermark.lossless(topic.read(spark))
        quotes = intake.decode(app, topic.read_stream(spark))
        alerts = windowed.start_fast_change_alerts(app, quotes, watermark)
    return alerts.read(spark)


def stream_fast_change_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fast-change alerts with legacy behaviour, for comparison during a migration."""
    with _new_app(spark, "legacy-fast-change") as app:
        topic = _create_replay_topic(app, data_dir)
        watermark = Watermark.lossless(topic.read(spark), windowed.legacy_time())
        alerts = windowed.start_legacy_fast_change_alerts(
            app, _read_quote_stream(app, topic), watermark
        )
    return alerts.read(spark)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote topic into one-minute price bars."""
    with _new_app(spark, "minute-bars") as app:
        topic = _create_replay_topic(app, data_dir)
        watermark = Watermark.lossless(topic.read(spark))
        bars = windowed.start_minute_bars(
            app, _read_quote_stream(app, topic), watermark
        )
    return bars.read(spark)


def stream_quote_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's quotes into session windows that close after a gap of over a minute."""
    with _new_app(spark, "quote-spells") as app:
        topic = _create_replay_topic(app, data_dir)
        watermark = Watermark.lossless(topic.read(spark))
        session_windows = windowed.start_quote_spells(
            app, _read_quote_stream(app, topic), watermark
        )
    return session_windows.read(spark)


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert while a stock's streak in one direction exceeds both four moves and a 0.3% change."""
    with _new_app(spark, "trend") as app:
        quotes = intake.decode(
            app, _create_replay_topic(app, data_dir).read_stream(spark)
        )
        alerts = trends.start_trend_alerts(app, quotes)
    return alerts.read(spark)


def stream_turnover_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every turnover increment as it happens."""
    with _new_app(spark, "turnover") as app:
        increments = turnover.start_increments(
            app, _read_quote_stream(app, _create_replay_topic(app, data_dir))
        )
    return increments.read(spark)


def stream_turnover_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the five largest turnover jumps, and return its final state."""
    with _new_app(spark, "leaderboard") as app:
        quotes = intake.decode(
            app, _create_replay_topic(app, data_dir).read_stream(spark)
        )
        leaderboard = turnover.start_leaderboard(app, quotes)
    return leaderboard.read_latest(spark)


def stream_turnover_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy-compatible turnover rates and final ranks, for comparison during a migration."""
    with _new_app(spark, "legacy-turnover") as app:
        quotes = _read_quote_stream(app, _create_replay_topic(app, data_dir))
        rates, leaderboard = turnover.start_legacy_turnover(app, quotes)
    ranks = F.broadcast(leaderboard.read_latest(spark).select("msg_offset", "place"))
    return rates.read(spark).join(ranks, "msg_offset", "left")


def stream_confirmed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trend alerts confirmed by a recent turnover jump in the same stock."""
    with _new_app(spark, "confirmed-trends") as app:
        alerts = trends.start_confirmed_trends(
            app, _read_quote_stream(app, _create_replay_topic(app, data_dir))
        )
    return alerts.read(spark)


def stream_watchlist_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once a day when a watchlist stock breaks out of its last stored day's price range."""
    history = read_quotes(spark, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    with _new_app(spark, "breakouts") as app:
        quotes = _read_quote_stream(app, _create_replay_topic(app, data_dir))
        alerts = start_breakout_alerts(app, quotes, history, watchlist)
    return alerts.read(spark)


def stream_quote_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three analyses together, stop halfway, resume, and summarize their outputs."""
    messages = read_table(spark, data_dir, "quote_messages")
    work_dir = new_work_folder(spark, "monitor")
    topic = FolderTopic(f"{work_dir}/quote_topic")
    settings = applications.MonitorSettings(Watermark.lossless(messages))
    min_offset, max_offset = (
        messages.agg(F.min("msg_offset"), F.max("msg_offset")).fillna(0).first()
    )
    before_stop = F.col("msg_offset") <= (min_offset + max_offset) // 2
    for load_name, predicate in (
        ("before-stop", before_stop),
        ("after-stop", ~before_stop),
    ):
        topic.load(messages.where(predicate), load_name)
        with StreamApp(spark, work_dir, catch_up=True) as app:
            outputs = applications.start_monitor(
                app, topic.read_stream(spark), settings=settings
            )

    results = {
        "fast_change": outputs["fast_change"]
        .read(spark)
        .withColumnRenamed("stock_name", "name"),
        "trend": outputs["trend"].read(spark),
        "turnover": outputs["turnover"].read_latest(spark),
    }
    rate_dfs = (
        df.select(F.lit(analysis).alias("analysis"), "name", "rate")
        for analysis, df in results.items()
    )
    return (
        reduce(DataFrame.unionByName, rate_dfs)
        .groupBy("analysis", "name")
        .agg(F.count("*").alias("result_count"), F.max("rate").alias("max_rate"))
    )


def raw_topic_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end: raw topic, relay, decoding and fast-change alerts."""
    with _new_app(spark, "raw-alerts") as app:
        records = stream_table(spark, data_dir, "raw_messages")
        alerts = applications.start_alerts_from_raw_topic(app, records, watermark=None)
    return alerts.read(spark)


def live_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the latest offset, replay the recorded messages, and return the feed's output.

    ``type`` distinguishes fast-change alerts, whose ``epoch_s`` is the window start, from late
    quotes routed to the side output for lagging by more than two seconds.
    """
    with _new_app(spark, "live-feed") as app:
        topic = FolderTopic(app.path("quote_topic"))
        messages = applications.subscribe_from_latest(app, topic)
        topic.load(
            read_table(spark, data_dir, "quote_messages"), "recording", _MIN_TRIGGERS
        )
        alerts, late_quotes = applications.start_live_feed(
            app, messages, input_complete=True
        )
    late_quotes_df = late_quotes.read(spark).select(
        F.col("name").alias("stock_name"),
        "epoch_s",
        F.lit("late_quote").alias("type"),
        F.col("code").alias("stock_code"),
        "msg_offset",
        "lag_s",
    )
    alerts_df = alerts.read(spark).withColumnRenamed("window_start", "epoch_s")
    return alerts_df.unionByName(late_quotes_df, allowMissingColumns=True)
