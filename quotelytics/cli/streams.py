"""Streaming subcommands. Rerunning one with the same ``--folder`` resumes from its checkpoints."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quotelytics.cli.command import (
    ARCHIVE_OPTION,
    PAGES_OPTION,
    QUOTES_OPTION,
    TOPIC_OPTION,
    Command,
    optional,
    required,
)
from quotelytics.rules import (
    DISORDER_TOLERANCE_S,
    FAST_CHANGE,
    LEADERBOARD_SIZE,
    TREND,
    AlertScope,
    FastChangeRule,
    TrendRule,
)
from quotelytics.schema import (
    QUOTE_FIELDS,
    QUOTE_HISTORY_SCHEMA,
    QUOTE_PAGES_SCHEMA,
    RAW_MESSAGES_SCHEMA,
    WATCHLIST_SCHEMA,
)
from quotelytics.sources.archive import stream_lines
from quotelytics.sources.tables import BatchTable, Table, file_stream
from quotelytics.sources.topics import KafkaTopic, open_topic
from quotelytics.streaming import (
    applications,
    delivery,
    heavy_stocks,
    intake,
    late_quotes,
    live_tables,
    trends,
    turnover,
    windowed,
)
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.breakouts import start_breakout_alerts
from quotelytics.streaming.windowed import Watermark

# Outputs that `derive` can maintain from the decoded quotes, without and with a watermark.
_PLAIN_OUTPUTS = {
    "quotes": intake.start_quote_table,
    "latest_quotes": live_tables.start_latest_quotes,
    "message_counts": heavy_stocks.start_message_counts,
    "turnover_increments": turnover.start_increments,
    "legacy_turnover": turnover.start_legacy_turnover,
    "confirmed_trends": trends.start_confirmed_trends,
}
_WATERMARKED_OUTPUTS = {
    "minute_bars": windowed.start_minute_bars,
    "quote_spells": windowed.start_quote_spells,
    "late_quotes": late_quotes.start_side_output,
    "legacy_fast_change": windowed.start_legacy_fast_change_alerts,
}


def relay(spark: SparkSession, args: Namespace) -> None:
    """Relay the raw topic to the quote topic, wrapping each record in an envelope."""
    with _create_app(spark, args) as app:
        intake.start_relay(app, _read_raw_records(spark, args), open_topic(args.topic))


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the fast-change, trend and turnover analyses over the quote topic."""
    settings = applications.MonitorSettings(
        watermark=Watermark(args.tolerance, args.final_offset),
        fast_change=_build_fast_change_rule(args),
        trend=TrendRule(args.trend_moves, args.trend_threshold),
        leaderboard_size=args.leaderboard_size,
        scope=AlertScope(args.key, tuple(set(QUOTE_FIELDS) - set(args.may_lack or ()))),
        stocks=tuple(args.stocks or ()),
    )
    with _create_app(spark, args) as app:
        outputs = applications.start_monitor(
            app, _read_messages(app, args), args.analyses, settings
        )
        _start_sinks(app, outputs.values(), args)


def live_feed(spark: SparkSession, args: Namespace) -> None:
    """Deliver fast-change alerts, routing quotes beyond the lateness tolerance to a side output."""
    with _create_app(spark, args) as app:
        alerts, _ = applications.start_live_feed(
            app,
            _read_messages(app, args),
            args.tolerance,
            _build_fast_change_rule(args),
        )
        _start_sinks(app, [alerts], args)


def raw_alerts(spark: SparkSession, args: Namespace) -> None:
    """Run the relay and the fast-change analysis as one application."""
    with _create_app(spark, args) as app:
        alerts = applications.start_alerts_from_raw_topic(
            app,
            _read_raw_records(spark, args),
            Watermark(args.tolerance),
            _build_fast_change_rule(args),
        )
        _start_sinks(app, [alerts], args)


def derive(spark: SparkSession, args: Namespace) -> None:
    """Maintain tables that are derived from the quote topic."""
    watermark = Watermark(args.tolerance, args.final_offset)
    with _create_app(spark, args) as app:
        quotes = intake.decode(app, _read_messages(app, args))
        for output in args.outputs:
            if output in _PLAIN_OUTPUTS:
                _PLAIN_OUTPUTS[output](app, quotes)
            else:
                _WATERMARKED_OUTPUTS[output](app, quotes, watermark)


def drop_repeats(spark: SparkSession, args: Namespace) -> None:
    """Write the quote topic's messages, dropping duplicates redelivered by the relay."""
    with _create_app(spark, args) as app:
        intake.start_deduplication(app, _read_messages(app, args))


def breakouts(spark: SparkSession, args: Namespace) -> None:
    """Alert when a watchlist stock breaks out of its latest historical daily price range."""
    history = spark.read.schema(QUOTE_HISTORY_SCHEMA).parquet(args.quotes)
    watchlist = spark.read.schema(WATCHLIST_SCHEMA).parquet(args.watchlist)
    with _create_app(spark, args) as app:
        quotes = intake.decode(app, _read_messages(app, args))
        _start_sinks(
            app, [start_breakout_alerts(app, quotes, history, watchlist)], args
        )


def watch_pages(spark: SparkSession, args: Namespace) -> None:
    """Archive raw responses as deduplicated CSV snapshots as they arrive."""
    with _create_app(spark, args) as app:
        raw_pages = file_stream(spark).schema(QUOTE_PAGES_SCHEMA).parquet(args.pages)
        intake.start_page_archive(app, raw_pages, args.archive)


def watch_archive(spark: SparkSession, args: Namespace) -> None:
    """Update market breadth as snapshot files arrive or are rewritten."""
    with _create_app(spark, args) as app:
        if args.files_are_final:
            live_tables.start_breadth(app, stream_lines(spark, args.archive))
        else:
            live_tables.start_archive_breadth(app, args.archive)


def _create_app(spark: SparkSession, args: Namespace) -> StreamApp:
    return StreamApp(
        spark, args.folder, catch_up=args.catch_up, interval_s=args.interval
    )


def _read_messages(app: StreamApp, args: Namespace) -> DataFrame:
    topic = open_topic(args.topic)
    if args.start == "earliest":
        return topic.read_stream(app.spark)
    return applications.subscribe_from_latest(app, topic)


def _read_raw_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.raw_topic, RAW_MESSAGES_SCHEMA).read_stream(spark)


def _build_fast_change_rule(args: Namespace) -> FastChangeRule:
    return FastChangeRule(args.window, args.slide, args.fast_threshold)


def _start_sinks(
    app: StreamApp, outputs: Iterable[Table | BatchTable], args: Namespace
) -> None:
    app.settle()
    for output in outputs:
        if args.deliver_to:
            delivery.start_delivery(app, output, args.deliver_to)
        if args.show:
            delivery.start_printing(app, output)


def _parse_kafka_topic(address: str) -> KafkaTopic:
    topic = open_topic(address)
    if not isinstance(topic, KafkaTopic):
        raise ArgumentTypeError("expected kafka://host:port/name")
    return topic


_APP_OPTIONS = (
    required("--folder", "folder for the outputs and the saved progress"),
    optional("--catch-up", "process what is available, then end", action="store_true"),
    optional(
        "--interval",
        "seconds between micro-batches",
        type=int,
        default=FAST_CHANGE.slide_s,
    ),
)
_QUOTE_TOPIC_OPTIONS = (
    TOPIC_OPTION,
    optional(
        "--start",
        "offset of a first run",
        choices=("newest", "earliest"),
        default="newest",
    ),
)
_RAW_TOPIC_OPTION = required(
    "--raw-topic", "raw topic: kafka://host:port/name, or a folder"
)
_TOLERANCE_OPTION = optional(
    "--tolerance", "seconds of disorder", type=int, default=DISORDER_TOLERANCE_S
)
_FINAL_OFFSET_OPTION = optional(
    "--final-offset", "last quote analysed; it closes all windows", type=int
)
_FAST_CHANGE_OPTIONS = (
    optional("--window", "seconds per window", type=int, default=FAST_CHANGE.window_s),
    optional(
        "--slide", "seconds between windows", type=int, default=FAST_CHANGE.slide_s
    ),
    optional(
        "--fast-threshold", "percent", type=float, default=FAST_CHANGE.threshold_pct
    ),
)
_DELIVERY_OPTIONS = (
    optional(
        "--deliver-to",
        "also send results to kafka://host:port/name",
        type=_parse_kafka_topic,
    ),
    optional("--show", "also print results", action="store_true"),
)
_MONITOR_OPTIONS = (
    optional(
        "--analyses",
        "which to run",
        nargs="+",
        choices=applications.ANALYSES,
        default=applications.ANALYSES,
    ),
    optional(
        "--trend-moves",
        "moves a streak must exceed",
        type=int,
        default=TREND.warn_count,
    ),
    optional("--trend-threshold", "percent", type=float, default=TREND.threshold_pct),
    optional("--leaderboard-size", "places", type=int, default=LEADERBOARD_SIZE),
    optional(
        "--key", "what identifies a stock", choices=("name", "code"), default="name"
    ),
    optional(
        "--may-lack", "fields that a quote may lack", nargs="+", choices=QUOTE_FIELDS
    ),
    optional("--stocks", "analyse only these stock names", nargs="+", metavar="NAME"),
)
_OUTPUTS_OPTION = required(
    "--outputs",
    "any of: %(choices)s",
    nargs="+",
    choices=[*_PLAIN_OUTPUTS, *_WATERMARKED_OUTPUTS],
    metavar="OUTPUT",
)
_WATCHLIST_OPTION = required("--watchlist", "Parquet files of followed names")
_FINAL_FILES_OPTION = optional(
    "--files-are-final",
    "no snapshot is ever rewritten, so read each once",
    action="store_true",
)

COMMANDS = (
    Command(relay, _RAW_TOPIC_OPTION, TOPIC_OPTION, *_APP_OPTIONS),
    Command(
        monitor,
        *_QUOTE_TOPIC_OPTIONS,
        *_APP_OPTIONS,
        *_MONITOR_OPTIONS,
        *_FAST_CHANGE_OPTIONS,
        _TOLERANCE_OPTION,
        _FINAL_OFFSET_OPTION,
        *_DELIVERY_OPTIONS,
    ),
    Command(
        live_feed,
        *_QUOTE_TOPIC_OPTIONS,
        *_APP_OPTIONS,
        *_FAST_CHANGE_OPTIONS,
        _TOLERANCE_OPTION,
        *_DELIVERY_OPTIONS,
    ),
    Command(
        raw_alerts,
        _RAW_TOPIC_OPTION,
        *_APP_OPTIONS,
        *_FAST_CHANGE_OPTIONS,
        _TOLERANCE_OPTION,
        *_DELIVERY_OPTIONS,
    ),
    Command(
        derive,
        *_QUOTE_TOPIC_OPTIONS,
        *_APP_OPTIONS,
        _OUTPUTS_OPTION,
        _TOLERANCE_OPTION,
        _FINAL_OFFSET_OPTION,
    ),
    Command(drop_repeats, *_QUOTE_TOPIC_OPTIONS, *_APP_OPTIONS),
    Command(
        breakouts,
        *_QUOTE_TOPIC_OPTIONS,
        *_APP_OPTIONS,
        QUOTES_OPTION,
        _WATCHLIST_OPTION,
        *_DELIVERY_OPTIONS,
    ),
    Command(watch_pages, PAGES_OPTION, ARCHIVE_OPTION, *_APP_OPTIONS),
    Command(watch_archive, ARCHIVE_OPTION, *_APP_OPTIONS, _FINAL_FILES_OPTION),
)
