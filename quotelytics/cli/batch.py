"""Subcommands that run a batch job."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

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
from quotelytics.jobs import archiving, reports, upkeep
from quotelytics.operators.history import SOURCES
from quotelytics.plans.catalog import named_queries
from quotelytics.schema import QUOTE_HISTORY_SCHEMA, QUOTE_PAGES_SCHEMA
from quotelytics.sources.archive import list_archived_dates, read_lines
from quotelytics.sources.tables import Table
from quotelytics.sources.topics import open_topic


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Archive raw responses as deduplicated CSV snapshots."""
    raw_pages = spark.read.schema(QUOTE_PAGES_SCHEMA).parquet(args.pages)
    if args.report:
        reports.ingest_and_report(raw_pages, args.archive, args.report, args.quarantine)
    else:
        archiving.ingest_pages(raw_pages, args.archive, args.quarantine)


def market_report(spark: SparkSession, args: Namespace) -> None:
    """Publish each market's daily counts of rising, flat and falling stocks."""
    report = _run_archive_job(spark, args, reports.publish_market_report)
    report.read(spark).orderBy("trade_date", "market", ascending=[False, True]).show()


def stock_report(spark: SparkSession, args: Namespace) -> None:
    """Publish each stock's daily average, high, low and return."""
    _run_archive_job(spark, args, reports.publish_stock_report)


def load_archive(spark: SparkSession, args: Namespace) -> None:
    """Load the archive's text files into a typed table partitioned by trade date."""
    _run_archive_job(spark, args, archiving.load_quotes)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replay archived lines to the quote topic so the streaming analyses can reprocess them."""
    lines = _read_archive_lines(spark, args)
    archiving.publish_lines(lines, open_topic(args.topic), args.date)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all quotes to a new directory, globally sorted by time."""
    upkeep.export_by_time(_read_quotes(spark, args), args.output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each run of consecutive unchanged quotes into one row."""
    upkeep.compact_history(_read_quotes(spark, args), args.output)


def update_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental batch of quotes into the per-stock daily summary."""
    upkeep.merge_into_summary(_read_quotes(spark, args), args.output)


def merge_source(spark: SparkSession, args: Namespace) -> None:
    """Upsert one source's quotes into the merged table, keyed by stock and second."""
    upkeep.merge_source(_read_quotes(spark, args), args.source, args.output)


def queries(_: SparkSession, __: Namespace) -> None:
    """List the named queries with their descriptions."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name:32} {query_fn.__doc__.splitlines()[0]}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _run_archive_job(
    spark: SparkSession, args: Namespace, job: Callable[..., Table]
) -> Table:
    dates = () if args.date else list_archived_dates(spark, args.archive)
    return job(
        _read_archive_lines(spark, args), args.output, args.quarantine, args.date, dates
    )


def _read_archive_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_lines(spark, args.archive, [args.date] if args.date else None)


def _read_quotes(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(QUOTE_HISTORY_SCHEMA).parquet(args.quotes)


_DATE_OPTION = optional(
    "--date", "one trade date, yyyy-mm-dd; all if omitted", type=date.fromisoformat
)
_OUTPUT_OPTION = required("--output", "folder of the table to write")
_QUARANTINE_OPTION = required("--quarantine", "folder for input that cannot be read")

COMMANDS = (
    Command(
        ingest,
        PAGES_OPTION,
        ARCHIVE_OPTION,
        _QUARANTINE_OPTION,
        optional("--report", "also publish the market report to this folder"),
    ),
    Command(
        market_report, ARCHIVE_OPTION, _OUTPUT_OPTION, _QUARANTINE_OPTION, _DATE_OPTION
    ),
    Command(
        stock_report, ARCHIVE_OPTION, _OUTPUT_OPTION, _QUARANTINE_OPTION, _DATE_OPTION
    ),
    Command(
        load_archive, ARCHIVE_OPTION, _OUTPUT_OPTION, _QUARANTINE_OPTION, _DATE_OPTION
    ),
    Command(publish, ARCHIVE_OPTION, TOPIC_OPTION, _DATE_OPTION),
    Command(export, QUOTES_OPTION, _OUTPUT_OPTION),
    Command(compact, QUOTES_OPTION, _OUTPUT_OPTION),
    Command(update_summary, QUOTES_OPTION, _OUTPUT_OPTION),
    Command(
        merge_source,
        QUOTES_OPTION,
        _OUTPUT_OPTION,
        required("--source", "their origin", choices=SOURCES),
    ),
    Command(queries),
    Command(
        query,
        required(
            "--name", "see `queries`", choices=sorted(named_queries()), metavar="NAME"
        ),
        required("--data", "folder with the input tables"),
        optional(
            "--output", "new folder for the result; its first rows are shown if omitted"
        ),
    ),
)
