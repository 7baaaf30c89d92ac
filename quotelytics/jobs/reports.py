"""Daily batch reports, partitioned by date. A rerun overwrites the partitions it covers."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions import clock
from quotelytics.jobs.archiving import derive_by_date, ingest_pages
from quotelytics.operators import daily, snapshots
from quotelytics.sources import archive
from quotelytics.sources.tables import Table, write_by_date


def publish_market_report(
    lines: DataFrame,
    report_dir: str,
    quarantine_dir: str,
    trade_date: date | None = None,
    archived_dates: Iterable[str] = (),
) -> Table:
    """Publish counts of rising, flat and falling stocks per market for one date or all dates."""
    build_report = daily.market_report
    return derive_by_date(
        lines, build_report, report_dir, quarantine_dir, trade_date, archived_dates
    )


def publish_stock_report(
    lines: DataFrame,
    report_dir: str,
    quarantine_dir: str,
    trade_date: date | None = None,
    archived_dates: Iterable[str] = (),
) -> Table:
    """Publish each stock's average, high, low and return for one date or all dates."""
    build_report = daily.stock_report
    return derive_by_date(
        lines, build_report, report_dir, quarantine_dir, trade_date, archived_dates
    )


def ingest_and_report(
    raw_pages: DataFrame, archive_dir: str, report_dir: str, quarantine_dir: str
) -> Table:
    """Archive raw responses, then publish the market report for their dates from the archive."""
    ingest_pages(raw_pages, archive_dir, quarantine_dir)
    partition_dates = raw_pages.select(
        clock.trade_date(F.col("epoch_s")).alias("trade_date")
    ).distinct()
    dates = [day for (day,) in partition_dates.collect()]
    quotes = snapshots.parse_snapshot_quotes(
        archive.read_lines(raw_pages.sparkSession, archive_dir, dates)
    )
    return write_by_date(daily.market_report(quotes), report_dir, partition_dates)
