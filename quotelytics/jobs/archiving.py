"""Jobs that populate the snapshot archive, load it into a typed table, and replay it to a topic."""

import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.text import market
from quotelytics.operators import envelopes, pages, snapshots
from quotelytics.operators.series import Series, with_slices
from quotelytics.operators.snapshots import FILE_ORDER
from quotelytics.schema import QUOTE_FIELDS
from quotelytics.session import cached
from quotelytics.sources import archive
from quotelytics.sources.tables import Table, schema_of, write_by_date
from quotelytics.sources.topics import Topic


def ingest_pages(raw_pages: DataFrame, archive_dir: str, quarantine_dir: str) -> None:
    """Archive raw responses as deduplicated snapshots and quarantine malformed ones.

    A rerun overwrites every polling round of ``raw_pages`` in both directories, including rounds
    that now have no quotes or no rejected pages. Other rounds are left unchanged.
    """
    with cached(pages.parse_pages(raw_pages)) as parsed:
        rounds = parsed.select(*pages.ROUND_KEY).distinct()
        rejected = pages.get_rejected_pages(parsed)
        deduplicated = pages.deduplicate_round_quotes(pages.extract_quotes(parsed))
        archive.write_snapshots(deduplicated, archive_dir, replacing=rounds)

        def replace_rounds(existing: DataFrame, rounds: DataFrame) -> DataFrame:
            return rejected.unionByName(
                existing.join(rounds, list(pages.ROUND_KEY), "left_anti")
            )

        quarantine = Table(quarantine_dir, schema_of(rejected), "trade_date")
        quarantine.merge(raw_pages.sparkSession, rounds, replace_rounds)


def get_covered_dates(
    lines: DataFrame, dates: Iterable[date | str | None] = ()
) -> DataFrame:
    """Return the ``trade_date`` of each line's directory, plus ``dates`` with or without lines."""
    date_array = F.lit([str(day) for day in dates if day]).try_cast("array<date>")
    explicit_dates = lines.sparkSession.range(1).select(F.explode(date_array))
    return lines.select(snapshots.folder_date().alias("trade_date")).union(
        explicit_dates
    )


def quarantine_lines(
    lines: DataFrame, quarantine_dir: str, partition_dates: DataFrame | None = None
) -> Table:
    """Write rejected lines and their rejection reasons, partitioned by source directory date.

    A rerun overwrites ``partition_dates``, which defaults to the dates in ``lines``.
    """
    rejected = snapshots.get_rejected_lines(lines).withColumn(
        "trade_date", snapshots.folder_date()
    )
    return write_by_date(
        rejected, quarantine_dir, partition_dates or get_covered_dates(lines)
    )


def derive_by_date(
    lines: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    quarantine_dir: str,
    trade_date: date | None = None,
    archived_dates: Iterable[str] = (),
) -> Table:
    """Transform and write the quotes for one date or all dates, quarantining invalid lines.

    A rerun overwrites every covered date partition in both directories, even if it is now empty. A
    full run covers the dates in ``lines`` plus ``archived_dates``, which may have no lines.
    """
    lines = snapshots.filter_by_date(lines, trade_date)
    partition_dates = get_covered_dates(
        lines, [trade_date] if trade_date else archived_dates
    )
    quarantine_lines(lines, quarantine_dir, partition_dates)
    return write_by_date(
        transform(snapshots.parse_snapshot_quotes(lines)), output_dir, partition_dates
    )


def load_quotes(
    lines: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    trade_date: date | None = None,
    archived_dates: Iterable[str] = (),
) -> Table:
    """Load the lines for one date or all dates into a typed table, quarantining invalid lines."""

    def to_table_schema(quotes: DataFrame) -> DataFrame:
        columns = [
            "trade_date",
            *FILE_ORDER,
            market(F.col("code")).alias("market"),
            *QUOTE_FIELDS,
        ]
        # Rebalance to coalesce many small inputs into a few files per date and split skewed dates.
        return quotes.select(*columns).hint("rebalance", "trade_date")

    return derive_by_date(
        lines, to_table_schema, table_dir, quarantine_dir, trade_date, archived_dates
    )


def publish_lines(
    lines: DataFrame, topic: Topic, trade_date: date | None = None
) -> None:
    """Publish every snapshot line for one date or all dates to ``topic`` in file order.

    Lines are not validated, so a replay receives the same input as the live run. ``send_no``
    numbers each date's messages from 1.
    """
    daily_series = Series(("trade_date",), FILE_ORDER)
    snapshot_lines = snapshots.snapshot_lines(
        snapshots.filter_by_date(lines, trade_date)
    )
    numbered = daily_series.scan(
        with_slices(snapshot_lines, FILE_ORDER), send_no=daily_series.row_number()
    )
    messages = envelopes.wrap_lines(
        numbered.select("trade_date", "send_no", *FILE_ORDER, "line")
    )
    topic.send(
        messages, ["trade_date", "send_no"], delivery=f"archive-{uuid.uuid4().hex}"
    )
