"""Archived snapshots: one file of quote lines per trade date and crawl round."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.text import remove_line_breaks
from quotelytics.operators.lines import (
    filter_valid,
    is_simple_valid_line,
    parse_lines,
    filter_rejected,
)

# Sort keys for a day's lines: write order and event-time order.
FILE_ORDER = ("round_no", "line_no")
TIME_ORDER = ("epoch_s", *FILE_ORDER)

_SNAPSHOT_PATH_PATTERN = (
    r"\A((?!0000)\d{4}-\d{2}-\d{2})/stock_\1_[1-9]\d{0,17}th\.txt\z"
)


def filter_by_date(lines: DataFrame, trade_date: date | None) -> DataFrame:
    """Keep lines from the ``trade_date`` folder, or all lines if no date is given."""
    if trade_date is None:
        return lines
    return lines.where(F.col("file_path").startswith(f"{trade_date.isoformat()}/"))


def folder_date() -> Column:
    """Parse the date prefix of ``file_path``, returning null if it is invalid."""
    return F.substring("file_path", 1, 10).try_cast("date")


def _is_snapshot_file() -> Column:
    return F.col("file_path").rlike(_SNAPSHOT_PATH_PATTERN) & folder_date().isNotNull()


def snapshot_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from snapshot files, valid or not, and add ``trade_date`` and ``round_no``."""
    round_no = F.substring_index(F.substring_index("file_path", "_", -1), "th", 1)
    return lines.where(_is_snapshot_file()).withColumns(
        {"trade_date": folder_date(), "round_no": round_no.try_cast("bigint")}
    )


def parse_snapshot_quotes(lines: DataFrame) -> DataFrame:
    """Parse snapshot lines into typed quotes, dropping invalid lines."""
    return filter_valid(parse_lines(snapshot_lines(lines)))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that :func:`parse_snapshot_quotes` drops, with rejection reasons."""
    reason = (
        F.when(~_is_snapshot_file(), "bad_path")
        .when(remove_line_breaks(F.col("line")) == "", "blank")
        .otherwise(F.col("reason"))
    )
    candidates = lines.where(
        ~(_is_snapshot_file() & is_simple_valid_line(F.col("line")))
    )
    classified = parse_lines(candidates).withColumn("reason", reason)
    return filter_rejected(classified).select("file_path", "line_no", "reason", "line")
