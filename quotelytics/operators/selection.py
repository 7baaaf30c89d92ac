"""Filters that select the input quotes for each analysis."""

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import is_before, local_time, trade_date
from quotelytics.functions.numbers import is_finite
from quotelytics.rules import AFTERNOON_END, AFTERNOON_START, MORNING_END, AlertScope
from quotelytics.schema import QUOTE_FIELDS, QUOTE_TYPES


@cache
def has(*fields: str) -> Column:
    """Check that no field is null, an empty string, a non-finite number or a zero timestamp."""
    return reduce(operator.and_, map(_is_present, fields))


def _is_present(field: str) -> Column:
    value = F.col(field)
    if field == "epoch_s":
        return value.isNotNull() & (value != 0)
    if QUOTE_TYPES[field] == "string":
        return value.isNotNull() & (value != "")
    if QUOTE_TYPES[field] == "double":
        return value.isNotNull() & is_finite(value)
    return value.isNotNull()


def dated_quotes(quotes: DataFrame, *required_fields: str) -> DataFrame:
    """Keep quotes with a known timestamp and all ``required_fields``, and add ``trade_date``."""
    dated = quotes.withColumn("trade_date", trade_date(F.col("epoch_s")))
    # Joins on the date would infer this null filter on one side only, preventing shuffle reuse.
    return dated.where(
        has("epoch_s", *required_fields) & F.col("trade_date").isNotNull()
    )


def complete_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with no missing fields. By default, the alert analyses use only these."""
    return dated_quotes(quotes, *QUOTE_FIELDS)


def filter_by_scope(quotes: DataFrame, scope: AlertScope) -> DataFrame:
    """Keep quotes that have the fields required by ``scope``."""
    return dated_quotes(quotes, *scope.needed)


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a code, a known timestamp and a positive price, for price statistics."""
    return dated_quotes(quotes, "code", "price").where(F.col("price") > 0)


def filter_by_watchlist(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep quotes whose name exactly matches a watchlist entry. Supports streaming input."""
    names = watchlist.where(has("name")).select("name")
    return quotes.join(names, "name", "left_semi").select(*quotes.columns)


def filter_trading_hours(quotes: DataFrame) -> DataFrame:
    """Keep quotes within collection hours, and add ``local_time`` and ``session_name``."""
    epoch_s = F.col("epoch_s")
    is_afternoon = ~is_before(epoch_s, AFTERNOON_START) & is_before(
        epoch_s, AFTERNOON_END
    )
    session = F.when(is_before(epoch_s, MORNING_END), "morning").when(
        is_afternoon, "afternoon"
    )
    return (
        dated_quotes(quotes)
        .withColumns({"local_time": local_time(epoch_s), "session_name": session})
        .where(F.col("session_name").isNotNull())
    )
