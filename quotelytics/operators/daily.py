"""Daily measures per stock and market.

Each is a plain aggregation, so heavily quoted stocks are pre-aggregated per day before any shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.numbers import (
    move_sign,
    percent_change,
    percent_text,
    round_half_up,
)
from quotelytics.functions.text import market
from quotelytics.operators.measures import (
    Measure,
    aggregate,
    exact_mean,
    first,
    first_text,
    max_of,
    last,
    min_of,
    row_count,
    sum_of,
)
from quotelytics.operators.selection import dated_quotes, has, priced_quotes
from quotelytics.operators.snapshots import TIME_ORDER

# Market breadth outcomes, mapped to the sign of the last price minus the first.
OUTCOMES = {"rise": 1, "const": 0, "fall": -1}

STOCK_DAY_KEYS = ("trade_date", "code")

# Fields that a summary stores from its first and last quotes.
_OPEN_CLOSE_FIELDS = ("epoch_s", "seq", "price")


def price_measures() -> dict[str, Measure]:
    """Return the OHLC and quote count measures for a group of quotes."""
    return {
        "open_price": first("price"),
        "high": max_of("price"),
        "low": min_of("price"),
        "close_price": last("price"),
        "quote_count": row_count(),
    }


def stock_days(quotes: DataFrame, **extra_measures: Measure) -> DataFrame:
    """Aggregate the price measures and ``extra_measures`` per code and date.

    Also adds ``market`` and ``return_pct``, the open-to-close return (ignoring the previous close).
    """
    stock_days = aggregate(
        priced_quotes(quotes),
        ["code", "trade_date"],
        **price_measures(),
        **extra_measures,
    )
    return stock_days.withColumns(
        {
            "market": market(F.col("code")),
            "return_pct": percent_change(F.col("open_price"), F.col("close_price")),
        }
    )


def summarize(quotes: DataFrame) -> DataFrame:
    """Compute partial price aggregates per date and code for :func:`merge_summaries`."""
    return aggregate(
        quotes,
        STOCK_DAY_KEYS,
        **{f"first_{field}": first(field) for field in _OPEN_CLOSE_FIELDS},
        **{f"last_{field}": last(field) for field in _OPEN_CLOSE_FIELDS},
        high=max_of("price"),
        low=min_of("price"),
        price_sum=sum_of("price"),
        quote_count=row_count(),
        newest_seq=max_of("seq"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine summaries of disjoint sets of quotes into one per date and code."""

    def merge_endpoint(
        prefix: str, agg_func: Callable[[str, Column], Column]
    ) -> list[Column]:
        sort_key = F.struct(f"{prefix}_epoch_s", f"{prefix}_seq")
        return [
            agg_func(f"{prefix}_{f}", sort_key).alias(f"{prefix}_{f}")
            for f in _OPEN_CLOSE_FIELDS
        ]

    return summaries.groupBy(*STOCK_DAY_KEYS).agg(
        *merge_endpoint("first", F.min_by),
        *merge_endpoint("last", F.max_by),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("quote_count").alias("quote_count"),
        F.max("newest_seq").alias("newest_seq"),
    )


def breadth(stock_days: DataFrame, *sum_columns: str) -> DataFrame:
    """Count rising, flat and falling stocks per date and market, and sum ``sum_columns``.

    ``stock_days`` has one row per code and date, with ``open_price`` and ``close_price``.
    """
    direction = move_sign(F.col("open_price"), F.col("close_price"))
    return stock_days.groupBy("trade_date", market(F.col("code")).alias("market")).agg(
        *(
            F.count_if(direction == sign).alias(outcome)
            for outcome, sign in OUTCOMES.items()
        ),
        *(F.sum(column).alias(column) for column in sum_columns),
    )


def breadth_by_outcome(quotes: DataFrame) -> DataFrame:
    """Compute market breadth over the quote history, with one row per date, market and outcome."""
    stock_days = aggregate(
        dated_quotes(quotes, "code", "price"), STOCK_DAY_KEYS, **price_measures()
    )
    return breadth(stock_days).unpivot(
        ["trade_date", "market"], list(OUTCOMES), "outcome", "stock_count"
    )


def breadth_by_previous_close(quotes: DataFrame) -> DataFrame:
    """Count stocks per date and market by two outcomes, which can differ after an opening gap.

    ``outcome`` is measured from the day's first quote, as in the daily report. ``outcome_on_close``
    is measured from the previous close, as exchanges do; it is the sign of the last ``chg``.
    """

    def classify_change(change: Column) -> Column:
        cases = (
            F.when(F.signum(change) == sign, outcome)
            for outcome, sign in OUTCOMES.items()
        )
        return F.coalesce(*cases, F.lit("unknown"))

    return (
        stock_days(quotes, chg=last("chg", has("chg")))
        .withColumn(
            "outcome", classify_change(F.col("close_price") - F.col("open_price"))
        )
        .withColumn("outcome_on_close", classify_change(F.col("chg")))
        .groupBy("trade_date", "market", "outcome", "outcome_on_close")
        .agg(F.count("*").alias("stock_count"))
    )


def market_report(archived: DataFrame) -> DataFrame:
    """Compute the market breadth and line count of archived quotes per date and market."""
    quotes_with_code = archived.where(F.col("code").isNotNull())
    stock_days = aggregate(
        quotes_with_code, STOCK_DAY_KEYS, TIME_ORDER, **price_measures()
    )
    return breadth(
        stock_days.withColumnRenamed("quote_count", "line_count"), "line_count"
    )


def stock_report(archived: DataFrame) -> DataFrame:
    """Compute average price, high, low and return of archived quotes per date and stock name."""
    stock_days = aggregate(
        archived.where(F.col("name").isNotNull()),
        ["trade_date", "name"],
        TIME_ORDER,
        code=first_text("code"),
        avg_price=exact_mean(F.col("price")),
        **price_measures(),
    )
    return_pct = percent_change(F.col("open_price"), F.col("close_price"))
    return (
        stock_days.withColumn("return_pct", round_half_up(return_pct, 3))
        .withColumn("return_text", percent_text(F.col("return_pct")))
        .drop("open_price", "close_price", "quote_count")
    )
