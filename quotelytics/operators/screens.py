"""Stock screen backtests: rank stocks by a factor each day and measure next-day returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.numbers import is_finite, percent_change
from quotelytics.operators.daily import STOCK_DAY_KEYS
from quotelytics.operators.measures import aggregate, last
from quotelytics.operators.selection import priced_quotes
from quotelytics.operators.series import cumulative_frame
from quotelytics.session import materialize

QUINTILES = 5
_REPORTED_SCREENS = ("dividend_yield", "market_cap", "ytd_pct")


def compute_quintile_returns(quotes: DataFrame) -> DataFrame:
    """Compute the mean forward return and cumulative ``growth`` per screen, date and quintile.

    Stocks are ranked in ascending order of the factor value on their last quote of the day, then by
    code. Stocks without a finite value are excluded from that screen. Returns run to the close of
    the market's next trade date, and are 0 for stocks not quoted then. The last date is omitted.

    Quotes are first aggregated to daily closes, so each window partition has at most one row per
    stock or date.
    """
    factors = {
        "earnings_yield": F.try_divide(F.lit(1.0), "pe_ttm"),
        **{screen: F.col(screen) for screen in _REPORTED_SCREENS},
    }
    screens = (
        F.struct(F.lit(key).alias("screen"), factors[key].alias("value"))
        for key in factors
    )
    screen_window = Window.partitionBy("screen", "trade_date")
    rank = (
        F.row_number().over(screen_window.orderBy("value", "code")).cast("bigint") - 1
    )
    quintile = (
        F.call_function("div", QUINTILES * rank, F.count("*").over(screen_window)) + 1
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("screen", "quintile").orderBy("trade_date")
    )
    return (
        _closes_with_returns(quotes)
        .select(*STOCK_DAY_KEYS, "return_pct", F.inline(F.array(*screens)))
        .where(is_finite(F.col("value")))
        .withColumn("quintile", quintile.cast("int"))
        .groupBy("screen", "trade_date", "quintile")
        .agg(F.count("*").alias("stock_count"), F.avg("return_pct").alias("return_pct"))
        .withColumn(
            "growth", F.product(1 + F.col("return_pct") / 100).over(cumulative_window)
        )
    )


def _closes_with_returns(quotes: DataFrame) -> DataFrame:
    measures = {field: last(field) for field in ("price", "pe_ttm", *_REPORTED_SCREENS)}
    closes = materialize(
        aggregate(priced_quotes(quotes), STOCK_DAY_KEYS, **measures), "closes"
    )
    next_date = F.lead("trade_date").over(Window.orderBy("trade_date"))
    calendar = (
        closes.select("trade_date")
        .distinct()
        .withColumn("next_date", next_date)
        .dropna()
    )
    stock_window = Window.partitionBy("code").orderBy("trade_date")
    next_close = F.lead(F.struct("trade_date", "price")).over(stock_window)
    has_next_day_close = F.col("next_close.trade_date") == F.col("next_date")
    forward_return = percent_change(F.col("price"), F.col("next_close.price"))
    return (
        closes.withColumn("next_close", next_close)
        # Safe to broadcast: the calendar has only one row per trade date.
        .join(F.broadcast(calendar), "trade_date").withColumn(
            "return_pct", F.when(has_next_day_close, forward_return).otherwise(0.0)
        )
    )
