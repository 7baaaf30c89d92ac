"""Price bars and per-stock statistics over the quote history.

Window functions run over slices or over bars, whose count per stock is bounded by the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.clock import MINUTE_S, floor_to
from quotelytics.functions.numbers import percent_change, percent_of
from quotelytics.operators.daily import STOCK_DAY_KEYS, price_measures, stock_days
from quotelytics.operators.measures import Measure, aggregate, max_of, last
from quotelytics.operators.selection import has, priced_quotes
from quotelytics.operators.series import Series, earlier, cumulative_frame, with_slices

_STOCK_DAY_SERIES = Series(STOCK_DAY_KEYS)

# The largest double underflows to 0 after this many halvings, so older terms can be ignored.
_HALVINGS_TO_ZERO = 2100
_SMOOTHING_BLOCK = 768


def bar_measures(sort_key: Column) -> list[Column]:
    """Return the OHLC and quote count aggregates, with quotes ordered by ``sort_key``.

    Equivalent to ``price_measures`` in a single aggregation, for streams and sorted input.
    """
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("quote_count"),
    ]


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Build one OHLC bar per code and date, with traded volume, VWAP and overnight gap."""
    has_totals = has("volume", "amount")
    bars = stock_days(
        quotes, volume=last("volume", has_totals), amount=last("amount", has_totals)
    )
    stock_window = Window.partitionBy("code").orderBy("trade_date")
    return (
        bars.drop("quote_count", "market", "return_pct")
        .withColumn(
            "vwap", F.when(F.col("volume") > 0, F.try_divide("amount", "volume"))
        )
        .withColumn("previous_close", F.lag("close_price").over(stock_window))
        .withColumn(
            "gap_pct", percent_change(F.col("previous_close"), F.col("open_price"))
        )
    )


def aggregate_stock_minutes(quotes: DataFrame, **extra_measures: Measure) -> DataFrame:
    """Aggregate the price measures and ``extra_measures`` per date, code and ``minute_start``."""
    bucketed = priced_quotes(quotes).withColumn(
        "minute_start", floor_to(F.col("epoch_s"), MINUTE_S)
    )
    return aggregate(
        bucketed,
        [*STOCK_DAY_KEYS, "minute_start"],
        **price_measures(),
        **extra_measures,
    )


def minute_bars(quotes: DataFrame) -> DataFrame:
    """Build one OHLC bar per code and minute, with the volume traded in that minute.

    Volume is cumulative but sometimes decreases, so deltas use the day's running maximum.
    """
    bars = aggregate_stock_minutes(quotes, level=max_of(F.greatest("volume", F.lit(0))))
    day_window = Window.partitionBy(*STOCK_DAY_KEYS).orderBy("minute_start")
    previous_max = F.coalesce(F.max("level").over(earlier(day_window)), F.lit(0))
    traded_volume = F.greatest(F.col("level") - previous_max, F.lit(0))
    return bars.withColumn("traded_volume", traded_volume).drop("trade_date", "level")


def rolling_stats(quotes: DataFrame, days: int = 5) -> DataFrame:
    """Compute average close, high, low and return over each code's last ``days`` quoted dates."""
    window = Window.partitionBy("code").orderBy("trade_date").rowsBetween(1 - days, 0)
    return stock_days(quotes).select(
        "code",
        "trade_date",
        F.count("*").over(window).cast("int").alias("day_count"),
        "close_price",
        F.avg("close_price").over(window).alias("avg_close"),
        F.max("high").over(window).alias("high"),
        F.min("low").over(window).alias("low"),
        percent_change(F.first("open_price").over(window), F.col("close_price")).alias(
            "return_pct"
        ),
    )


def _partition_day_slices(quotes: DataFrame) -> DataFrame:
    return _STOCK_DAY_SERIES.distribute(priced_quotes(with_slices(quotes)))


def intraday_risk(quotes: DataFrame) -> DataFrame:
    """Compute realized volatility, maximum drawdown and maximum run-up per code and date.

    Each slice is aggregated independently. A drawdown across slices runs from an earlier slice's
    high to a later slice's low, so it can be derived from the slice summaries, as can a run-up.
    """

    def squared_log_return(previous: Column, current: Column) -> Column:
        return F.coalesce(F.log(current / previous) ** 2, F.lit(0.0))

    def drawdown(peak: Column, price: Column) -> Column:
        return percent_of(peak - price, peak)

    price = F.col("price")
    within_slice = _STOCK_DAY_SERIES.inside
    across_slices = _STOCK_DAY_SERIES.across
    quote_metrics = _partition_day_slices(quotes).withColumns(
        {
            "variance": squared_log_return(F.lag(price).over(within_slice), price),
            "fall": drawdown(F.max(price).over(cumulative_frame(within_slice)), price),
            "rise": percent_change(
                F.min(price).over(cumulative_frame(within_slice)), price
            ),
        }
    )
    slice_summaries = quote_metrics.groupBy(*_STOCK_DAY_SERIES.slice_keys).agg(
        *bar_measures(_STOCK_DAY_SERIES.position),
        F.sum("variance").alias("variance"),
        F.max("fall").alias("fall"),
        F.max("rise").alias("rise"),
    )
    boundary_variance = squared_log_return(
        F.lag("close_price").over(across_slices), F.col("open_price")
    )
    cross_slice_drawdown = drawdown(
        F.max("high").over(earlier(across_slices)), F.col("low")
    )
    cross_slice_runup = percent_change(
        F.min("low").over(earlier(across_slices)), F.col("high")
    )
    return (
        slice_summaries.withColumns(
            {
                "variance": F.col("variance") + boundary_variance,
                "fall": F.greatest("fall", cross_slice_drawdown),
                "rise": F.greatest("rise", cross_slice_runup),
            }
        )
        .groupBy("code", "trade_date")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            (F.sqrt(F.sum("variance")) * 100).alias("volatility_pct"),
            F.max("fall").alias("max_drawdown_pct"),
            F.max("rise").alias("max_runup_pct"),
        )
    )


def smoothed_prices(quotes: DataFrame) -> DataFrame:
    """Exponentially smooth prices per code and date: ``(price + previous smoothed) / 2``.

    The result is computed as the price plus a deviation, which accumulates each price change and
    halves with each quote. A slice therefore needs only one carry-over value from earlier slices,
    which follows the same recurrence. A constant price is preserved exactly.
    """
    price = F.col("price")
    step = F.col("step")
    boundary_delta = F.col("entry")
    quote_terms = _partition_day_slices(quotes).withColumns(
        {
            "step": F.row_number().over(_STOCK_DAY_SERIES.inside),
            "term": F.zeroifnull(F.lag(price).over(_STOCK_DAY_SERIES.inside) - price)
            / 2,
        }
    )
    remaining_steps = (
        F.count("*").over(Window.partitionBy(*_STOCK_DAY_SERIES.slice_keys)) - step
    )
    slice_summaries = (
        quote_terms.withColumn("left_at_end", _halve(F.col("term"), remaining_steps))
        .groupBy(*_STOCK_DAY_SERIES.slice_keys)
        .agg(
            F.count("*").alias("size"),
            F.sum("left_at_end").alias("left_at_end"),
            F.min_by(price, step).alias("opening"),
            F.max_by(price, step).alias("closing"),
        )
        .withColumn(
            "step", F.sum("size").over(cumulative_frame(_STOCK_DAY_SERIES.across))
        )
        .withColumn(
            "entry",
            F.zeroifnull(
                F.lag("closing").over(_STOCK_DAY_SERIES.across) - F.col("opening")
            ),
        )
        .withColumn(
            "term", F.col("left_at_end") + _halve(boundary_delta, F.col("size"))
        )
    )
    initial_deviation = (
        F.lag("faded", default=0.0).over(_STOCK_DAY_SERIES.across) + boundary_delta
    )
    carry_over = _with_decayed_sum(slice_summaries, _STOCK_DAY_SERIES.keys).select(
        *_STOCK_DAY_SERIES.slice_keys, initial_deviation.alias("inherited")
    )
    deviation = F.col("faded") + _halve(F.col("inherited"), step)
    return (
        _with_decayed_sum(quote_terms, _STOCK_DAY_SERIES.slice_keys)
        .join(carry_over, _STOCK_DAY_SERIES.slice_keys, "left")
        .select(
            "seq", "code", "trade_date", price, (price + deviation).alias("smoothed")
        )
    )


def _with_decayed_sum(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``faded``: the running sum of ``term``, with each term halved per elapsed ``step``.

    Within a block of steps, this is a running sum with doubling weights. The weights end at 1 for
    large terms and start at 1 for small ones, to avoid overflow and underflow. Each block also
    carries over the decayed totals of the preceding blocks.
    """
    step = F.col("step")
    block = F.col("block")
    term = F.col("term")
    key_window = Window.partitionBy(*keys).orderBy(block, step)
    block_window = cumulative_frame(Window.partitionBy(*keys, block).orderBy(step))
    block_offset = step % _SMOOTHING_BLOCK

    def decayed_sum(condition: Column, weight: Column) -> Column:
        return (
            F.zeroifnull(F.sum(F.when(condition, term * weight)).over(block_window))
            / weight
        )

    large_sum = decayed_sum(
        F.abs(term) >= 1, F.pow(2.0, block_offset - _SMOOTHING_BLOCK)
    )
    small_sum = decayed_sum(F.abs(term) < 1, F.pow(2.0, block_offset))
    block_end = F.when(F.lead(block).over(key_window) != block, F.struct("step", "own"))
    previous_block_ends = {
        f"end_{lag}": F.expr(f"lag(block_end, {lag}) IGNORE NULLS").over(key_window)
        for lag in range(1, _HALVINGS_TO_ZERO // _SMOOTHING_BLOCK + 2)
    }
    carry_over = sum(
        F.coalesce(_halve(F.col(f"{end}.own"), step - F.col(f"{end}.step")), F.lit(0.0))
        for end in previous_block_ends
    )
    return (
        df.withColumn("block", F.floor(step / _SMOOTHING_BLOCK))
        .withColumn("own", large_sum + small_sum)
        .withColumn("block_end", block_end)
        .withColumns(previous_block_ends)
        .withColumn("faded", F.col("own") + carry_over)
    )


def _halve(value: Column, exponent: Column) -> Column:
    """Return ``value * 0.5 ** exponent``, using three factors to avoid premature underflow."""
    third = F.floor(exponent / 3)
    return (
        value * F.pow(0.5, third) * F.pow(0.5, third) * F.pow(0.5, exponent - 2 * third)
    )
