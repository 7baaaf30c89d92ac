"""Sketch-based approximate aggregations for threshold calibration and feed monitoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import HOUR_S, MINUTE_S, day_start, floor_to
from quotelytics.functions.numbers import percent_change
from quotelytics.functions.text import market
from quotelytics.operators.envelopes import decode
from quotelytics.operators.selection import dated_quotes, priced_quotes
from quotelytics.operators.windows import pane_start, aggregate_sliding_windows, total
from quotelytics.rules import DISORDER_TOLERANCE_S, FAST_CHANGE, FastChangeRule

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

# 2^14 registers: at most 8 KB per sketch, with a standard error near 0.8%.
_SKETCH_LOG_REGISTERS = 14


def _percentile_map(value: Column, percentiles: Sequence[int]) -> Column:
    """Return an aggregate that maps each percentile to its estimate, using a single sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(value, fractions, _PERCENTILE_ACCURACY)
    return F.map_from_arrays(F.lit(list(percentiles)), estimates)


def estimate_window_range_percentiles(
    quotes: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rule: FastChangeRule = FAST_CHANGE,
) -> DataFrame:
    """Estimate price range percentiles per market over alert windows with at least two quotes."""
    panes = (
        priced_quotes(quotes)
        .groupBy(pane_start(rule), "code")
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count("*").alias("quotes"),
        )
    )
    range_percentiles = _percentile_map(
        percent_change(F.col("low"), F.col("high")), percentiles
    )
    return (
        aggregate_sliding_windows(
            panes, "code", rule, high=F.greatest, low=F.least, quotes=total
        )
        .where(F.col("quotes") >= 2)
        .groupBy(market(F.col("code")).alias("market"))
        .agg(F.count("*").alias("window_count"), range_percentiles.alias("ranges"))
        .select("*", F.explode("ranges").alias("percentile", "range_pct"))
        .select("market", "percentile", "window_count", "range_pct")
    )


def estimate_feed_latency(
    messages: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    tolerance_s: int = DISORDER_TOLERANCE_S,
) -> DataFrame:
    """Estimate hourly event-to-broker latency percentiles for valid quotes.

    ``slow_count`` is the number of quotes whose latency exceeds ``tolerance_s``.
    """
    latency_ms = F.unix_millis("record_ts") - F.col("epoch_s") * 1000
    return (
        decode(messages)
        .select(
            floor_to(F.col("epoch_s"), HOUR_S).alias("hour_start"),
            latency_ms.alias("delay"),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("delay") > tolerance_s * 1000).alias("slow_count"),
            _percentile_map(F.col("delay"), percentiles).alias("delays"),
        )
        .select("*", F.explode("delays").alias("percentile", "delay_ms"))
        .select("hour_start", "percentile", "message_count", "slow_count", "delay_ms")
    )


def build_minute_sketches(quotes: DataFrame) -> DataFrame:
    """Compute the exact quote count and a HyperLogLog sketch of stock codes per minute."""
    minute = floor_to(F.col("epoch_s"), MINUTE_S).alias("minute_start")
    return (
        dated_quotes(quotes, "code")
        .groupBy(minute, "trade_date")
        .agg(
            F.count("*").alias("quote_count"),
            F.hll_sketch_agg("code", _SKETCH_LOG_REGISTERS).alias("codes"),
        )
    )


def estimate_active_stocks(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to quote counts and distinct stock estimates by minute, day and overall."""
    minute = F.col("minute_start")
    periods = F.create_map(
        *(F.lit("minute"), minute),
        *(F.lit("day"), day_start(minute)),
        *(F.lit("all"), F.lit(0))
    )
    return (
        sketches.select(
            "quote_count", "codes", F.explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("stock_estimate"),
        )
    )
