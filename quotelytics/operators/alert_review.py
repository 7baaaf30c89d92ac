"""Backtest alert rules on historical quotes to assess the impact of configuration changes.

These operators show which alerts other settings would have raised, and which alerts are noise from
market-wide moves or price spikes.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import trade_date
from quotelytics.functions.numbers import percent_change, percent_of
from quotelytics.functions.text import market
from quotelytics.operators.fast_change import (
    fast_changes,
    is_fast_change,
    aggregate_price_panes,
    merge_panes_into_windows,
    with_price_change,
)
from quotelytics.operators.selection import complete_quotes
from quotelytics.operators.series import SLICE, Series, with_slices
from quotelytics.operators.trend import trend_alerts
from quotelytics.operators.turnover import NAME_DATE_KEY
from quotelytics.rules import FAST_CHANGE, AlertScope, FastChangeRule
from quotelytics.session import materialize

_STATES = ("rise", "fall")


def compare_alert_scopes(quotes: DataFrame, proposed_scope: AlertScope) -> DataFrame:
    """Count alerts under the default and proposed scopes for each stock with at least one alert."""
    runs = {
        "fast_changes": fast_changes(quotes),
        "proposed_fast_changes": fast_changes(quotes, scope=proposed_scope),
        "trend_alerts": trend_alerts(quotes),
        "proposed_trend_alerts": trend_alerts(quotes, scope=proposed_scope),
    }
    tagged_dfs = (
        df.select(proposed_scope.key, F.lit(run).alias("run"))
        for run, df in runs.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(proposed_scope.key)
        .agg(*(F.count_if(F.col("run") == run).alias(run) for run in runs))
    )


def direction_agreement(quotes: DataFrame) -> DataFrame:
    """Count alerting windows by date, ``state`` and ``legacy_state``.

    The legacy direction is derived from the market cap at the high and at the low. A window that
    alerts under only one method has the state ``none`` for the other.
    """
    # Price ties are broken by time, so the legacy extremes also record which occurred later.
    windows = merge_panes_into_windows(
        aggregate_price_panes(quotes, direction_by="market_cap")
    )
    alert_state = F.when(is_fast_change(), F.col("state"))
    legacy_windows = with_price_change(windows).withColumn("legacy_state", alert_state)
    return (
        with_price_change(legacy_windows, later_by="tie")
        .withColumn("state", alert_state)
        .dropna("all", subset=["state", "legacy_state"])
        .fillna("none", ["state", "legacy_state"])
        .groupBy(
            trade_date(F.col("window_start")).alias("trade_date"),
            "state",
            "legacy_state",
        )
        .agg(F.count("*").alias("window_count"))
    )


def sweep_fast_change_thresholds(
    quotes: DataFrame,
    thresholds_bps: Sequence[int] = (10, 25, 50, 100, 200),
    rule: FastChangeRule = FAST_CHANGE,
) -> DataFrame:
    """Count rise alerts, fall alerts and alerting stock names per threshold in a single pass."""
    min_threshold_rule = replace(rule, threshold_pct=min(thresholds_bps) / 100)
    counts = {
        f"{state}_{bps}": F.count_if(
            (F.col("state") == state) & (F.col("rate") > bps / 100)
        )
        for bps in thresholds_bps
        for state in _STATES
    }

    def summarize_threshold(bps: int) -> Column:
        rises, falls = (F.col(f"{state}_{bps}") for state in _STATES)
        return F.struct(
            F.lit(bps).alias("basis_points"),
            F.zeroifnull(F.sum(rises)).alias("rise_count"),
            F.zeroifnull(F.sum(falls)).alias("fall_count"),
            F.count_if(rises + falls > 0).alias("name_count"),
        )

    return (
        fast_changes(quotes, min_threshold_rule)
        .groupBy("name")
        .agg(*(count.alias(col_name) for col_name, count in counts.items()))
        .agg(F.array(*map(summarize_threshold, thresholds_bps)).alias("thresholds"))
        .select(F.inline("thresholds"))
    )


def market_wide_moves(
    quotes: DataFrame,
    min_stocks: int = 3,
    min_fraction: float = 0.2,
    rule: FastChangeRule = FAST_CHANGE,
) -> DataFrame:
    """Find windows in which many stocks in one market alert in the same direction.

    At least ``min_stocks`` and at least ``min_fraction`` of the market's stocks must alert. The
    market size includes every stock with a complete quote on the window's date, even if an
    incomplete polling round listed fewer.
    """
    market_day_keys = ["trade_date", market(F.col("code")).alias("market")]
    distinct_stocks = F.count_distinct("name").alias("stock_count")
    market_sizes = (
        complete_quotes(quotes).groupBy(*market_day_keys).agg(distinct_stocks)
    )
    alert_count = F.col("alert_count")
    stock_count = F.col("stock_count")
    return (
        fast_changes(quotes, rule)
        .withColumn("trade_date", trade_date(F.col("window_start")))
        .groupBy(*market_day_keys, "window_start", "state")
        .agg(F.count("*").alias("alert_count"), F.max("rate").alias("peak_rate"))
        .join(market_sizes, ["trade_date", "market"])
        .where(
            (alert_count >= min_stocks) & (alert_count / stock_count >= min_fraction)
        )
        .select(
            "market", "window_start", "state", alert_count, stock_count, "peak_rate"
        )
    )


def find_price_spikes(quotes: DataFrame, min_spike_pct: float = 2.0) -> DataFrame:
    """Find single-quote price outliers, each of which triggers a burst of false alerts.

    The baseline is a centred five-quote rolling median per name and date. A spike lies above or
    below the median and both neighbours by more than ``min_spike_pct`` percent of the median. This
    excludes level shifts and valid prices between two spikes. Common causes are a zero price or a
    second code under the same name.
    """
    series = Series(NAME_DATE_KEY)
    id_cols = ["seq", "trade_date", "name", "code", "epoch_s"]
    lag = F.col("previous_price")
    price = F.col("price")
    lead = F.col("next_price")
    adjacent_prices = series.scan(
        complete_quotes(with_slices(quotes)).select(*id_cols, SLICE, price),
        previous_price=series.previous(price),
        next_price=series.following(price),
    )
    price_windows = series.scan(
        materialize(adjacent_prices, "adjacent-prices"),
        two_before=series.previous(lag),
        two_after=series.following(lead),
    )
    prices = F.sort_array(
        F.array_compact(F.array("two_before", lag, price, lead, "two_after"))
    )
    middle_values = (
        F.get("prices", F.shiftright(F.size("prices") - i, 1)) for i in (1, 0)
    )
    median = F.col("median_price")
    excess = F.greatest(
        price - F.greatest(lag, lead, median), F.least(lag, lead, median) - price
    )
    return (
        price_windows.where(
            lag.isNotNull() & lead.isNotNull() & (lag != price) & (lead != price)
        )
        .withColumn("prices", prices)
        .select(
            *id_cols, lag, price, lead, (sum(middle_values) / 2).alias("median_price")
        )
        .where(percent_of(excess, F.abs(median)) > min_spike_pct)
        .withColumn("spike_pct", percent_change(median, price))
    )
