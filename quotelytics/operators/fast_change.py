"""Fast change detection: alerts on a large high-low price range within a short window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelytics.functions.clock import day_start
from quotelytics.functions.numbers import percent_change, percent_of, round_half_up
from quotelytics.operators.selection import has, filter_by_scope
from quotelytics.operators.series import cumulative_frame
from quotelytics.operators.turnover import compute_increments
from quotelytics.operators.windows import (
    pane_start,
    aggregate_sliding_windows,
    spans_between,
    total,
)
from quotelytics.rules import BY_NAME, FAST_CHANGE, AlertScope, FastChangeRule
from quotelytics.schema import QUOTE_ORDER
from quotelytics.session import materialize


def peak_trough_aggregates(
    tie_by: str = "epoch_s", direction_by: str = "epoch_s"
) -> list[Column]:
    """Return the ``peak`` and ``trough`` aggregates. Partial results of both merge with ``min``.

    Price ties are broken by the smallest ``tie_by``. ``direction_by`` is the column that
    determines which extreme came later.
    """
    order_fields = [F.col(tie_by).alias("tie"), F.col(direction_by).alias("at")]
    return [
        F.min(F.struct((-F.col("price")).alias("negated_price"), *order_fields)).alias(
            "peak"
        ),
        F.min(F.struct("price", *order_fields)).alias("trough"),
    ]


def with_price_change(windows: DataFrame, later_by: str = "at") -> DataFrame:
    """Add ``high``, ``low``, ``state`` and ``rate``, derived from :func:`peak_trough_aggregates`.

    The rate is relative to the earlier extreme, and is rounded. If neither is earlier, state and
    rate are null. ``later_by`` is the ordering field: ``at`` or ``tie``. Supports streaming input.
    """
    high = -F.col("peak.negated_price")
    low = F.col("trough.price")
    high_at = F.col(f"peak.{later_by}")
    low_at = F.col(f"trough.{later_by}")
    is_rise = high_at > low_at
    is_fall = high_at < low_at
    rate = percent_of(high - low, F.when(is_rise, low).when(is_fall, high))
    return windows.withColumns(
        {
            "high": high,
            "low": low,
            "state": F.when(is_rise, "rise").when(is_fall, "fall"),
            "rate": round_half_up(rate, 2),
        }
    )


def is_fast_change(rule: FastChangeRule = FAST_CHANGE) -> Column:
    """Return whether a window's ``rate`` exceeds the alert threshold."""
    return F.col("rate") > rule.threshold_pct


def aggregate_price_panes(
    quotes: DataFrame,
    rule: FastChangeRule = FAST_CHANGE,
    scope: AlertScope = BY_NAME,
    direction_by: str = "epoch_s",
) -> DataFrame:
    """Compute the peak, trough, first label, ``close`` and quote count per stock and pane."""
    label = scope.label
    return (
        filter_by_scope(quotes, scope)
        .groupBy(pane_start(rule), scope.key)
        .agg(
            *peak_trough_aggregates(direction_by=direction_by),
            F.min_by(label, F.when(has(label), F.struct(*QUOTE_ORDER))).alias(label),
            F.max(F.struct(*QUOTE_ORDER, "price")).alias("close"),
            F.count("*").alias("quote_count"),
        )
    )


def merge_panes_into_windows(
    panes: DataFrame, rule: FastChangeRule = FAST_CHANGE, scope: AlertScope = BY_NAME
) -> DataFrame:
    """Merge :func:`aggregate_price_panes` output into one row per stock and sliding window."""
    merge_fns = {
        "peak": F.least,
        "trough": F.least,
        scope.label: F.coalesce,
        "quote_count": total,
    }
    return aggregate_sliding_windows(panes, scope.key, rule, **merge_fns)


def compute_price_windows(
    quotes: DataFrame,
    rule: FastChangeRule = FAST_CHANGE,
    scope: AlertScope = BY_NAME,
    direction_by: str = "epoch_s",
) -> DataFrame:
    """Compute the price change for each stock and sliding window in which it was quoted.

    The non-key identifier (name or code) is taken from the window's first quote.
    """
    panes = aggregate_price_panes(quotes, rule, scope, direction_by)
    return with_price_change(merge_panes_into_windows(panes, rule, scope)).select(
        "name", "window_start", "code", "state", "rate", "high", "low", "quote_count"
    )


def fast_changes(
    quotes: DataFrame,
    rule: FastChangeRule = FAST_CHANGE,
    scope: AlertScope = BY_NAME,
    direction_by: str = "epoch_s",
) -> DataFrame:
    """Return the price windows above the alert threshold. Overlapping windows alert separately."""
    return compute_price_windows(quotes, rule, scope, direction_by).where(
        is_fast_change(rule)
    )


def merge_alert_episodes(
    alerts: DataFrame, rule: FastChangeRule = FAST_CHANGE
) -> DataFrame:
    """Merge overlapping alerts with the same name and state into episodes.

    The first pass merges within each day. The second merges across days, comparing only the
    episodes near midnight.
    """
    start, end = F.col("start_s"), F.col("end_s")
    windows = alerts.select(
        "name",
        "state",
        F.col("window_start").alias("start_s"),
        (F.col("window_start") + rule.window_s).alias("end_s"),
        F.lit(1).alias("window_count"),
        F.col("rate").alias("peak_rate"),
    )
    is_within_day = day_start(start - rule.window_s) == day_start(end)
    return _merge_overlapping_intervals(
        _merge_overlapping_intervals(windows, day_start(start)),
        F.when(is_within_day, start),
    )


def _merge_overlapping_intervals(
    intervals: DataFrame, partition_key: Column
) -> DataFrame:
    """Merge overlapping intervals with the same name, state and ``partition_key``."""
    keys = ["name", "state", "part"]
    window = Window.partitionBy(*keys).orderBy("start_s")
    return (
        intervals.withColumn("part", partition_key)
        .withColumn("apart", F.col("start_s") >= F.lag("end_s").over(window))
        .withColumn("chain", F.count_if("apart").over(cumulative_frame(window)))
        .groupBy(*keys, "chain")
        .agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("window_count").alias("window_count"),
            F.max("peak_rate").alias("peak_rate"),
        )
        .drop("part", "chain")
    )


def compute_forward_returns(
    quotes: DataFrame,
    horizons_s: Sequence[int] = (30, 60, 300),
    rule: FastChangeRule = FAST_CHANGE,
) -> DataFrame:
    """Compute each alert's forward return at each horizon, measured from the end of its window."""
    if any(horizon <= 0 or horizon % rule.slide_s for horizon in horizons_s):
        raise ValueError("horizons must be positive multiples of the slide")
    panes = materialize(aggregate_price_panes(quotes, rule), "panes")
    alerts = with_price_change(merge_panes_into_windows(panes, rule)).where(
        is_fast_change(rule)
    )
    closes = panes.select("pane_start", "name", "close")
    timeline = _build_timeline(alerts, closes, 0, rule.window_s + max(horizons_s), rule)

    def last_quote(horizon_s: int) -> Column:
        return F.last("close", ignorenulls=True).over(
            _frame_before(rule.window_s + horizon_s)
        )

    exits = [
        F.struct(F.lit(h).alias("horizon_s"), last_quote(h).alias("exit"))
        for h in horizons_s
    ]
    entry_price = F.col("entry.price")
    exit_price = F.when(
        F.col("exit.epoch_s") >= F.col("window_end"), F.col("exit.price")
    )
    return (
        timeline.withColumns({"entry": last_quote(0), "exits": F.array(*exits)})
        .where(F.col("window_start").isNotNull())
        .select(
            "*",
            (F.col("window_start") + rule.window_s).alias("window_end"),
            F.inline("exits"),
        )
        .select(
            "name",
            "window_end",
            "horizon_s",
            "state",
            entry_price.alias("entry_price"),
            exit_price.alias("exit_price"),
            percent_change(entry_price, exit_price).alias("return_pct"),
        )
    )


def with_turnover(
    quotes: DataFrame, lookback_s: int = 300, rule: FastChangeRule = FAST_CHANGE
) -> DataFrame:
    """Return alerts enriched with turnover totals for the alert window and the lookback period."""
    if lookback_s < 0 or lookback_s % rule.slide_s:
        raise ValueError("the lookback must be a multiple of the slide")
    volume_panes = (
        compute_increments(quotes)
        .groupBy(pane_start(rule), "name")
        .agg(F.count("*").alias("increments"), F.sum("volume_delta").alias("volume"))
    )
    timeline = _build_timeline(
        fast_changes(quotes, rule), volume_panes, lookback_s, rule.window_s, rule
    )

    def sum_between(column: str, from_s: int, to_s: int) -> Column:
        upper, lower = (
            F.zeroifnull(F.sum(column).over(_frame_before(s))) for s in (to_s, from_s)
        )
        return upper - lower

    totals = {
        "increment_count": sum_between("increments", 0, rule.window_s),
        "volume_during": sum_between("volume", 0, rule.window_s),
        "volume_before": sum_between("volume", -lookback_s, 0),
    }
    return (
        timeline.withColumns(totals)
        .where(F.col("window_start").isNotNull())
        .select("name", "window_start", "state", "rate", *totals)
    )


def _build_timeline(
    alerts: DataFrame,
    panes: DataFrame,
    lookback_s: int,
    lookahead_s: int,
    rule: FastChangeRule,
) -> DataFrame:
    """Union alerts and panes with a shared ``moment`` time column to avoid a range join.

    Each alert shares its ``span`` with every pane from ``lookback_s`` before its start to
    ``lookahead_s`` after it, so running aggregates cover that range without alert-pane pairs.
    """
    event_time = F.col("moment")
    alerts = alerts.withColumn("moment", F.col("window_start"))
    panes = panes.withColumnRenamed("pane_start", "moment")
    return alerts.withColumn(
        "span", spans_between(event_time, event_time, rule)
    ).unionByName(
        panes.withColumn(
            "span",
            spans_between(event_time - lookahead_s, event_time + lookback_s, rule),
        ),
        allowMissingColumns=True,
    )


def _frame_before(offset_s: int) -> WindowSpec:
    """Return a range frame over timeline rows strictly before ``moment`` plus ``offset_s``."""
    window = Window.partitionBy("span", "name").orderBy("moment")
    return window.rangeBetween(Window.unboundedPreceding, offset_s - 1)
