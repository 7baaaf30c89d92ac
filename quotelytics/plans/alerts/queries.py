"""Queries that run the fast-change, trend and turnover analyses in batch."""

from pyspark.sql import DataFrame, SparkSession

from quotelytics.operators import (
    alert_review,
    digest,
    estimates,
    fast_change,
    topic_backfill,
    trend,
    turnover,
)
from quotelytics.rules import AlertScope
from quotelytics.sources.datasets import read_for_parsing, read_quotes, read_table


def fast_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 30-second window in which a stock's price moved by more than 0.25%."""
    return fast_change.fast_changes(read_quotes(spark, data_dir))


def fast_change_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping fast-change alerts into one episode per price move."""
    return fast_change.merge_alert_episodes(
        fast_change.fast_changes(read_quotes(spark, data_dir))
    )


def fast_change_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 30, 60 and 300 seconds after each fast-change alert."""
    return fast_change.compute_forward_returns(read_quotes(spark, data_dir))


def fast_change_with_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fast-change alert with the volume traded during and before its window."""
    return fast_change.with_turnover(read_quotes(spark, data_dir))


def approx_window_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the 30-second price range in each market."""
    return estimates.estimate_window_range_percentiles(read_quotes(spark, data_dir))


def mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the midpoint between each quote's price and the stock's previous price."""
    return trend.compute_mid_prices(read_quotes(spark, data_dir))


def price_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of each stock's price changes."""
    return trend.count_price_changes(read_quotes(spark, data_dir))


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction, length and price path of the stock's streak after each quote."""
    return trend.compute_streaks(read_quotes(spark, data_dir)).select(
        "seq", "name", "price", "streak_no", "direction", "move_count", "prices"
    )


def trend_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every quote at which a stock's streak exceeds four moves and a 0.3% price change."""
    return trend.trend_alerts(read_quotes(spark, data_dir)).select(
        "seq",
        "name",
        "code",
        "epoch_s",
        "price",
        "direction",
        "move_count",
        "prices",
        "rate",
    )


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sustained trend, with its start, first alert and end times."""
    return trend.find_trend_episodes(read_quotes(spark, data_dir))


def trend_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of 25 trend threshold pairs would have triggered."""
    return trend.sweep_thresholds(read_quotes(spark, data_dir))


def share_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last estimates of tradable shares per stock and day."""
    return turnover.estimate_share_counts(read_quotes(spark, data_dir))


def turnover_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's turnover between consecutive quotes."""
    return turnover.compute_increments(read_quotes(spark, data_dir)).select(
        "seq", "trade_date", "name", "code", "price", "volume_delta", "shares", "rate"
    )


def turnover_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the leaderboard of the five largest turnover increments."""
    return turnover.compute_leaderboard_history(read_quotes(spark, data_dir))


def turnover_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stocks by largest turnover increment, per market and day."""
    return turnover.rank_daily_leaders(read_quotes(spark, data_dir))


def topic_trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trend alerts that the stream would emit for the recorded quote topic."""
    return topic_backfill.trend_alerts(
        read_for_parsing(spark, data_dir, "quote_messages")
    )


def topic_turnover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the turnover increments that the stream would emit for the recorded quote topic."""
    return topic_backfill.turnover_increments(
        read_for_parsing(spark, data_dir, "quote_messages")
    )


def alerts_hidden_by_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current alerts per name with those triggered if unused fields were optional."""
    return alert_review.compare_alert_scopes(
        read_quotes(spark, data_dir), AlertScope(required=())
    )


def alerts_keyed_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current alerts per code with those triggered if stocks were keyed by code."""
    return alert_review.compare_alert_scopes(
        read_quotes(spark, data_dir), AlertScope(key="code")
    )


def fast_change_direction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time-based alert directions with legacy directions based on market value, per day."""
    return alert_review.direction_agreement(read_quotes(spark, data_dir))


def fast_change_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of five fast-change thresholds would have triggered."""
    return alert_review.sweep_fast_change_thresholds(read_quotes(spark, data_dir))


def market_wide_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where at least 20% of a market's stocks trigger alerts in the same direction."""
    return alert_review.market_wide_moves(read_quotes(spark, data_dir))


def price_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-quote price outliers, which trigger false alerts."""
    return alert_review.find_price_spikes(read_quotes(spark, data_dir))


def watchlist_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per watchlist stock and day, with its return and alerts."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return digest.build_watchlist_digest(read_quotes(spark, data_dir), watchlist)
