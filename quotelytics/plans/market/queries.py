"""Queries for price bars, market breadth, risk and correlations between stocks."""

from pyspark.sql import DataFrame, SparkSession

from quotelytics.operators import bars, correlation, daily, market, screens
from quotelytics.sources.datasets import read_quotes


def market_breadth_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily rising, flat and falling counts, one row per outcome."""
    return daily.breadth_by_outcome(read_quotes(spark, data_dir))


def breadth_by_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily breadth under two baselines: the day's first quote and the previous close."""
    return daily.breadth_by_previous_close(read_quotes(spark, data_dir))


def intraday_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising, flat and falling stocks per market as of each minute."""
    return market.intraday_breadth(read_quotes(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars per stock, with volume, average traded price and overnight gap."""
    return bars.daily_bars(read_quotes(spark, data_dir))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars, with the volume traded in each."""
    return bars.minute_bars(read_quotes(spark, data_dir))


def rolling_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling five-day statistics of each stock's close, high, low and return."""
    return bars.rolling_stats(read_quotes(spark, data_dir))


def intraday_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility, maximum drawdown and maximum run-up per stock and day."""
    return bars.intraday_risk(read_quotes(spark, data_dir))


def smoothed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's smoothed intraday price at every quote."""
    return bars.smoothed_prices(read_quotes(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and losers per market and day."""
    return market.rank_top_movers(read_quotes(spark, data_dir))


def market_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a value-weighted index and an advance-decline line per market."""
    return market.compute_index_history(read_quotes(spark, data_dir))


def traded_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume and amount by day and market, with subtotals."""
    return market.compute_traded_totals(read_quotes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate beta by regressing each stock's daily return on that of all other stocks."""
    return market.compute_betas(read_quotes(spark, data_dir))


def return_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top five peers by correlation of daily returns."""
    return correlation.find_top_peers(read_quotes(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stocks linked by strongly correlated daily returns."""
    return correlation.comovement_groups(read_quotes(spark, data_dir))


def valuation_screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns per quintile of stocks ranked daily by yield, size or past return."""
    return screens.compute_quintile_returns(read_quotes(spark, data_dir))
