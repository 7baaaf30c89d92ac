"""Turnover: the percentage of a stock's tradable shares traded between consecutive quotes.

Quotes report the day's cumulative volume, both as a count and as a percentage of tradable shares.
The share count is estimated from the day's first traded quote and used for all later quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.numbers import percent_change, percent_of, round_half_up
from quotelytics.functions.text import market
from quotelytics.operators.leaderboard import build_leaderboard_history, rank_top_n
from quotelytics.operators.lines import filter_valid, parse_lines
from quotelytics.operators.measures import aggregate, first, last
from quotelytics.operators.selection import complete_quotes, has, filter_by_scope
from quotelytics.operators.series import SLICE, Series, with_slices
from quotelytics.operators.snapshots import FILE_ORDER, snapshot_lines
from quotelytics.rules import BY_NAME, LEADERBOARD_SIZE, AlertScope
from quotelytics.schema import QUOTE_FIELDS, QUOTE_ORDER
from quotelytics.session import materialize

NAME_DATE_KEY = ("name", "trade_date")


def is_traded() -> Column:
    """Check that a quote has the volume and nonzero turnover rate the analysis requires."""
    return has("volume", "turnover_rate") & (F.col("turnover_rate") != 0)


def share_estimate() -> Column:
    """Estimate tradable shares from volume and turnover rate, truncated to whole lots of 100."""
    lots = F.try_divide("volume", "turnover_rate").try_cast("bigint")
    return F.try_multiply(lots, F.lit(100))


def turnover_rate(volume_delta: Column) -> Column:
    """Return volume as a percentage of ``shares``, to two decimals; null if there are no shares."""
    return round_half_up(percent_of(volume_delta, F.col("shares")), 2)


def compute_sliced_increments(sliced: DataFrame, daily_series: Series) -> DataFrame:
    """Return the sliced quotes with a nonzero turnover increment after rounding.

    ``daily_series`` is keyed by stock and date. Adds ``shares``, ``volume_delta`` and ``rate``;
    the last two are negative when the cumulative volume decreases.
    """
    lagged = daily_series.scan(
        sliced.where(is_traded()),
        shares=daily_series.first(share_estimate()),
        previous_volume=daily_series.previous("volume"),
    )
    return (
        lagged.withColumn("volume_delta", F.try_subtract("volume", "previous_volume"))
        .withColumn("rate", turnover_rate(F.col("volume_delta")))
        .where(F.col("rate") != 0)
    )


def compute_legacy_rates(sliced: DataFrame, stock_series: Series) -> DataFrame:
    """Return the sliced quotes with a ``rate`` under the legacy rules, for migration comparisons.

    State is not reset between days. A stock's first quote keeps its cumulative rate, the second is
    dropped, and the third is measured from the first. A rate of exactly -1 is treated as missing.
    """
    lagged = stock_series.scan(
        sliced.where(is_traded()),
        quote_no=stock_series.row_number(),
        shares=stock_series.first(share_estimate()),
        first_volume=stock_series.first("volume"),
        previous_volume=stock_series.previous("volume"),
    )
    quote_no = F.col("quote_no")
    base_volume = F.when(quote_no == 3, F.col("first_volume")).otherwise(
        F.col("previous_volume")
    )
    rate = F.when(quote_no == 1, F.col("turnover_rate")).when(
        quote_no > 2, turnover_rate(F.try_subtract("volume", base_volume))
    )
    return lagged.withColumn("rate", rate).where(~F.col("rate").isin(0.0, -1.0))


def compute_increments(quotes: DataFrame, scope: AlertScope = BY_NAME) -> DataFrame:
    """Compute turnover increments for the quotes in ``scope``, independently for each date."""
    return compute_sliced_increments(
        filter_by_scope(with_slices(quotes), scope), Series((scope.key, "trade_date"))
    )


def estimate_share_counts(quotes: DataFrame) -> DataFrame:
    """Return the first and last share estimates per name and date, and the first's percent error.

    The rate has only two decimals, so an estimate from the day's first trades is imprecise.
    """
    estimates = aggregate(
        complete_quotes(quotes).where(is_traded()),
        NAME_DATE_KEY,
        first_seq=first("seq"),
        shares=first(share_estimate()),
        closing_shares=last(share_estimate()),
    )
    error_pct = percent_change(F.col("closing_shares").cast("double"), F.col("shares"))
    return estimates.withColumn("error_pct", error_pct)


def compute_leaderboard_history(
    quotes: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the full history of the all-time leaderboard of largest turnover increments."""
    entries = compute_increments(quotes).select(SLICE, *QUOTE_ORDER, "name", "rate")
    return build_leaderboard_history(entries, size)


def rank_daily_leaders(quotes: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` distinct stock names by largest increment, per date and market."""
    sort_key = F.struct((-F.col("rate")).alias("descending_rate"), *QUOTE_ORDER, "rate")
    max_increments = (
        compute_increments(quotes)
        .groupBy("name", "trade_date", market(F.col("code")).alias("market"))
        .agg(F.min(sort_key).alias("best"))
    )
    group_cols = ["trade_date", "market"]
    return rank_top_n(max_increments, ["best"], size, per=group_cols).select(
        *group_cols, "place", "best.seq", "name", "best.rate"
    )


def replay_leaderboards(lines: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each archived day's final leaderboard, as if its lines were replayed in file order."""
    valid_quotes = filter_valid(
        parse_lines(snapshot_lines(lines), required=QUOTE_FIELDS)
    )
    parsed = materialize(
        valid_quotes.select(
            *NAME_DATE_KEY, *FILE_ORDER, "code", "volume", "turnover_rate"
        ),
        "parsed-lines",
    )
    increments = compute_sliced_increments(
        with_slices(parsed, FILE_ORDER), Series(NAME_DATE_KEY, FILE_ORDER)
    )
    return rank_top_n(
        increments, [F.desc("rate"), *FILE_ORDER], size, per=["trade_date"]
    ).select(
        "trade_date",
        "place",
        *FILE_ORDER,
        "name",
        "code",
        "volume_delta",
        "shares",
        "rate"
    )
