"""Market-wide views, built from one row per stock and day or minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.numbers import move_sign, round_half_up
from quotelytics.functions.text import market
from quotelytics.operators.bars import aggregate_stock_minutes
from quotelytics.operators.daily import OUTCOMES, STOCK_DAY_KEYS, stock_days
from quotelytics.operators.leaderboard import rank_top_n
from quotelytics.operators.measures import aggregate, first, last, last_text
from quotelytics.operators.selection import dated_quotes, has
from quotelytics.operators.series import cumulative_frame
from quotelytics.rules import LEADERBOARD_SIZE

INDEX_BASE = 1000


def rank_top_movers(quotes: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Each market's biggest gainers and losers per date, under their latest names."""
    change = F.col("return_pct")
    movers = (
        stock_days(quotes, name=last_text("name"))
        .withColumn("return_pct", round_half_up(change, 3))
        .where(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    board = ["trade_date", "market", "side"]
    return rank_top_n(movers, [F.abs(change).desc(), "code"], size, per=board).select(
        *board, "place", "code", "name", "return_pct"
    )


def intraday_breadth(quotes: DataFrame) -> DataFrame:
    """Rising, flat and falling stocks per market as of each minute in which it was quoted.

    A silent stock keeps its outcome. Rather than filling in every silent minute, each stock reports
    only how it changes the three counts, and the market sums those changes through the day.
    """
    stock = Window.partitionBy(*STOCK_DAY_KEYS).orderBy("minute_start")
    moves = (
        aggregate_stock_minutes(quotes)
        .withColumn(
            "move", move_sign(F.first("open_price").over(stock), F.col("close_price"))
        )
        .withColumn("previous_move", F.lag("move").over(stock))
    )

    def net_change(sign: int) -> Column:
        return F.count_if(F.col("move") == sign) - F.count_if(
            F.col("previous_move") == sign
        )

    changes = (
        moves.withColumn("market", market(F.col("code")))
        .groupBy("market", "minute_start", "trade_date")
        .agg(*(net_change(sign).alias(outcome) for outcome, sign in OUTCOMES.items()))
    )
    day = cumulative_frame(
        Window.partitionBy("market", "trade_date").orderBy("minute_start")
    )
    return changes.withColumns(
        {outcome: F.sum(outcome).over(day) for outcome in OUTCOMES}
    )


def compute_index_history(quotes: DataFrame) -> DataFrame:
    """A value-weighted index and an advance-decline line per market."""
    is_valued = has("market_cap") & (F.col("market_cap") > 0)
    change = F.col("return_pct")
    weight = F.col("weight")
    days = (
        stock_days(quotes, weight=first("market_cap", is_valued))
        .groupBy("market", "trade_date")
        .agg(
            F.coalesce(F.sum(change * weight) / F.sum(weight), F.lit(0.0)).alias(
                "return_pct"
            ),
            (F.count_if(change > 0) - F.count_if(change < 0)).alias("net_advances"),
        )
    )
    history = cumulative_frame(Window.partitionBy("market").orderBy("trade_date"))
    return days.select(
        "market",
        "trade_date",
        "return_pct",
        (INDEX_BASE * F.product(1 + change / 100).over(history)).alias("index_level"),
        "net_advances",
        F.sum("net_advances").over(history).alias("advance_decline"),
    )


def compute_traded_totals(quotes: DataFrame) -> DataFrame:
    """Shares and money traded by date and market, with ``ALL`` rows as subtotals."""
    traded = dated_quotes(quotes, "code", "volume", "amount")
    closes = (
        aggregate(traded, STOCK_DAY_KEYS, volume=last("volume"), amount=last("amount"))
        .withColumn("period", F.col("trade_date").cast("string"))
        .withColumn("market", market(F.col("code")))
    )
    return (
        closes.cube("period", "market")
        .agg(
            F.count_distinct("code").alias("stock_count"),
            F.count("*").alias("stock_day_count"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
        )
        .fillna("ALL", ["period", "market"])
    )


def compute_betas(quotes: DataFrame, min_days: int = 5) -> DataFrame:
    """Regress each code's daily return on the mean return of all other codes.

    That benchmark is the day's total less the code's own return. It is taken in decimals, where the
    subtraction leaves no noise that could pass for a moving benchmark.
    """
    own = F.col("return_pct")
    benchmark = F.col("benchmark")
    days = stock_days(quotes).select(
        *STOCK_DAY_KEYS, own, own.try_cast("decimal(38,15)").alias("exact")
    )
    totals = days.groupBy("trade_date").agg(
        (F.count("*") - 1).alias("others"),
        F.sum(own).alias("total"),
        F.when(F.count("exact") == F.count("*"), F.try_sum("exact")).alias(
            "exact_total"
        ),
    )
    rest = F.coalesce(
        (F.col("exact_total") - F.col("exact")).cast("double"), F.col("total") - own
    )
    # The totals are one row per date, so the calendar bounds their size.
    fits = (
        days.join(F.broadcast(totals.where(F.col("others") > 0)), "trade_date")
        .withColumn("benchmark", rest / F.col("others"))
        .groupBy("code")
        .agg(
            F.count("*").alias("day_count"),
            F.regr_slope(own, benchmark).alias("beta"),
            F.regr_intercept(own, benchmark).alias("alpha"),
            F.try_divide(F.var_pop(benchmark), F.var_pop(own)).alias("variance_ratio"),
            (F.max(own) > F.min(own)).alias("moves"),
            (F.max(benchmark) > F.min(benchmark)).alias("benchmark_moves"),
        )
    )
    r_squared = F.when(F.col("moves"), F.col("beta") ** 2 * F.col("variance_ratio"))
    return fits.where(
        (F.col("day_count") >= min_days) & F.col("benchmark_moves")
    ).select(
        "code",
        "day_count",
        F.round("beta", 6).alias("beta"),
        F.round("alpha", 6).alias("alpha"),
        F.round(r_squared, 6).alias("r_squared"),
    )
