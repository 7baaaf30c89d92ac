"""The daily digest of the stocks that a user follows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import trade_date
from quotelytics.functions.numbers import percent_change, round_half_up
from quotelytics.operators.fast_change import fast_changes
from quotelytics.operators.measures import aggregate, first, last, row_count
from quotelytics.operators.selection import dated_quotes, filter_by_watchlist, has
from quotelytics.operators.trend import trend_alerts
from quotelytics.operators.turnover import NAME_DATE_KEY, compute_increments
from quotelytics.session import materialize


def build_watchlist_digest(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per followed name and date: its return and what the three alert analyses found.

    All three analyses work name by name, so the history is cut down to the watchlist first, once.
    """
    watched = materialize(filter_by_watchlist(quotes, watchlist), "watched-quotes")
    change = percent_change(F.col("open_price"), F.col("close_price"))
    days = aggregate(
        dated_quotes(watched),
        NAME_DATE_KEY,
        quote_count=row_count(),
        open_price=first("price", has("price")),
        close_price=last("price", has("price")),
    ).withColumn("return_pct", round_half_up(change, 3))
    fast = fast_changes(watched).withColumn(
        "trade_date", trade_date(F.col("window_start"))
    )
    findings = [
        fast.groupBy(*NAME_DATE_KEY).agg(F.count("*").alias("fast_change_count")),
        trend_alerts(watched)
        .groupBy(*NAME_DATE_KEY)
        .agg(F.count("*").alias("trend_alert_count")),
        compute_increments(watched)
        .groupBy(*NAME_DATE_KEY)
        .agg(F.max("rate").alias("top_turnover_rate")),
    ]
    digest = reduce(
        lambda rows, found: rows.join(found, list(NAME_DATE_KEY), "left"),
        findings,
        days,
    )
    return digest.select(
        "trade_date",
        "name",
        "quote_count",
        "return_pct",
        F.zeroifnull("fast_change_count").alias("fast_change_count"),
        F.zeroifnull("trend_alert_count").alias("trend_alert_count"),
        "top_turnover_rate",
    )
