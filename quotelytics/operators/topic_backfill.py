"""Batch backfills of the order-dependent streaming analyses from recorded quote topic messages.

These return the same rows as the streaming queries, but process the recorded messages as stored,
in a single pass. The messages need not be sorted into a topic, and no state store is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.operators import trend, turnover
from quotelytics.operators.envelopes import decode, require_single_partition
from quotelytics.operators.series import Series, with_slices
from quotelytics.rules import TREND, TrendRule
from quotelytics.schema import OFFSET_ORDER
from quotelytics.session import materialize


def trend_alerts(messages: DataFrame, rule: TrendRule = TREND) -> DataFrame:
    """Return the messages that trigger a trend alert, tracking streaks by stock name."""
    states = trend.with_streaks(
        _sliced_quotes(messages), Series(("name",), OFFSET_ORDER)
    )
    return trend.filter_sustained_trends(states, rule).select(
        "msg_offset",
        "name",
        "code",
        "price",
        "direction",
        "move_count",
        "prices",
        "rate",
    )


def turnover_increments(messages: DataFrame) -> DataFrame:
    """Compute turnover increments from the messages, per stock name and date."""
    quotes = _sliced_quotes(messages, "trade_date", "volume", "turnover_rate")
    return turnover.compute_sliced_increments(
        quotes, Series(turnover.NAME_DATE_KEY, OFFSET_ORDER)
    ).select(
        "msg_offset",
        "trade_date",
        "name",
        "code",
        "price",
        "volume_delta",
        "shares",
        "rate",
    )


def _sliced_quotes(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode the messages once and return valid quotes with ``extra_fields``, sliced by offset."""
    quotes = decode(messages).select(
        "partition_id", "msg_offset", "name", "code", "price", *extra_fields
    )
    decoded = materialize(quotes, "decoded")
    require_single_partition(decoded.agg(F.collect_set("partition_id")).first()[0])
    return with_slices(decoded.drop("partition_id"), OFFSET_ORDER)
