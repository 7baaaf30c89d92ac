"""Trend alerts on the quote stream, with and without turnover confirmation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import HOUR_S, floor_to
from quotelytics.operators import trend
from quotelytics.operators.confirmation import JUMP_TOTALS, confirm_alerts
from quotelytics.operators.leaderboard import rank_top_n
from quotelytics.operators.series import SLICE, Series
from quotelytics.rules import (
    BY_NAME,
    CONFIRMATION_WINDOW_S,
    TREND,
    AlertScope,
    TrendRule,
)
from quotelytics.schema import OFFSET_ORDER
from quotelytics.session import cached
from quotelytics.sources.tables import BatchTable
from quotelytics.streaming import turnover
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.carried import StateSpec
from quotelytics.streaming.ordered import (
    POSITION_COLUMNS,
    OrderedBatch,
    foreach_ordered_batch,
    prepend_state_rows,
)

_ALERT_SCHEMA = (
    "msg_offset bigint, name string, code string, price double, "
    "direction int, move_count bigint, prices array<double>, rate double"
)
_CONFIRMED_ALERT_SCHEMA = (
    "msg_offset bigint, name string, direction int, rate double, "
    "jump_count bigint, jump_volume bigint"
)
_SLICE_END_SCHEMA = (
    "slice int, price double, direction int, streak_no bigint, move_count bigint, "
    "start struct<msg_offset: bigint, price: double>, prices array<double>"
)
_JUMPS_SCHEMA = (
    "name string, epoch_s bigint, slice int, msg_offset bigint, "
    "jump_count bigint, jump_volume bigint"
)


def start_trend_alerts(
    app: StreamApp,
    quotes: DataFrame,
    rule: TrendRule = TREND,
    scope: AlertScope = BY_NAME,
) -> BatchTable:
    """Publish a JSON alert for each quote whose streak meets the length and rate thresholds."""
    alerts = app.batch_table("trend_alerts", _ALERT_SCHEMA, "json")

    def write_batch(batch: OrderedBatch) -> None:
        alerts.write(
            trend.filter_sustained_trends(_update_streaks(batch, scope), rule),
            batch.batch_id,
        )

    prices = quotes.select(*POSITION_COLUMNS, "name", "code", "price")
    foreach_ordered_batch(app, prices, "trend_alerts", write_batch)
    return alerts


def start_confirmed_trends(
    app: StreamApp,
    quotes: DataFrame,
    rule: TrendRule = TREND,
    window_s: int = CONFIRMATION_WINDOW_S,
) -> BatchTable:
    """Publish JSON trend alerts that follow a turnover jump by at most ``window_s`` seconds.

    Jumps are retained in state partitioned by hour, so arbitrarily late alerts still match them.
    """
    table = app.batch_table("confirmed_trends", _CONFIRMED_ALERT_SCHEMA, "json")

    def write_batch(batch: OrderedBatch) -> None:
        jumps = _update_recent_jumps(batch, window_s)
        alerts = trend.filter_sustained_trends(
            _update_streaks(batch, BY_NAME), rule
        ).select("msg_offset", "name", "epoch_s", SLICE, "direction", "rate")
        with cached(alerts):
            table.write(confirm_alerts(alerts, jumps, window_s), batch.batch_id)

    trades = quotes.select(*turnover.INPUT_COLUMNS, "epoch_s")
    foreach_ordered_batch(app, trades, "confirmed_trends", write_batch)
    return table


def _update_streaks(batch: OrderedBatch, scope: AlertScope) -> DataFrame:
    """Return the batch's quotes with streak columns, and save the open streaks as state."""
    series = Series((scope.key,), OFFSET_ORDER)
    state = StateSpec("streaks", f"{scope.key} string, {_SLICE_END_SCHEMA}")
    open_streaks = rank_top_n(batch.recall(state), [F.desc(SLICE)], 1, per=series.keys)
    quotes = prepend_state_rows(
        _streaks_to_quotes(open_streaks, scope.key), batch.quotes
    )
    slice_ends = batch.save(state, trend.streaks_at_slice_ends(quotes, series))
    return trend.with_streaks(batch.quotes, series, slice_ends)


def _streaks_to_quotes(streaks: DataFrame, key: str) -> DataFrame:
    """Rebuild quotes from streaks. A series starts as rising, so a fall needs a leading peak."""
    prices_with_peak = F.array_prepend("prices", float("inf"))
    prices = F.when(F.col("direction") < 0, prices_with_peak).otherwise(F.col("prices"))
    return streaks.select(key, F.posexplode(prices).alias("msg_offset", "price"))


def _update_recent_jumps(batch: OrderedBatch, window_s: int) -> DataFrame:
    """Save and return per-second totals of earlier jumps, then the batch's positive increments.

    Only hourly partitions that overlap the window of a quote in the batch are read and written.
    """
    epoch_s = F.col("epoch_s")
    state = StateSpec("jumps", _JUMPS_SCHEMA, floor_to(epoch_s, HOUR_S))
    hours = F.sequence(floor_to(epoch_s - window_s, HOUR_S), epoch_s, F.lit(HOUR_S))
    previous_totals = (
        batch.recall(
            state, state.parts_of(batch.rows.select(F.explode(hours).alias("epoch_s")))
        )
        .groupBy("name", "epoch_s")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            *(F.sum(c).alias(c) for c in JUMP_TOTALS),
        )
    )
    jumps = (
        turnover.compute_batch_increments(batch)
        .where(F.col("rate") > 0)
        .withColumns({"jump_count": F.lit(1), "jump_volume": F.col("volume_delta")})
    )
    return batch.save(state, prepend_state_rows(previous_totals, jumps))
