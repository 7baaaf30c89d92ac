"""Turnover increments on the quote stream and their top-N leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.operators import turnover
from quotelytics.operators.leaderboard import rank_top_n
from quotelytics.operators.measures import aggregate, first, last, row_count
from quotelytics.operators.series import Series
from quotelytics.rules import BY_NAME, LEADERBOARD_SIZE, AlertScope
from quotelytics.schema import OFFSET_ORDER
from quotelytics.sources.tables import BatchTable, schema_of
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.carried import UNPARTITIONED, StateSpec
from quotelytics.streaming.ordered import (
    POSITION_COLUMNS,
    OrderedBatch,
    is_current_batch,
    foreach_ordered_batch,
    prepend_state_rows,
)

# Decoded quote columns required by the turnover analysis.
INPUT_COLUMNS = (
    *POSITION_COLUMNS,
    "trade_date",
    "name",
    "code",
    "price",
    "volume",
    "turnover_rate",
)

_STATE_FIELDS = ("msg_offset", "volume", "turnover_rate")
_QUOTE_SCHEMA = "name string, code string, price double"
_INCREMENT_SCHEMA = f"{_QUOTE_SCHEMA}, volume_delta bigint, shares bigint, rate double"
_LEGACY_RATE_SCHEMA = f"msg_offset bigint, {_QUOTE_SCHEMA}, rate double"


def start_increments(app: StreamApp, quotes: DataFrame) -> BatchTable:
    """Write the turnover increments of each micro-batch."""
    name = "turnover_increments"
    table = app.batch_table(
        name, f"msg_offset bigint, trade_date date, {_INCREMENT_SCHEMA}"
    )

    def write_batch(batch: OrderedBatch) -> None:
        table.write(compute_batch_increments(batch), batch.batch_id)

    foreach_ordered_batch(app, quotes.select(*INPUT_COLUMNS), name, write_batch)
    return table


def start_leaderboard(
    app: StreamApp,
    quotes: DataFrame,
    size: int = LEADERBOARD_SIZE,
    scope: AlertScope = BY_NAME,
) -> BatchTable:
    """After each micro-batch, publish the ``size`` largest increments so far.

    Ties are broken by lowest offset, a stock may appear more than once, and entries never expire.
    """
    leaderboard = app.batch_table(
        "leaderboard", f"place int, msg_offset bigint, {_INCREMENT_SCHEMA}"
    )

    def write_batch(batch: OrderedBatch) -> None:
        _publish_leaderboard(
            leaderboard, compute_batch_increments(batch, scope), size, batch.batch_id
        )

    foreach_ordered_batch(
        app, quotes.select(*INPUT_COLUMNS), "leaderboard", write_batch
    )
    return leaderboard


def start_legacy_turnover(
    app: StreamApp, quotes: DataFrame
) -> tuple[BatchTable, BatchTable]:
    """Write turnover rates with the legacy quirks preserved, and maintain their leaderboard."""
    rates_table = app.batch_table("legacy_turnover_rates", _LEGACY_RATE_SCHEMA)
    leaderboard = app.batch_table(
        "legacy_leaderboard", f"place int, {_LEGACY_RATE_SCHEMA}"
    )
    series = Series(("name",), OFFSET_ORDER)

    def write_batch(batch: OrderedBatch) -> None:
        rates = turnover.compute_legacy_rates(
            _with_earlier_trades(batch, series), series
        )
        rates_table.write(rates.where(is_current_batch()), batch.batch_id)
        new_entries = rates_table.read_batch(batch.quotes.sparkSession, batch.batch_id)
        _publish_leaderboard(leaderboard, new_entries, LEADERBOARD_SIZE, batch.batch_id)

    foreach_ordered_batch(
        app, quotes.select(*INPUT_COLUMNS), "legacy_turnover", write_batch
    )
    return rates_table, leaderboard


def compute_batch_increments(
    batch: OrderedBatch, scope: AlertScope = BY_NAME
) -> DataFrame:
    """Return the batch's turnover increments per stock and date, and update the state.

    A quote can be any number of days late, so state is retained for all dates, partitioned by date.
    """
    daily_series = Series((scope.key, "trade_date"), OFFSET_ORDER)
    trades = _with_earlier_trades(batch, daily_series)
    return turnover.compute_sliced_increments(trades, daily_series).where(
        is_current_batch()
    )


def _with_earlier_trades(batch: OrderedBatch, series: Series) -> DataFrame:
    """Prepend up to three state rows per series to the batch's traded quotes, and update the state.

    State holds the first quote, which determines the share count, and the last, which is the
    baseline for the next increment. The last is duplicated if there were quotes in between,
    because the legacy rules special-case the third quote.
    """
    is_daily = "trade_date" in series.keys
    partition_key, partitions = (
        (F.col("trade_date"), batch.dates) if is_daily else (None, UNPARTITIONED)
    )
    state = StateSpec(
        "trades",
        schema_of(batch.quotes.select(*series.keys, *_STATE_FIELDS)),
        partition_key,
    )
    trades = prepend_state_rows(
        batch.recall(state, partitions), batch.quotes.where(turnover.is_traded())
    )
    series_stats = aggregate(
        trades,
        series.keys,
        series.order,
        quote_count=row_count(),
        **{f"first_{field}": first(field) for field in _STATE_FIELDS},
        **{f"last_{field}": last(field) for field in _STATE_FIELDS},
    )
    first_quote, last_quote = (
        F.struct(*(F.col(f"{prefix}_{field}").alias(field) for field in _STATE_FIELDS))
        for prefix in ("first", "last")
    )
    state_rows = F.slice(
        F.array(first_quote, last_quote, last_quote),
        1,
        F.least("quote_count", F.lit(3)),
    )
    batch.save(state, series_stats.select(*series.keys, F.inline(state_rows)))
    return trades


def _publish_leaderboard(
    leaderboard: BatchTable, new_entries: DataFrame, size: int, batch_id: int
) -> None:
    previous_entries = leaderboard.read_batch(
        new_entries.sparkSession, batch_id - 1
    ).drop("place")
    candidates = new_entries.select(*previous_entries.columns).unionByName(
        previous_entries
    )
    leaderboard.write(
        rank_top_n(candidates, [F.desc("rate"), "msg_offset"], size), batch_id
    )
