"""Price streak detection and sustained trend alerts.

A stock's first quote starts a rising streak. A quote that reverses direction starts a new streak,
which excludes the preceding peak or trough. An unchanged price leaves the streak state unchanged,
so any alert is repeated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.clock import trade_date
from quotelytics.functions.numbers import move_sign, percent_of, round_half_up
from quotelytics.operators.selection import complete_quotes, filter_by_scope
from quotelytics.operators.series import (
    SLICE,
    Series,
    earlier,
    cumulative_frame,
    with_slices,
)
from quotelytics.rules import BY_NAME, TREND, AlertScope, TrendRule
from quotelytics.schema import QUOTE_ORDER

_STOCK_SERIES = Series(("name",))
_STREAK_STATE_COLUMNS = (
    "price",
    "direction",
    "streak_no",
    "move_count",
    "start",
    "prices",
)


def compute_mid_prices(quotes: DataFrame) -> DataFrame:
    """Compute the midpoint between each complete quote's price and the stock's previous price."""
    lagged = _STOCK_SERIES.scan(
        complete_quotes(with_slices(quotes)),
        previous_price=_STOCK_SERIES.previous("price"),
    )
    mid_price = (F.col("price") + F.col("previous_price")) / 2
    return lagged.select(
        "seq", "name", "price", "previous_price", mid_price.alias("mid_price")
    )


def count_price_changes(quotes: DataFrame) -> DataFrame:
    """Compute each complete quote's move direction and the stock's running price change count."""
    price_runs = _STOCK_SERIES.number_runs(
        complete_quotes(with_slices(quotes)), F.col("price")
    )
    move = F.coalesce(move_sign(F.col("previous_value"), F.col("price")), F.lit(0))
    return price_runs.select(
        "seq",
        "name",
        "price",
        move.alias("move"),
        (F.col("run_no") - 1).alias("change_count"),
        F.col("run_no").alias("level_count"),
    )


def with_streaks(
    sliced: DataFrame, series: Series, end_states: DataFrame | None = None
) -> DataFrame:
    """Add the current streak state to each quote of a sliced ``series``.

    Adds ``move`` (null on a first quote), ``streak_no``, ``direction``, ``move_count``, ``prices``
    and ``start``, a struct of the starting quote's sort key and price. Price paths are computed
    only if ``prices`` is selected. Pass ``end_states`` to reuse an existing result of
    :func:`streaks_at_slice_ends`.

    The quotes are shuffled once, with all their columns.
    """
    price = F.col("price")
    move = F.col("move")
    local_streak_no = F.col("_turns")
    partitioned = series.distribute_once(sliced)
    end_states = (
        _streaks_at_ends(partitioned, series) if end_states is None else end_states
    )
    lagged_cols = (
        F.lag(name).over(series.across).alias(f"_old_{name}")
        for name in _STREAK_STATE_COLUMNS
    )
    carried_state = end_states.select(*series.slice_keys, *lagged_cols)
    previous_direction = F.last(F.when(move != 0, move), ignorenulls=True).over(
        earlier(series.inside)
    )
    starts_streak = move.isNull() | (move == -F.col("_heading"))
    moves = (
        partitioned.withColumn("_previous", F.lag(price).over(series.inside))
        .join(carried_state, series.slice_keys, "left")
        .withColumn("move", move_sign(F.coalesce("_previous", "_old_price"), price))
        .withColumn(
            "_heading", F.coalesce(previous_direction, "_old_direction", F.lit(1))
        )
        .withColumn(
            "_turns", F.count_if(starts_streak).over(cumulative_frame(series.inside))
        )
    )

    streak_window = cumulative_frame(
        Window.partitionBy(*series.slice_keys, local_streak_no).orderBy(*series.order)
    )
    changed_price = F.when(~move.eqNullSafe(0), price)
    local_price_count = F.count(changed_price).over(streak_window)
    local_prices = F.collect_list(changed_price).over(streak_window)
    local_start = F.first(F.struct(*series.order, price)).over(streak_window)
    continues_streak = local_streak_no == 0
    carried_prices = F.when(continues_streak, F.col("_old_prices")).otherwise(F.array())
    state_cols = {
        "streak_no": F.coalesce("_old_streak_no", F.lit(0)) + local_streak_no,
        "direction": F.when(move != 0, move).otherwise(F.col("_heading")),
        "move_count": F.when(continues_streak, F.col("_old_move_count")).otherwise(-1)
        + local_price_count,
        "prices": F.concat(carried_prices, local_prices),
        "start": F.when(continues_streak, F.col("_old_start")).otherwise(local_start),
    }
    return moves.withColumns(state_cols).select(*sliced.columns, "move", *state_cols)


def _slice_boundary_legs(partitioned: DataFrame, series: Series) -> DataFrame:
    """Reduce each slice to the three legs that can be part of an adjacent slice's streak.

    Leg 0 is the slice's first price, whose direction depends on the previous slice. Each later leg
    is a run of moves in one direction. From leg 2 onward, every leg starts a new streak, so only
    legs 0 and 1 and the last leg are kept.
    """
    price = F.col("price")
    move = F.col("step")
    leg = F.col("leg")
    previous_direction = F.last(F.when(move != 0, move), ignorenulls=True).over(
        earlier(series.inside)
    )
    starts_leg = (move != 0) & ~move.eqNullSafe(F.col("heading"))
    points = (
        partitioned.withColumn(
            "step", move_sign(F.lag(price).over(series.inside), price)
        )
        .where(~move.eqNullSafe(0))
        .withColumn("heading", previous_direction)
        .withColumn("leg", F.count_if(starts_leg).over(cumulative_frame(series.inside)))
        .withColumn("last_leg", F.max(leg).over(Window.partitionBy(*series.slice_keys)))
        .where((leg <= 1) | (leg == F.col("last_leg")))
    )
    point = F.struct(*series.order, price)
    return points.groupBy(*series.slice_keys, leg, move, "last_leg").agg(
        F.count("*").alias("points"),
        F.min(point).alias("start"),
        F.max(point)["price"].alias("price"),
        F.sort_array(F.collect_list(point))["price"].alias("prices"),
    )


def streaks_at_slice_ends(sliced: DataFrame, series: Series) -> DataFrame:
    """Return the last price and final streak state for each slice of each series."""
    return _streaks_at_ends(series.distribute(sliced), series)


def _streaks_at_ends(partitioned: DataFrame, series: Series) -> DataFrame:
    leg = F.col("leg")
    entry_move = F.col("entry")
    direction = F.col("direction")
    leg_window = Window.partitionBy(*series.keys).orderBy(SLICE, leg)
    boundary_move = move_sign(F.lag("price").over(leg_window), F.col("start.price"))
    new_streaks = F.when(leg > 1, leg - F.lag(leg).over(leg_window)).otherwise(
        (direction != F.lag(direction, default=0).over(leg_window)).cast("int")
    )
    streak_window = cumulative_frame(
        Window.partitionBy(*series.keys, "streak_no").orderBy(SLICE, leg)
    )
    has_moved = entry_move != 0
    states = (
        _slice_boundary_legs(partitioned, series)
        .withColumn("entry", F.coalesce("step", boundary_move, F.lit(1)))
        .withColumn(
            "direction",
            F.last(F.when(has_moved, entry_move), ignorenulls=True).over(
                cumulative_frame(leg_window)
            ),
        )
        .withColumn("new_streaks", new_streaks)
        .withColumn(
            "streak_no", F.sum("new_streaks").over(cumulative_frame(leg_window))
        )
        .withColumns(
            {
                "move_count": F.sum(F.when(has_moved, F.col("points"))).over(
                    streak_window
                )
                - 1,
                "start": F.first("start").over(streak_window),
                "prices": F.flatten(
                    F.collect_list(F.when(has_moved, F.col("prices"))).over(
                        streak_window
                    )
                ),
            }
        )
    )
    return states.where(leg == F.col("last_leg")).select(
        *series.slice_keys, *_STREAK_STATE_COLUMNS
    )


def compute_streaks(quotes: DataFrame, scope: AlertScope = BY_NAME) -> DataFrame:
    """Return the price and the stock's streak state after each quote in ``scope``."""
    sliced = filter_by_scope(with_slices(quotes), scope)
    prices = sliced.select(*QUOTE_ORDER, "name", "code", "price", SLICE)
    states = with_streaks(prices, Series((scope.key,)))
    return states.withColumn("trade_date", trade_date(F.col("epoch_s")))


def filter_sustained_trends(states: DataFrame, rule: TrendRule = TREND) -> DataFrame:
    """Keep the streak states that exceed both alert thresholds, and add their ``rate``."""
    start_price = F.col("start.price")
    abs_change = F.col("direction") * (F.col("price") - start_price)
    return (
        states.where(F.col("move_count") > rule.warn_count)
        .withColumn("rate", round_half_up(percent_of(abs_change, start_price), 2))
        .where(F.col("rate") > rule.threshold_pct)
    )


def trend_alerts(
    quotes: DataFrame, rule: TrendRule = TREND, scope: AlertScope = BY_NAME
) -> DataFrame:
    """Return the quotes that trigger a trend alert, with their streak state and ``rate``."""
    return filter_sustained_trends(compute_streaks(quotes, scope), rule)


def find_trend_episodes(quotes: DataFrame, rule: TrendRule = TREND) -> DataFrame:
    """Return one row per streak that triggered an alert.

    Length and rate are non-decreasing within a streak, so alerts continue through its last quote
    and only the alert rows need to be aggregated.
    """
    return (
        trend_alerts(quotes, rule)
        .groupBy(
            F.col("start.seq").alias("start_seq"),
            "name",
            "direction",
            F.col("start.epoch_s").alias("start_s"),
        )
        .agg(
            F.min("epoch_s").alias("first_alert_s"),
            F.max("epoch_s").alias("end_s"),
            F.count("*").alias("alert_count"),
            F.max("move_count").alias("move_count"),
            F.max("rate").alias("rate"),
        )
    )


def sweep_thresholds(
    quotes: DataFrame,
    warn_counts: Sequence[int] = (2, 3, 4, 5, 6),
    basis_points: Sequence[int] = (10, 20, 30, 50, 100),
) -> DataFrame:
    """Count the alerts, and the streaks and stock names affected, for each pair of thresholds."""
    threshold_cols = ["warn_count", "warn_basis_points"]

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "warn_count", F.explode(F.lit(list(warn_counts)))
        ).withColumn("warn_basis_points", F.explode(F.lit(list(basis_points))))

    loosest_rule = TrendRule(min(warn_counts), min(basis_points) / 100)
    alert_counts = (
        explode_thresholds(trend_alerts(quotes, loosest_rule))
        .where(F.col("move_count") > F.col("warn_count"))
        .where(F.col("rate") > F.col("warn_basis_points") / 100)
        .groupBy(*threshold_cols, "name")
        .agg(
            F.count("*").alias("alerts"), F.count_distinct("streak_no").alias("streaks")
        )
        .groupBy(*threshold_cols)
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.sum("streaks").alias("streak_count"),
            F.count("*").alias("name_count"),
        )
    )
    threshold_grid = explode_thresholds(quotes.sparkSession.range(1)).select(
        *threshold_cols
    )
    return threshold_grid.join(alert_counts, threshold_cols, "left").fillna(0)
