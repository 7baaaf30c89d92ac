"""Predict whether a stock's next price change is up from its streak, range and turnover."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.numbers import is_finite
from quotelytics.models.holdout import SCORED_DAYS, fit_and_save, split_by_date
from quotelytics.operators.daily import STOCK_DAY_KEYS
from quotelytics.operators.selection import priced_quotes
from quotelytics.operators.series import Series, with_slices
from quotelytics.operators.trend import with_streaks
from quotelytics.session import materialize

FEATURES = ("direction", "streak_length", "habit", "range_position", "turnover_push")

# Pseudocount of neutral moves that smooths a stock's continuation bias (``habit``) towards zero.
_NEUTRAL_MOVES = 20


def move_examples(quotes: DataFrame) -> DataFrame:
    """Build ``label`` and features for each price change followed by another on the same day.

    Only the label uses future data. Non-directional features are signed by the move direction so
    that a linear model can learn when a move tends to continue.
    """
    series = Series(STOCK_DAY_KEYS)
    move, price = F.col("move"), F.col("price")
    columns = [*series.slice_keys, *series.order, price, "turnover_rate"]
    streaks = with_streaks(priced_quotes(with_slices(quotes)).select(*columns), series)
    moves = materialize(
        streaks.where(move != 0).select(*columns, move, "move_count"), "moves"
    )
    enriched_moves = series.scan(
        moves,
        next_move=series.following(move),
        previous_turnover=series.previous("turnover_rate"),
        high=series.earlier_max(price),
        low=series.earlier_min(price),
    ).join(_continuation_bias(moves, series), series.slice_keys, "left")
    high = F.greatest("high", price)
    low = F.least("low", price)
    turnover_delta = F.col("turnover_rate") - F.col("previous_turnover")
    features = {
        "direction": move.cast("double"),
        "streak_length": move * F.log1p("move_count"),
        "habit": move * F.col("habit"),
        "range_position": F.try_divide(price - low, high - low) - 0.5,
        "turnover_push": move * F.tanh(turnover_delta * 10),
    }
    return enriched_moves.where(F.col("next_move").isNotNull()).select(
        "seq",
        *STOCK_DAY_KEYS,
        (F.col("next_move") > 0).cast("int").alias("label"),
        *(
            F.when(is_finite(features[f]), features[f]).otherwise(0.0).alias(f)
            for f in FEATURES
        ),
    )


def _continuation_bias(moves: DataFrame, series: Series) -> DataFrame:
    """Compute, per slice, the stock's tendency on earlier dates to continue (1) or reverse (-1)."""
    history_window = (
        Window.partitionBy("code")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    bias_sum, count = (
        F.sum(column).over(history_window) for column in ("lean", "count")
    )
    slices = moves.groupBy(*series.slice_keys).agg(
        F.sum(F.when(F.col("move_count") > 0, 1).otherwise(-1)).alias("lean"),
        F.count("*").alias("count"),
    )
    return slices.select(
        *series.slice_keys, (bias_sum / (count + _NEUTRAL_MOVES)).alias("habit")
    )


def score_next_moves(
    quotes: DataFrame, model_dir: str, holdout_days: int = SCORED_DAYS
) -> DataFrame:
    """Fit a logistic regression on the earlier dates, save it, and score the holdout dates.

    If the training set is empty, no model is fitted and every move gets a probability of 0.5.
    """
    train_df, holdout_df = split_by_date(move_examples(quotes), holdout_days)
    if train_df.isEmpty():
        holdout_df = holdout_df.withColumn("p_up", F.lit(0.5))
    else:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
        ]
        holdout_df = fit_and_save(stages, train_df, model_dir).transform(holdout_df)
        holdout_df = holdout_df.withColumn(
            "p_up", vector_to_array(F.col("probability"))[1]
        )
    predicted = (F.col("p_up") >= 0.5).cast("int").alias("predicted")
    return holdout_df.select("seq", "code", "label", "p_up", predicted)
