"""Forecast each stock's next trading day turnover rate as a baseline for unusual activity."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.models.holdout import SCORED_DAYS, fit_and_save, split_by_date
from quotelytics.operators.selection import dated_quotes

FEATURES = ("gap_to_usual", "gap_to_day_before")

# Maximum number of preceding trading days averaged to get a stock's baseline turnover.
_BASELINE_DAYS = 60


def turnover_examples(quotes: DataFrame) -> DataFrame:
    """Build ``actual``, ``previous`` and features per stock-day, excluding each code's first day.

    Turnover varies multiplicatively and reverts to a per-stock mean, so the label is the log change
    and the features measure how far the previous day deviated from the days before it.
    """
    window = Window.partitionBy("code").orderBy("trade_date")
    log_actual = F.log("actual")
    log_previous = F.lag(log_actual).over(window)
    log_baseline = F.avg(log_actual).over(window.rowsBetween(-_BASELINE_DAYS, -1))
    return (
        dated_quotes(quotes, "code", "turnover_rate")
        .where(F.col("turnover_rate") > 0)
        .groupBy("code", "trade_date")
        .agg(F.max("turnover_rate").alias("actual"))
        .withColumns(
            {
                "previous": F.lag("actual").over(window),
                "label": log_actual - log_previous,
                "gap_to_usual": log_baseline - log_previous,
                "gap_to_day_before": F.zeroifnull(
                    F.lag(log_actual, 2).over(window) - log_previous
                ),
            }
        )
        .where(F.col("previous").isNotNull())
    )


def forecast_turnover(
    quotes: DataFrame, model_dir: str, holdout_days: int = SCORED_DAYS
) -> DataFrame:
    """Fit a ridge regression on the earlier dates, save it, and forecast the holdout dates.

    If the training set has no turnover changes, no model is fitted and the forecast falls back to
    the previous day's turnover.
    """
    train_df, holdout_df = split_by_date(turnover_examples(quotes), holdout_days)
    if train_df.where(F.col("label") != 0).isEmpty():
        holdout_df = holdout_df.withColumn("prediction", F.lit(0.0))
    else:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(regParam=0.01, solver="normal"),
        ]
        holdout_df = fit_and_save(stages, train_df, model_dir).transform(holdout_df)
    forecast = (F.col("previous") * F.exp("prediction")).alias("forecast")
    return holdout_df.select("code", "trade_date", "actual", "previous", forecast)
