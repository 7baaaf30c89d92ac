"""Queries that fit a model to the quote history and apply it."""

from pyspark.sql import DataFrame, SparkSession

from quotelytics.models.behaviour import cluster_stocks
from quotelytics.models.next_move import score_next_moves
from quotelytics.models.turnover_forecast import forecast_turnover
from quotelytics.models.unusual_days import score_stock_days
from quotelytics.session import new_work_folder
from quotelytics.sources.datasets import read_quotes


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next move is up, per price change in the last three days."""
    return score_next_moves(
        read_quotes(spark, data_dir), new_work_folder(spark, "next-move-model")
    )


def daily_turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's turnover for the last three days from the preceding days."""
    return forecast_turnover(
        read_quotes(spark, data_dir), new_work_folder(spark, "turnover-model")
    )


def stock_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks by trading behaviour into low, medium and high activity groups."""
    return cluster_stocks(
        read_quotes(spark, data_dir), new_work_folder(spark, "behaviour-model")
    )


def unusual_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stock and day, measuring deviation from normal trading."""
    return score_stock_days(read_quotes(spark, data_dir))
