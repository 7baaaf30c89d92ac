"""Cluster stocks by volatility and turnover so that alert thresholds can vary by cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.numbers import percent_change
from quotelytics.operators.selection import has, priced_quotes
from quotelytics.session import materialize

# K-means can converge to a poor local optimum, so it is run once per seed.
_SEEDS = (1, 2, 3)


def stock_profiles(quotes: DataFrame) -> DataFrame:
    """Compute the mean daily price range and turnover per stock code, both in percent."""
    return (
        priced_quotes(quotes)
        .where(has("turnover_rate") & (F.col("turnover_rate") >= 0))
        .groupBy("code", "trade_date")
        .agg(
            percent_change(F.min("price"), F.max("price")).alias("range_pct"),
            F.max("turnover_rate").alias("turnover_pct"),
        )
        .groupBy("code")
        .agg(
            F.avg("range_pct").alias("range_pct"),
            F.avg("turnover_pct").alias("turnover_pct"),
        )
    )


def cluster_stocks(quotes: DataFrame, model_dir: str, k: int = 3) -> DataFrame:
    """Cluster log-scaled stock profiles with k-means and save the model to a new directory.

    ``cluster_no`` starts at 0 and is ordered by ascending mean price range.
    """
    profiles = materialize(stock_profiles(quotes), "stock-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    feature_vector = array_to_vector(
        F.array(F.log1p("range_pct"), F.log1p("turnover_pct"))
    )
    features_df = profiles.withColumn("features", feature_vector)
    candidates = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-4).fit(features_df)
        for seed in _SEEDS
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    model.save(model_dir)

    predictions = model.transform(features_df)
    mean_ranges = predictions.groupBy("prediction").agg(
        F.avg("range_pct").alias("range_pct")
    )
    clusters_by_range = [
        row.prediction for row in mean_ranges.orderBy("range_pct").take(k)
    ]
    cluster_no = F.array_position(F.lit(clusters_by_range), F.col("prediction")) - 1
    return predictions.select(
        *profiles.columns, cluster_no.cast("int").alias("cluster_no")
    )
