"""How unusual each stock-day is, judged by its prices, turnover and alerts.

Every measure is first taken relative to the stock's own median, so a stock that is always lively is
not always unusual. Normal trading is modelled as a Gaussian over these deviations, and a day's
score is its Mahalanobis distance from it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.clock import trade_date
from quotelytics.functions.numbers import percent_change
from quotelytics.operators.daily import STOCK_DAY_KEYS, stock_days
from quotelytics.operators.fast_change import fast_changes
from quotelytics.operators.measures import max_of
from quotelytics.operators.selection import has
from quotelytics.operators.trend import trend_alerts
from quotelytics.session import materialize

MEASURES = ("return", "range", "turnover", "fast_changes", "trend_alerts")

# A five-dimensional Gaussian lies beyond this distance once in a thousand draws.
ANOMALY_THRESHOLD = 4.53

# The least spread that a measure is credited with, so that a constant one divides nothing by zero.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class NormalDay:
    """The mean and covariance of the deviations in ``MEASURES``."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, deviations: DataFrame) -> "NormalDay":
        """Fit in one aggregation; without rows, all moments are 0."""
        means = [F.avg(measure) for measure in MEASURES]
        covariances = [
            F.covar_pop(row, column) for row in MEASURES for column in MEASURES
        ]
        moments = np.nan_to_num(
            np.array(deviations.agg(*means, *covariances).first(), float)
        )
        size = len(MEASURES)
        covariance = moments[size:].reshape(size, size) + _MIN_VARIANCE * np.eye(size)
        return cls(moments[:size], covariance)

    def score(self) -> Column:
        """The Mahalanobis distance of a row."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        axes = (
            sum(c * w for c, w in zip(self._centred(), row.tolist()))
            for row in whitening
        )
        return F.sqrt(sum(axis**2 for axis in axes))

    def main_cause(self) -> Column:
        """The measure that lies the most standard deviations from its mean."""
        spreads = np.sqrt(np.diag(self.covariance)).tolist()
        distances = (
            F.struct(
                (F.abs(centred) / spread).alias("distance"),
                F.lit(measure).alias("measure"),
            )
            for centred, spread, measure in zip(self._centred(), spreads, MEASURES)
        )
        return F.greatest(*distances)["measure"]

    def _centred(self) -> list[Column]:
        return [
            F.col(measure) - mean for measure, mean in zip(MEASURES, self.mean.tolist())
        ]


def day_measures(quotes: DataFrame) -> DataFrame:
    """Per code and date: return, range and turnover in percent, and the numbers of alerts."""
    turnover = F.greatest(
        F.when(has("turnover_rate"), F.col("turnover_rate")), F.lit(0.0)
    )
    days = stock_days(quotes, turnover_pct=max_of(turnover))
    fast = fast_changes(quotes).withColumn(
        "trade_date", trade_date(F.col("window_start"))
    )
    for alerts, name in (
        (fast, "fast_change_count"),
        (trend_alerts(quotes), "trend_alert_count"),
    ):
        counts = alerts.groupBy(*STOCK_DAY_KEYS).agg(F.count("*").alias(name))
        days = days.join(counts, list(STOCK_DAY_KEYS), "left").fillna(0, [name])
    return days.select(
        "code",
        "trade_date",
        "return_pct",
        percent_change(F.col("low"), F.col("high")).alias("range_pct"),
        "turnover_pct",
        "fast_change_count",
        "trend_alert_count",
    )


def score_stock_days(quotes: DataFrame) -> DataFrame:
    """Give every stock-day a ``score``, an ``is_unusual`` flag and the ``main_cause`` of its score.

    The model is fitted twice, the second time without the days that the first fit finds unusual,
    so that outliers do not widen what counts as normal.
    """
    days = day_measures(quotes)
    scaled = {
        "return": F.asinh("return_pct"),
        "range": F.log1p("range_pct"),
        "turnover": F.log1p("turnover_pct"),
        "fast_changes": F.log1p("fast_change_count"),
        "trend_alerts": F.log1p("trend_alert_count"),
    }
    stock = Window.partitionBy("code")
    deviations = materialize(
        days.withColumns(
            {m: scaled[m] - F.median(scaled[m]).over(stock) for m in MEASURES}
        ),
        "day-deviations",
    )
    rough = NormalDay.fit(deviations)
    normal = NormalDay.fit(deviations.where(rough.score() <= ANOMALY_THRESHOLD))
    return deviations.withColumn("score", normal.score()).select(
        *days.columns,
        "score",
        (F.col("score") > ANOMALY_THRESHOLD).alias("is_unusual"),
        normal.main_cause().alias("main_cause"),
    )
