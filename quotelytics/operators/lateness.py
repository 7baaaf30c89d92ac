"""Event-time lag and late data detection for out-of-order quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import floor_to
from quotelytics.operators.selection import complete_quotes
from quotelytics.operators.series import Series, with_slices
from quotelytics.rules import DISORDER_TOLERANCE_S, FAST_CHANGE, FastChangeRule


def with_lag(
    sliced: DataFrame, arrival_col: str, initial_max_s: int | None = None
) -> DataFrame:
    """Add ``newest_s``, the maximum event time of earlier arrivals, and the ``lag_s`` behind it.

    The input must be sliced by ``arrival_col``. ``initial_max_s`` is the maximum event time seen
    before this input; without it, the first quote's lag is null.
    """
    series = Series((), (arrival_col,))
    return (
        series.scan(sliced, newest_s=series.earlier_max("epoch_s"))
        .withColumn("newest_s", F.greatest("newest_s", F.lit(initial_max_s)))
        .withColumn("lag_s", F.col("newest_s") - F.col("epoch_s"))
    )


def count_missed_windows(
    tolerance_s: int = DISORDER_TOLERANCE_S, rule: FastChangeRule = FAST_CHANGE
) -> Column:
    """Count a quote's alert windows that had closed when it arrived, based on ``newest_s``."""
    watermark = F.col("newest_s") - tolerance_s
    closed_count = F.floor(
        (watermark - floor_to(F.col("epoch_s"), rule.slide_s)) / rule.slide_s
    )
    return F.least(
        F.greatest(closed_count, F.lit(0)), F.lit(rule.window_s // rule.slide_s)
    ).cast("int")


def missed_all_windows(
    tolerance_s: int = DISORDER_TOLERANCE_S, rule: FastChangeRule = FAST_CHANGE
) -> Column:
    """Return whether a quote arrived after all of its alert windows had closed."""
    return count_missed_windows(tolerance_s, rule) == rule.window_s // rule.slide_s


def find_late_quotes(
    quotes: DataFrame,
    tolerance_s: int = DISORDER_TOLERANCE_S,
    rule: FastChangeRule = FAST_CHANGE,
) -> DataFrame:
    """Return the complete historical quotes that arrived too late for at least one alert window."""
    quotes_with_lag = with_lag(complete_quotes(with_slices(quotes, ["seq"])), "seq")
    return quotes_with_lag.select(
        "seq",
        "name",
        "epoch_s",
        "newest_s",
        "lag_s",
        count_missed_windows(tolerance_s, rule).alias("missed_windows"),
        missed_all_windows(tolerance_s, rule).alias("wholly_late"),
    ).where(F.col("missed_windows") > 0)
