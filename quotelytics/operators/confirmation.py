"""Confirm alerts against recent turnover jumps without materializing every alert-jump pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.clock import floor_to
from quotelytics.operators.series import Series
from quotelytics.rules import CONFIRMATION_WINDOW_S

JUMP_TOTALS = ("jump_count", "jump_volume")


def confirm_alerts(
    alerts: DataFrame, jumps: DataFrame, window_s: int = CONFIRMATION_WINDOW_S
) -> DataFrame:
    """Return the alerts confirmed by at least one jump, with the ``JUMP_TOTALS`` of those jumps.

    Both inputs must have ``name``, ``epoch_s`` and ``msg_offset``, and share the same offset
    slices. A jump confirms an alert with the same name if it arrived no later than the alert and is
    0 to ``window_s`` seconds older. Each alert is expanded to a probe row for each such second and
    unioned with the jumps, so that running sums in offset order give its totals.
    """
    jumps = jumps.withColumnRenamed("epoch_s", "second")
    probes = _expand_to_jump_seconds(alerts, jumps, window_s).withColumn(
        "is_probe", F.lit(1)
    )
    events = probes.unionByName(jumps, allowMissingColumns=True)
    series = Series(("name", "second"), ("msg_offset", "is_probe"))
    running_totals = series.scan(
        events.fillna(0, ["is_probe", *JUMP_TOTALS]),
        **{f"running_{total}": series.running_sum(total) for total in JUMP_TOTALS},
    )
    return (
        running_totals.where(F.col("is_probe") == 1)
        .groupBy(*alerts.columns)
        .agg(*(F.sum(f"running_{total}").alias(total) for total in JUMP_TOTALS))
        .where(F.col("jump_count") > 0)
    )


def _expand_to_jump_seconds(
    alerts: DataFrame, jumps: DataFrame, window_s: int
) -> DataFrame:
    """Range join each alert to every ``second`` in its window that has a jump for the same name."""
    second, bucket_s = F.col("second"), window_s + 1
    buckets = F.sequence(floor_to(second, bucket_s), second + window_s, F.lit(bucket_s))
    jump_seconds = (
        jumps.select("name", second).distinct().withColumn("span", F.explode(buckets))
    )
    return (
        alerts.withColumn("span", floor_to(F.col("epoch_s"), bucket_s))
        .join(jump_seconds, ["name", "span"])
        .where(second.between(F.col("epoch_s") - window_s, F.col("epoch_s")))
        .drop("span")
    )
