"""Heavy-hitter detection: find the stocks with the most messages using bounded state.

Each micro-batch is aggregated in parallel, merged with the previous batch's summary, and written
under its own batch ID. A batch replayed after a restart therefore produces the same rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.operators.leaderboard import rank_top_n
from quotelytics.sources.tables import BatchTable
from quotelytics.streaming.app import StreamApp

HEAVY_STOCK_COUNTERS = 200


def start_message_counts(
    app: StreamApp, quotes: DataFrame, capacity: int = HEAVY_STOCK_COUNTERS
) -> BatchTable:
    """Maintain a Misra-Gries summary of message counts per code, in at most ``capacity`` rows.

    Counts are never overestimated, and are underestimated by at most ``total / (capacity + 1)``.
    An additional row with a null code holds the exact total.
    """
    summaries = app.batch_table("message_counts", "code string, count bigint")
    count = F.col("count")
    is_total = F.col("code").isNull()

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = (
            summaries.read_batch(app.spark, batch_id - 1)
            .unionByName(batch_df.rollup("code").count())
            .groupBy("code")
            .agg(F.sum(count).alias("count"))
        )
        top_df = rank_top_n(
            merged_df, [count.desc(), F.asc_nulls_first("code")], capacity + 2
        )
        decrement = F.max(F.when(F.col("place") == capacity + 2, count)).over(
            Window.partitionBy()
        )
        new_count = F.when(is_total, count).otherwise(count - F.zeroifnull(decrement))
        summaries.write(
            top_df.select("code", new_count.alias("count")).where(count > 0), batch_id
        )

    app.on_each_batch(quotes.select("code"), "message_counts", update_summary)
    return summaries


def report(
    summary: DataFrame, min_share: float = 0.05, capacity: int = HEAVY_STOCK_COUNTERS
) -> DataFrame:
    """Return the codes in a summary that may account for at least ``min_share`` of all messages."""
    total = F.max("count").over(Window.partitionBy())
    estimates = summary.select(
        "code", F.col("count").alias("count_estimate"), total.alias("total_count")
    )
    threshold = F.col("total_count") * (min_share - 1 / (capacity + 1))
    return estimates.where(
        F.col("code").isNotNull() & (F.col("count_estimate") >= threshold)
    )
