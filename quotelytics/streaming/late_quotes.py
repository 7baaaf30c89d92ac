"""A side output for late quotes.

Spark's watermark advances only between micro-batches and drops late data. Here each quote is
compared with all earlier arrivals, so the result is independent of batch boundaries and no quote
is lost.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.operators.lateness import missed_all_windows, with_lag
from quotelytics.session import cached
from quotelytics.sources.tables import BatchTable, schema_of
from quotelytics.sources.topics import FolderTopic
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.carried import StateSpec
from quotelytics.streaming.ordered import OrderedBatch, foreach_ordered_batch
from quotelytics.streaming.windowed import LIVE_WATERMARK, Watermark

_MAX_EVENT_TIME_STATE = StateSpec("clock", "newest_s bigint")


class RoutedQuotes(NamedTuple):
    """The on-time and late outputs. Each quote appears in exactly one, with its ``lag_s``.

    On-time quotes go to a topic, so the next stage reads them in order and in bounded batches.
    """

    timely: FolderTopic
    late: BatchTable


def start_side_output(
    app: StreamApp, quotes: DataFrame, watermark: Watermark = LIVE_WATERMARK
) -> RoutedQuotes:
    """Route quotes that arrive after all their alert windows have closed to a side output."""
    valid_quotes = watermark.divert_future(app, quotes, "routing")
    return start_routing(app, valid_quotes, missed_all_windows(watermark.tolerance_s))


def start_routing(app: StreamApp, quotes: DataFrame, is_late: Column) -> RoutedQuotes:
    """Split quotes into on-time and late outputs. ``is_late`` may use ``newest_s`` and ``lag_s``."""
    schema = f"{schema_of(quotes)}, lag_s bigint"
    outputs = RoutedQuotes(
        FolderTopic(app.path("timely_quotes"), schema),
        app.batch_table("late_quotes", schema),
    )

    def route_batch(batch: OrderedBatch) -> None:
        (previous_max_s,) = batch.recall(_MAX_EVENT_TIME_STATE).first() or (None,)
        quotes_with_lag = with_lag(batch.quotes, "msg_offset", previous_max_s)
        with cached(
            quotes_with_lag.withColumn("late", is_late.eqNullSafe(True))
        ) as flagged:
            outputs.late.write(flagged.where("late"), batch.batch_id)
            on_time = flagged.where("not late").select(*quotes.columns, "lag_s")
            outputs.timely.load(on_time, f"batch-{batch.batch_id}", min_triggers=1)
        max_event_time = F.greatest(F.max("epoch_s"), F.lit(previous_max_s)).alias(
            "newest_s"
        )
        batch.save(_MAX_EVENT_TIME_STATE, batch.quotes.agg(max_event_time))

    foreach_ordered_batch(app, quotes, "routing", route_batch)
    return outputs
