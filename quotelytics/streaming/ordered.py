"""Stateful micro-batch processing of a quote stream in offset order.

A stateful group function would process all of a hot key's rows in a micro-batch in one task.
Instead, each batch is sliced by offset and goes through the same operators as historical data.
State needed by later batches is stored in small tables inside the checkpoint.
"""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.operators.envelopes import require_single_partition
from quotelytics.operators.series import SLICE, with_slices
from quotelytics.schema import OFFSET_ORDER
from quotelytics.session import cached, narrowed_shuffles
from quotelytics.sources import folders
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.carried import UNPARTITIONED, StateTables, StateSpec

# Decoded quote columns required by every ordered job.
POSITION_COLUMNS = ("partition_id", "msg_offset")

_STATE_SLICE = -1

# Live batches are far smaller than catch-up batches, so the task count scales with batch size.
_QUOTES_PER_TASK = 5000


class OrderedBatch:
    """A micro-batch of ``rows`` with its trade ``dates``, if any, and access to saved state."""

    def __init__(
        self,
        rows: DataFrame,
        dates: list[str],
        batch_id: int,
        state_tables: StateTables,
    ) -> None:
        self.rows = rows
        self.dates = dates
        self.batch_id = batch_id
        self._carried = state_tables
        self._parts: dict[str, Collection[str]] = {}

    @cached_property
    def quotes(self) -> DataFrame:
        """The batch's rows, sliced by offset."""
        return with_slices(self.rows, OFFSET_ORDER)

    def recall(
        self, state: StateSpec, partitions: Collection[str] = UNPARTITIONED
    ) -> DataFrame:
        """Load the state that earlier batches saved in ``partitions``; empty in the first batch."""
        self._parts[state.name] = partitions
        return self._carried.recall(
            self.rows.sparkSession, state, partitions, self.batch_id
        )

    def save(self, state: StateSpec, df: DataFrame) -> DataFrame:
        """Replace the loaded state partitions with ``df`` and return the stored copy."""
        return self._carried.save(df, state, self._parts[state.name], self.batch_id)


def foreach_ordered_batch(
    app: StreamApp,
    quotes: DataFrame,
    name: str,
    handler: Callable[[OrderedBatch], None],
) -> None:
    """Start a query that evaluates each micro-batch once and passes it to ``handler``.

    The query fails on a quote from a second partition, as offsets are ordered only within one.
    """
    state_tables = StateTables(f"{app.checkpoint(name)}/carried")
    seen_partitions_dir = f"{app.checkpoint(name)}/partition"
    trade_date = F.col("trade_date") if "trade_date" in quotes.columns else F.lit(None)
    summary_exprs = (
        F.count("*"),
        F.collect_set("partition_id"),
        F.collect_set(trade_date.cast("string")),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(batch):
            quote_count, partitions, dates = batch.agg(*summary_exprs).first()
            require_single_partition(
                {*partitions, *map(int, folders.list_names(spark, seen_partitions_dir))}
            )
            for partition in partitions:
                folders.create(spark, f"{seen_partitions_dir}/{partition}")
            with narrowed_shuffles(spark, get_task_count(quote_count)):
                handler(OrderedBatch(batch, dates, batch_id, state_tables))

    app.on_each_batch(quotes, name, process_batch)


def get_task_count(quote_count: int) -> int:
    """Return the number of tasks to use for a micro-batch of this size."""
    return quote_count // _QUOTES_PER_TASK + 1


def prepend_state_rows(state_df: DataFrame, sliced_df: DataFrame) -> DataFrame:
    """Add state rows from earlier batches as a slice that sorts before all of ``sliced_df``."""
    state_slice = state_df.withColumn(SLICE, F.lit(_STATE_SLICE))
    return sliced_df.unionByName(state_slice, allowMissingColumns=True)


def is_current_batch() -> Column:
    """Return a predicate matching the current batch's rows in :func:`prepend_state_rows` output."""
    return F.col(SLICE) != _STATE_SLICE
