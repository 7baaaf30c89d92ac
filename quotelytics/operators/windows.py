"""Sliding time windows and time ranges for batch queries.

Quotes are first pre-aggregated into panes, one per stock and slide interval. Panes are then
partitioned into fixed-length spans, and those near a span boundary are replicated to the adjacent
span. A task therefore never holds more than about an hour of panes for one stock.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelytics.functions.clock import floor_to
from quotelytics.functions.evaluation import with_columns_evaluated_once
from quotelytics.rules import FastChangeRule

_PANES_PER_SPAN = 720


def pane_start(rule: FastChangeRule) -> Column:
    """Return the start time of the pane containing a quote, aliased as ``pane_start``."""
    return floor_to(F.col("epoch_s"), rule.slide_s).alias("pane_start")


def spans_between(start_s: Column, end_s: Column, rule: FastChangeRule) -> Column:
    """Explode the inclusive range ``start_s`` to ``end_s`` into the starts of overlapping spans."""
    span_s = _PANES_PER_SPAN * rule.slide_s
    return _explode_sequence(floor_to(start_s, span_s), floor_to(end_s, span_s), span_s)


def total(*counts: Column) -> Column:
    """Sum the ``counts`` columns, treating nulls as zero."""
    return sum(F.coalesce(count, F.lit(0)) for count in counts)


def aggregate_sliding_windows(
    panes: DataFrame, key: str, rule: FastChangeRule, **merge_fns: Callable[..., Column]
) -> DataFrame:
    """Aggregate panes into one row per ``key`` and ``window_start``, omitting empty windows.

    ``merge_fns`` maps each pane column to a function, such as ``least``, that combines its values
    within a window. The values are passed in time order, padded with nulls.

    Each window is emitted from its first pane, using ``lead`` to read the others. This avoids
    replicating each pane into all of its windows and then grouping the copies.
    """
    pane = F.col("pane_start")
    span = F.col("span")
    window_start = F.col("window_start")
    span_window = Window.partitionBy(span, key).orderBy(pane)
    # ``least`` and ``greatest`` need two arguments even when a window has only one pane.
    offsets = range(max(rule.window_s // rule.slide_s, 2))
    lead_cols = {
        f"{column}_{n}": F.lead(column, n).over(span_window)
        for column in ("pane_start", *merge_fns)
        for n in offsets
    }
    earliest_start = pane - (rule.window_s - rule.slide_s)
    start_bounds = {
        "first_start": F.greatest(
            earliest_start, F.lag(pane).over(span_window) + rule.slide_s, span
        ),
        "last_start": F.least(pane, span + (_PANES_PER_SPAN - 1) * rule.slide_s),
    }

    def get_window_values(column: str) -> list[Column]:
        window_end = window_start + rule.window_s
        return [
            F.when(F.col(f"pane_start_{n}") < window_end, F.col(f"{column}_{n}"))
            for n in offsets
        ]

    windows = (
        panes.withColumn("span", spans_between(earliest_start, pane, rule))
        .withColumns({**lead_cols, **start_bounds})
        .where(F.col("first_start") <= F.col("last_start"))
        .withColumn(
            "window_start",
            _explode_sequence(F.col("first_start"), F.col("last_start"), rule.slide_s),
        )
        .drop(*merge_fns)
    )
    merged_cols = {
        column: merge_fn(*get_window_values(column))
        for column, merge_fn in merge_fns.items()
    }
    return with_columns_evaluated_once(windows, **merged_cols).select(
        key, window_start, *merge_fns
    )


def _explode_sequence(start: Column, stop: Column, step: int) -> Column:
    return F.explode(F.sequence(start, stop, F.lit(step)))
