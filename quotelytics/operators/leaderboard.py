"""Top-N rankings and snapshot history for running leaderboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelytics.operators.series import SLICE, earlier
from quotelytics.schema import QUOTE_ORDER
from quotelytics.session import materialize


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` rows by ``order_by``, overall or ``per`` group, ranked in ``place``.

    Spark applies either limit in each task before the shuffle, so no task receives a whole group.
    """
    if size < 1:
        raise ValueError("a board needs at least one place")
    if not per:
        # In a single partition, monotonically_increasing_id is consecutive from 0.
        top_rows = df.orderBy(*order_by).limit(size).coalesce(1)
        return top_rows.withColumn(
            "place", (F.monotonically_increasing_id() + 1).cast("int")
        )
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= size)


def build_leaderboard_history(entries: DataFrame, size: int) -> DataFrame:
    """Return a snapshot of the top ``size`` rates after each entry that changes the leaderboard.

    ``entries`` must be sliced in quote order and have a ``name`` and a ``rate``. Earlier entries
    win ties, and entries never expire.

    A slice's initial leaderboard depends only on the top ``size`` entries of each earlier slice.
    Once that is computed, all slices replay their own entries in parallel.
    """
    sort_key = F.struct(
        (-F.col("rate")).alias("descending_rate"), *QUOTE_ORDER, "name", "rate"
    )
    entries = materialize(entries, "board-entries").withColumn("entry", sort_key)
    rank_cols = [f"held_{rank}" for rank in range(1, size + 1)]

    # At most size * MAX_SLICES rows pass through this global window, and MAX_SLICES are broadcast.
    top_per_slice = rank_top_n(
        entries, [F.desc("rate"), *QUOTE_ORDER], size, per=[SLICE]
    )
    empty_states = top_per_slice.withColumns(
        {rank_col: F.lit(None) for rank_col in rank_cols}
    )
    initial_states = (
        _with_previous_leaderboard(
            empty_states, Window.orderBy(SLICE, "place"), rank_cols
        )
        .where(F.col("place") == 1)
        .select(SLICE, *rank_cols)
    )

    cutoff_entry = F.col(rank_cols[-1])
    enters_top_n = cutoff_entry.isNull() | (F.col("entry") < cutoff_entry)
    candidates = entries.join(F.broadcast(initial_states), SLICE).where(enters_top_n)
    replayed = _with_previous_leaderboard(
        candidates, Window.partitionBy(SLICE).orderBy(*QUOTE_ORDER), rank_cols
    )
    snapshot = F.slice(
        F.sort_array(F.array_compact(F.array("entry", *rank_cols))), 1, size
    )
    return (
        replayed.where(enters_top_n)
        .select(
            F.col("seq").alias("trigger_seq"),
            F.posexplode(snapshot).alias("index", "holder"),
        )
        .select(
            "trigger_seq",
            (F.col("index") + 1).alias("place"),
            "holder.seq",
            "holder.name",
            "holder.rate",
        )
    )


def _with_previous_leaderboard(
    df: DataFrame, window: WindowSpec, rank_cols: Sequence[str]
) -> DataFrame:
    """Update ``rank_cols`` from the initial leaderboard to its state just before each ``entry``.

    Each rank keeps the smaller of its current entry and the incoming candidate, and passes the
    larger on to the next rank. Each rank can therefore be computed as one running minimum.
    """
    df = df.withColumn("_challenger", F.col("entry"))
    for rank_col in rank_cols:
        preceding_min = F.min("_challenger").over(earlier(window))
        both_present = F.col(rank_col).isNotNull() & F.col("_challenger").isNotNull()
        df = df.withColumn(rank_col, F.least(rank_col, preceding_min)).withColumn(
            "_challenger", F.when(both_present, F.greatest(rank_col, "_challenger"))
        )
    return df.drop("_challenger")
