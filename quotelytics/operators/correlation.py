"""Pairwise correlation of daily stock returns.

All pairs are evaluated without materializing a row per pair. Stocks are hashed into blocks of
bounded size, and each pair of blocks is a tile that one task correlates with a few matrix products.
A tile emits only each stock's top peers within it, or one edge per stock that preserves the tile's
connected components. The computation is quadratic in the number of stocks, independent of the
number of quotes, and evenly distributed across the cluster.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.operators.components import connected_components
from quotelytics.operators.daily import stock_days
from quotelytics.operators.leaderboard import rank_top_n
from quotelytics.session import materialize, partition_count, ship_task_code

MIN_SHARED_DAYS = 8
STOCKS_PER_BLOCK = 1000

# A variance below this fraction of its raw sum of squares suffers from catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-6


def find_top_peers(
    quotes: DataFrame,
    top_k: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = STOCKS_PER_BLOCK,
) -> DataFrame:
    """Return each code's ``top_k`` peers by highest correlation, breaking ties by lowest code."""

    def find_tile_peers(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        shared_days, correlation = _correlate(left, right, min_days)
        peers = [_top_k_per_row(left, right, shared_days, correlation, top_k)]
        if left is not right:
            peers.append(
                _top_k_per_row(right, left, shared_days.T, correlation.T, top_k)
            )
        return pd.concat(peers)

    schema = "code string, peer_code string, shared_days bigint, correlation double"
    candidates = _map_tiles(
        _return_series(quotes), find_tile_peers, schema, min_days, block_size
    )
    return rank_top_n(
        candidates, [F.desc("correlation"), "peer_code"], top_k, per=["code"]
    ).select("code", "place", "peer_code", "shared_days", "correlation")


def comovement_groups(
    quotes: DataFrame,
    min_correlation: float = 0.9,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = STOCKS_PER_BLOCK,
) -> DataFrame:
    """Group codes into connected components, linking pairs with at least ``min_correlation``."""

    def find_tile_edges(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        adjacency = _correlate(left, right, min_days)[1] >= min_correlation
        left_labels, right_labels = _label_tile_components(adjacency)
        sides = [(left, adjacency.sum(axis=1), left_labels)]
        # A diagonal tile has the same stocks on both sides, so avoid counting their edges twice.
        sides.append((right, adjacency.sum(axis=0) * (left is not right), right_labels))
        return pd.concat(
            side[["code"]]
            .assign(
                link_count=degree, neighbour=left["code"].to_numpy()[labels % len(left)]
            )
            .loc[labels < len(left)]
            for side, degree, labels in sides
        )

    series = _return_series(quotes)
    schema = "code string, link_count bigint, neighbour string"
    edges = materialize(
        _map_tiles(series, find_tile_edges, schema, min_days, block_size), "links"
    )
    degrees = edges.groupBy("code").agg(F.sum("link_count").alias("link_count"))
    roots = connected_components(edges.withColumnRenamed("code", "node"))
    members = (
        series.join(degrees, "code", "left")
        .join(roots.withColumnRenamed("node", "code"), "code", "left")
        .select(
            "code",
            F.zeroifnull("link_count").alias("link_count"),
            F.coalesce("root", "code").alias("group_code"),
        )
    )
    group_sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_code").select(
        *members.columns, "group_size"
    )


def _return_series(quotes: DataFrame) -> DataFrame:
    """Collect each code's daily returns into parallel ``days`` and ``returns`` arrays."""
    point = F.struct(
        F.unix_date("trade_date").alias("days"), F.col("return_pct").alias("returns")
    )
    series = (
        stock_days(quotes)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list(point)).alias("at"))
    )
    return materialize(series.select("code", "at.days", "at.returns"), "daily-returns")


def _map_tiles(
    series: DataFrame,
    tile_func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    min_days: int,
    block_size: int,
) -> DataFrame:
    """Call ``tile_func`` once per unordered pair of blocks, each sorted by code.

    For a diagonal tile, the same object is passed as both arguments.
    """

    def process_tile(tile_key: tuple, stocks: pd.DataFrame) -> pd.DataFrame:
        blocks = dict(list(stocks.sort_values("code").groupby("block")))
        if not all(block in blocks for block in tile_key):
            return pd.DataFrame()
        return tile_func(blocks[tile_key[0]], blocks[tile_key[1]])

    ship_task_code()
    block_count = max(math.ceil(series.count() / block_size), 1)
    # Tiles are small but CPU-bound, so set the partition count explicitly instead of by data size.
    task_count = min(
        math.comb(block_count + 1, 2), 4 * partition_count(series.sparkSession)
    )
    return (
        series.where(F.size("days") >= min_days)
        .withColumn("block", F.pmod(F.xxhash64("code"), F.lit(block_count)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .repartition(task_count, "row", "column")
        .groupBy("row", "column")
        .applyInPandas(process_tile, schema)
    )


def _correlate(
    left: pd.DataFrame, right: pd.DataFrame, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and the Pearson correlation over those days for each pair.

    The correlation is rounded to 6 decimals. It is NaN for self-pairs, pairs with fewer than
    ``min_days`` shared days, and constant returns.
    """
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    x = _align_to_calendar(left, calendar)
    y = _align_to_calendar(right, calendar)
    x_mask = (~np.isnan(x)).astype(float)
    y_mask = (~np.isnan(y)).astype(float)
    x_filled = np.nan_to_num(x)
    y_filled = np.nan_to_num(y)

    n_days = x_mask @ y_mask.T
    x_sum = x_filled @ y_mask.T
    y_sum = x_mask @ y_filled.T
    x_sum_sq = x_filled**2 @ y_mask.T
    y_sum_sq = x_mask @ y_filled.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        x_sq_dev = x_sum_sq - x_sum**2 / n_days
        y_sq_dev = y_sum_sq - y_sum**2 / n_days
        correlation = (x_filled @ y_filled.T - x_sum * y_sum / n_days) / np.sqrt(
            x_sq_dev * y_sq_dev
        )

    is_valid = (n_days >= min_days) & (x_sum_sq > 0) & (y_sum_sq > 0)
    if left is right:
        np.fill_diagonal(is_valid, False)
    ill_conditioned = is_valid & (
        (x_sq_dev < _CONDITIONING_THRESHOLD * x_sum_sq)
        | (y_sq_dev < _CONDITIONING_THRESHOLD * y_sum_sq)
    )
    for row in np.flatnonzero(ill_conditioned.any(axis=1)):
        correlation[row, ill_conditioned[row]] = _correlate_centred(
            x[row], y[ill_conditioned[row]]
        )
    return n_days.astype(np.int64), np.where(
        is_valid, correlation.round(6) + 0.0, np.nan
    )


def _align_to_calendar(stocks: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a stocks-by-days matrix of returns, with NaN for missing values."""
    matrix = np.full((len(stocks), len(calendar)), np.nan)
    rows = np.repeat(np.arange(len(stocks)), stocks["days"].map(len))
    columns = np.searchsorted(calendar, np.concatenate(stocks["days"].tolist()))
    matrix[rows, columns] = np.concatenate(stocks["returns"].tolist())
    return matrix


def _correlate_centred(returns: np.ndarray, peer_returns: np.ndarray) -> np.ndarray:
    """Correlate constant or near-constant returns with the slower, stable two-pass algorithm."""
    is_missing = np.isnan(returns) | np.isnan(peer_returns)
    x, y = np.where(is_missing, np.nan, returns), np.where(
        is_missing, np.nan, peer_returns
    )
    has_variance = np.all(
        [np.nanmax(v, axis=1) > np.nanmin(v, axis=1) for v in (x, y)], axis=0
    )
    x, y = (v - np.nanmean(v, axis=1, keepdims=True) for v in (x, y))
    scale = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.nansum(x * y, axis=1) / np.where(has_variance, scale, np.nan)


def _top_k_per_row(
    stocks: pd.DataFrame,
    peers: pd.DataFrame,
    shared_days: np.ndarray,
    correlation: np.ndarray,
    k: int,
) -> pd.DataFrame:
    """Return the ``k`` highest correlations per row. The stable sort keeps ties in code order."""
    top_indices = np.argsort(-correlation, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(stocks)), top_indices.shape[1])
    columns = top_indices.ravel()
    return pd.DataFrame(
        {
            "code": stocks["code"].to_numpy()[rows],
            "peer_code": peers["code"].to_numpy()[columns],
            "shared_days": shared_days[rows, columns],
            "correlation": correlation[rows, columns],
        }
    ).dropna()


def _label_tile_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a tile with the smallest row index in its component.

    Rows and columns without edges get the row count as an out-of-range sentinel.
    """
    sentinel = len(adjacency)
    row_labels = np.arange(sentinel)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        new_row_labels = np.where(adjacency, column_labels, sentinel).min(axis=1)
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, column_labels
        row_labels = new_row_labels
