"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Items are encoded as learned binary codes and hash-partitioned into shards by id, so duplicate
vectors do not cause skew. Each (shard, query block) pair is processed in one task, which retrieves
all codes within a Hamming radius, scores those items exactly, and emits the top ``k`` per query.
The radius is calibrated on a sample of queries: it is the smallest that reaches the target recall
against brute-force search.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quotelytics.llm.binary_codes import BinaryCoder, MultiIndex, code_distances
from quotelytics.llm.tasks import flatten_lists, to_list_array, map_batches
from quotelytics.session import materialize, partition_count
from quotelytics.sources.tables import empty

_MATCH_SCHEMA = "query_id long, vec_id long, score double, distance int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Code length, target recall, and size limits for samples and tasks."""

    bits: int = 128
    target_recall: float = 0.97
    training_rows: int = 8192
    calibration_queries: int = 256
    shard_rows: int = 16_384
    block_queries: int = 4096
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bits < 64 or self.bits % 64 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "codes are whole 64-bit words, and recall is above 0 and at most 1"
            )


def nearest_neighbours(
    items: DataFrame, queries: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need the columns ``vec_id`` and ``embedding``; others are ignored. The score is the
    inner product in double precision, and ties go to the smaller id. A query never matches the
    item with its own id. Queries with fewer than ``k`` matches are retried with a wider radius
    until they have ``k`` neighbours, or all items if there are fewer.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common
    item dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. The result is empty if there are no items or no queries.
    """
    items = materialize(_clean_embeddings(items), "vectors")
    shape = _most_common_shape(items)
    if shape is None:
        return empty(items.sparkSession, _RESULT_SCHEMA)
    has_valid_dim = F.size("vector") == shape.dimension
    items = items.where(has_valid_dim)
    pending = materialize(_clean_embeddings(queries).where(has_valid_dim), "queries")

    training_vectors = _to_matrix(_collect_sample(items, config.training_rows))
    coder = BinaryCoder.learn(
        training_vectors, shape.largest_norm, config.bits, config.seed
    )
    index = materialize(_with_codes(items, coder), "coded-vectors")
    radius = _calibrate_radius(
        index, _collect_sample(pending, config.calibration_queries), coder, k, config
    )

    num_shards = -(-shape.rows // config.shard_rows)
    results = []
    while num_pending := pending.count():
        grid = (num_shards, -(-num_pending // config.block_queries))
        matches = _top_k_per_query(
            _search_shards(index, pending, grid, coder, k, radius), k
        ).drop("distance")
        if radius == config.bits:
            results.append(matches)
            break
        matches = matches.withColumn(
            "found", F.count("*").over(Window.partitionBy("query_id"))
        )
        results.append(
            materialize(matches.where(F.col("found") == k).drop("found"), "neighbours")
        )
        completed_ids = (
            results[-1].where(F.col("rank") == 1).select(F.col("query_id").alias("id"))
        )
        pending = materialize(pending.join(completed_ids, "id", "left_anti"), "queries")
        radius = min(radius + config.bits // 16 * 2 ** len(results), config.bits)
    return reduce(
        DataFrame.unionByName, results, empty(items.sparkSession, _RESULT_SCHEMA)
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return (
        embeddings.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )


def _most_common_shape(items: DataFrame) -> Row | None:
    """Return the most common ``dimension``, its number of ``rows``, and their ``largest_norm``."""
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda total, value: total + value * value)
    )
    shapes = items.groupBy(F.size("vector").alias("dimension")).agg(
        F.count("*").alias("rows"), F.max(norm).alias("largest_norm")
    )
    return shapes.orderBy(F.desc("rows"), F.desc("dimension")).first()


def _collect_sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def _to_matrix(table: pa.Table | pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return flatten_lists(table[column])[0].reshape(len(table), -1)


def _with_codes(items: DataFrame, coder: BinaryCoder) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = coder.item_codes(_to_matrix(batch))
        yield batch.append_column(
            "code", to_list_array(codes.ravel(), [codes.shape[1]] * len(codes))
        )

    return map_batches(items, encode, "id long, vector array<double>, code array<long>")


def _calibrate_radius(
    index: DataFrame,
    queries: pa.Table,
    coder: BinaryCoder,
    k: int,
    config: SearchConfig,
) -> int:
    """Return the Hamming radius that reaches the target recall on ``queries``."""
    if not len(queries):
        return config.bits

    def search_brute_force(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["id"].to_numpy()
        vectors = _to_matrix(batch)
        scores = _to_matrix(queries) @ vectors.T
        # Take k + 1 candidates, since a query may match itself.
        candidates = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[:, : k + 1]
        yield _rerank_candidates(
            batch, queries, coder.query_codes(_to_matrix(queries)), candidates, k
        )

    ground_truth = (
        _top_k_per_query(map_batches(index, search_brute_force, _MATCH_SCHEMA), k)
        .select("distance")
        .toArrow()
    )
    if not len(ground_truth):
        return config.bits
    return int(
        np.quantile(
            ground_truth["distance"].to_numpy(), config.target_recall, method="higher"
        )
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    grid: tuple[int, int],
    coder: BinaryCoder,
    k: int,
    radius: int,
) -> DataFrame:
    """Return the top ``k`` matches within ``radius`` for each query in each shard."""
    num_shards, num_blocks = grid

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_group(group: pa.Table) -> pa.Table:
        items = group.filter(group["code"].is_valid())
        query_block = group.filter(group["code"].is_null())
        if not (len(items) and len(query_block)):
            return pa.Table.from_batches([_build_match_batch([], [], [], [])])
        multi_index = MultiIndex(_to_matrix(items, "code"), radius)
        query_codes = coder.query_codes(_to_matrix(query_block))
        candidates = map(multi_index.within_radius, query_codes)
        return pa.Table.from_batches(
            [_rerank_candidates(items, query_block, query_codes, candidates, k)]
        )

    replicated_items = index.withColumn("shard", hash_bucket(num_shards)).withColumn(
        "block", explode_buckets(num_blocks)
    )
    replicated_queries = queries.withColumn(
        "block", hash_bucket(num_blocks)
    ).withColumn("shard", explode_buckets(num_shards))
    # This stage is compute-heavy relative to its data size, so AQE must not coalesce partitions.
    num_partitions = max(num_shards, partition_count(index.sparkSession))
    combined = replicated_items.unionByName(
        replicated_queries, allowMissingColumns=True
    ).repartition(num_partitions, "shard", "block")
    return combined.groupBy("shard", "block").applyInArrow(search_group, _MATCH_SCHEMA)


def _rerank_candidates(
    items: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    query_codes: np.ndarray,
    candidates: Iterable[np.ndarray],
    k: int,
) -> pa.RecordBatch:
    """Score each query's ``candidates`` (row indices into ``items``) and return its top ``k``."""
    ids = items["id"].to_numpy()
    vectors = _to_matrix(items)
    item_codes = _to_matrix(items, "code")
    query_ids, matches = queries["id"].to_numpy(), []
    for query_id, vector, code, rows in zip(
        query_ids, _to_matrix(queries), query_codes, candidates
    ):
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), vector)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        distances = code_distances(item_codes[rows[top_k]], code)
        matches.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k], distances)
        )
    return _build_match_batch(*map(np.hstack, zip(*matches)))


def _build_match_batch(*columns) -> pa.RecordBatch:
    dtypes = {
        "query_id": "int64",
        "vec_id": "int64",
        "score": "float64",
        "distance": "int32",
    }
    return pa.record_batch(list(columns), schema=pa.schema(dtypes))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per query. Spark applies the limit in each task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
