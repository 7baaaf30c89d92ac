"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

The graph is built on distinct fingerprints, so exact duplicates share one node. Fingerprints within
Hamming distance ``r`` agree on at least one of any ``r + 1`` disjoint bit blocks. Each shard holds
the fingerprints that share one block, so a fingerprint only probes the trees of its own shards.
Oversized shards are split recursively on their remaining bits, without losing any edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelytics.llm.addresses import AddressedTable
from quotelytics.llm.bk_tree import BKForest, build_trees
from quotelytics.llm.tasks import (
    flatten_lists,
    to_list_array,
    map_batches,
    map_texts,
    share,
)
from quotelytics.operators.components import connected_components
from quotelytics.session import materialize

BITS = 64
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_TREE_SCHEMA = "shard long, members array<long>, parents array<int>"
_EDGE_SCHEMA = "node long, neighbour long"


@dataclass(frozen=True)
class SimHashRule:
    """Near-duplicate matching criteria, plus two memory limits that do not affect the result.

    Each tree has at most ``max_shard`` nodes. The trees are broadcast if they have at most
    ``max_broadcast`` nodes in total; otherwise each is searched by the task that reads it.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_shard: int = 4096
    max_broadcast: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "a shingle needs a word, and a distance cannot be negative"
            )
        if self.max_shard < 1 << self.max_distance:
            raise ValueError(
                "a shard must be allowed to hold 2 ** max_distance fingerprints"
            )


def compute_fingerprint(text: Column, rule: SimHashRule = SimHashRule()) -> Column:
    """Compute the SimHash of the full text as a long.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including repeats. A text shorter than a
    shingle is treated as a single shingle. A null text or one with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        bits = [
            _majority_bits(text_bytes.lower().split(), rule) for text_bytes in texts
        ]
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_texts(text, fingerprint_batch, "long")


def near_duplicate_groups(
    documents: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return each row's ``doc_id``, text ``fingerprint``, and near-duplicate ``component_id``.

    A group is a connected component whose edges join fingerprints within Hamming distance
    ``rule.max_distance``, and is labelled with its smallest id. Duplicate rows each get a result.
    A row with a null id is assigned to a group but does not affect its label. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    fingerprint = compute_fingerprint(F.col("text"), rule).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", fingerprint), "fingerprints")
    component_ids = _first_per_group(fingerprints, "doc_id", rule)
    return fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept; null ids sort last, and the text hash breaks
    ties. Among rows with the same id and text, the choice is arbitrary. No text is shuffled; see
    ``AddressedTable``.
    """
    table = AddressedTable(documents)
    doc_id = F.col("doc_id")
    text = F.col("text")
    sort_key = F.struct(
        doc_id.isNull().alias("nameless"),
        doc_id,
        F.xxhash64(text).alias("text_hash"),
        table.address.alias("address"),
    )
    fingerprint = compute_fingerprint(text, rule).alias("fingerprint")
    fingerprints = materialize(
        table.rows.select(sort_key.alias("claim"), fingerprint), "fingerprints"
    )
    groups = _group_fingerprints(fingerprints, "claim", rule).groupBy("group")
    return table.only(groups.agg(F.min("first")["address"].alias("address")))


def build_fingerprint_edges(
    fingerprints: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within the maximum distance, but are
    far fewer: each task reduces its matches to one edge per fingerprint.
    """
    members = _assign_shards(fingerprints, rule)
    shards = members.groupBy("shard").agg(
        F.collect_list("fingerprint").alias("members")
    )
    trees = map_batches(
        shards.where(F.size("members") > 1), _build_tree_batch, _TREE_SCHEMA
    )
    trees = materialize(trees, "shard-trees")
    radius = rule.max_distance

    if (trees.agg(F.sum(F.size("members"))).first()[0] or 0) <= rule.max_broadcast:
        broadcast_forest = share(trees.sparkSession, _load_forest(trees.toArrow()))

        def probe_broadcast_trees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            shard_ids = batch["shard"].to_numpy()
            probes = batch["fingerprint"].to_numpy()
            return map(
                _spanning_edges,
                broadcast_forest.value.search(shard_ids, probes, radius),
            )

        return map_batches(members, probe_broadcast_trees, _EDGE_SCHEMA)

    def probe_local_trees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        probes, sizes = flatten_lists(batch["members"])
        shard_ids = np.repeat(batch["shard"].to_numpy(), sizes)
        return map(
            _spanning_edges, _load_forest(batch).search(shard_ids, probes, radius)
        )

    return map_batches(trees, probe_local_trees, _EDGE_SCHEMA)


def _majority_bits(words: list[bytes], rule: SimHashRule) -> np.ndarray:
    shingle_size = min(rule.shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, num_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + k : stop + k] for k in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(rule.seed)), "<u8", stop - start
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > num_shingles


def _group_fingerprints(
    fingerprints: DataFrame, column: str, rule: SimHashRule
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``column`` as ``first``, and its group."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(column).alias("first"))
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = connected_components(build_fingerprint_edges(distinct, rule))
    return distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group")
    )


def _first_per_group(
    fingerprints: DataFrame, column: str, rule: SimHashRule
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its group's minimum ``column`` as ``first``.

    Uses an aggregation and a join instead of a window so that AQE can split skewed groups.
    """
    grouped = _group_fingerprints(fingerprints, column, rule)
    group_mins = grouped.groupBy("group").agg(F.min("first").alias("first"))
    return (
        grouped.drop("first")
        .join(materialize(group_mins, "group-names"), "group")
        .drop("group")
    )


def _assign_shards(fingerprints: DataFrame, rule: SimHashRule) -> DataFrame:
    """Assign fingerprints to size-limited shards so every near-duplicate pair shares a shard."""
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, assignments = [0], []
    while masks:
        mask_map_args = [
            arg
            for mask in masks
            for arg in (_to_signed_long(mask), _refine_masks(mask, rule))
        ]
        members = pending.select(
            "fingerprint",
            F.explode(F.create_map(*mask_map_args)[F.col("mask")]).alias("mask"),
        ).withColumn(
            "shard", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        shard_sizes = members.groupBy("shard", "mask").count()
        oversized = shard_sizes.where(F.col("count") > rule.max_shard)
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            oversized = materialize(oversized, "oversized-shards")
            pending = materialize(
                members.join(oversized, ["shard", "mask"], "left_semi"), "shards"
            )
            members = materialize(
                members.join(oversized, ["shard", "mask"], "left_anti"), "shards"
            )
        assignments.append(members.select("shard", "fingerprint"))
    return reduce(DataFrame.unionByName, assignments)


def _refine_masks(mask: int, rule: SimHashRule) -> Column:
    """Return ``max_distance + 1`` masks, each extending ``mask`` by one block of its unset bits."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    num_blocks = rule.max_distance + 1
    return F.array(
        *(
            _to_signed_long(mask | sum(unset_bits[block::num_blocks]))
            for block in range(num_blocks)
        )
    )


def _to_signed_long(bits: int) -> Column:
    sign_bit = 1 << (BITS - 1)
    return F.lit((bits + sign_bit) % (2 * sign_bit) - sign_bit).cast("long")


def _build_tree_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    values, sizes = flatten_lists(batch["members"])
    yield batch.append_column(
        "parents", to_list_array(build_trees(values, sizes), sizes)
    )


def _load_forest(trees: pa.Table | pa.RecordBatch) -> BKForest:
    values, sizes = flatten_lists(trees["members"])
    return BKForest(
        trees["shard"].to_numpy(), values, flatten_lists(trees["parents"])[0], sizes
    )


def _spanning_edges(pairs: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Reduce ``pairs`` to one edge per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}
    )
