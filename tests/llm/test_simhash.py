"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelytics.llm.bk_tree import BKForest, build_trees
from quotelytics.llm.simhash import (
    SimHashRule,
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    executed_plan,
    create_documents_df,
    odd_rows,
    generate_text,
    sorted_rows,
)

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def is_within_hamming_radius(left: int, right: int, radius: int) -> bool:
    return ((left ^ right) & ALL_BITS).bit_count() <= radius


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_clusters(fingerprints, radius: int) -> set[frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_within_hamming_radius(a, b, radius)
        ),
    )


def generate_clustered_fingerprints() -> list[int]:
    rng, fingerprints = random.Random(1), set()
    for size in [300, 40, 40] + [2] * 60:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.add((centre ^ flip_mask) - (1 << 63))
    return sorted(fingerprints)


def test_fingerprints_match_reference_implementation(spark):
    texts = [text for _, text in odd_rows()] + [
        "A",
        "a\vB",
        "a b c",
        "É\u00a0b c d",
        "a b a b a b",
    ]
    actual = (
        create_documents_df(spark, texts)
        .select("doc_id", compute_fingerprint(F.col("text")))
        .collect()
    )
    assert [fp & ALL_BITS for _, fp in sorted(actual)] == [
        *map(plain_fingerprint, texts)
    ]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array(generate_clustered_fingerprints()[:260])
    tree_ids = np.array([7, -3])
    sizes = np.array([200, 60])
    forest = BKForest(tree_ids, fingerprints, build_trees(fingerprints, sizes), sizes)
    for tree_id, members in (
        (7, fingerprints[:200]),
        (-3, fingerprints[200:]),
        (5, fingerprints[:0]),
    ):
        batches = forest.search(
            np.full(len(fingerprints), tree_id), fingerprints, radius
        )
        expected = [
            (a, b)
            for a in fingerprints
            for b in members
            if is_within_hamming_radius(int(a), int(b), radius)
        ]
        assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
            expected
        )


@pytest.mark.parametrize(
    "rule",
    [
        SimHashRule(),
        SimHashRule(max_shard=40),
        SimHashRule(max_distance=3, max_broadcast=0),
    ],
)
def test_splitting_shards_or_disabling_broadcast_preserves_components(spark, rule):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, rule).collect()
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, rule.max_distance
    )


def test_exact_and_near_duplicates_are_grouped_under_min_doc_id(spark):
    original = generate_text(3000, 1)
    texts = [
        generate_text(3000, 2),
        original,
        original.upper(),
        f"{original} extra",
    ] + [original] * 50
    groups = near_duplicate_groups(create_documents_df(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert sorted(map(tuple, groups.collect())) == [(0, 0)] + [
        (n, 1) for n in range(1, 54)
    ]


def test_edge_case_rows_are_grouped_and_deduplicated(odd):
    groups = near_duplicate_groups(odd).select("doc_id", "component_id")
    blank_assignments = [(1, 1), (2, 1), (3, 1), (None, 1)]
    nonblank_assignments = [
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (None, None),
        (6, 6),
        (7, 7),
        (8, 8),
    ]
    assert sorted_rows(groups) == sorted_rows(blank_assignments + nonblank_assignments)
    deduplicated = drop_near_duplicates(odd)
    assert deduplicated.dtypes == odd.dtypes
    expected = set(odd_rows()) - {(2, ""), (3, " \t\n"), (None, None)}
    assert sorted_rows(deduplicated.select("doc_id", "text")) == sorted_rows(expected)


def test_deduplication_does_not_shuffle_or_materialize_text(odd):
    deduplicated = drop_near_duplicates(odd)
    assert "Exchange" not in executed_plan(deduplicated)
    assert sorted(deduplicated.inputFiles()) == sorted(odd.inputFiles())


def test_empty_table_has_no_groups(empty):
    assert near_duplicate_groups(empty).count() == 0
