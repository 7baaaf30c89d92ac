"""Tests for fuzzy matching of benchmark items, checked against brute-force edit distance."""

import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelytics.llm import decontamination
from quotelytics.llm.cgk import WalkKeys, closest_substrings
from quotelytics.llm.decontamination import (
    LeakRule,
    PassageIndex,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from quotelytics.llm.words import Words
from tests.llm.corpora import (
    executed_plan,
    create_documents_df,
    odd_rows,
    generate_text,
    sorted_rows,
    generate_words,
)

SYMBOLS = st.integers(1, 3)
BENCHMARK_ITEMS = [generate_words(10 + 5 * (i % 10), 9000 + i) for i in range(30)]


def create_benchmark_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).coalesce(2)


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(item: list[str], num_edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(item)
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        edited[pos : pos + removed] = [f"edit{rng.randrange(999)}"] * added
    return edited


@given(st.lists(SYMBOLS, min_size=1, max_size=6), st.lists(SYMBOLS, max_size=12))
def test_closest_substrings_returns_exact_edit_distance(pattern, text):
    distances, _ = closest_substrings(np.array([pattern]), np.array([text]))
    assert distances[0] == reference_edit_distance(pattern, text)


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    original = rng.integers(1, 1 << 32, size=61)
    windows = np.array([original[:60], np.delete(original, 3), original[::-1][:60]])
    output = WalkKeys.draw(60, 200, rng).embed(windows)
    shifted, unrelated = (
        np.median((output[..., 0] != output[..., n]).sum(axis=0)) for n in (1, 2)
    )
    assert shifted < 10 < 100 < unrelated


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("abcdef"), min_size=8, max_size=20), st.integers(0, 999)
)
def test_bigram_filter_accepts_all_matches_within_edit_limit(item, seed):
    prefix = random.Random(seed).choices("abcdef", k=seed % 5)
    text = " ".join(prefix + apply_random_edits(item, len(item) // 5, seed)).encode()
    passage = Words([" ".join(item).encode()]).hashes
    index = PassageIndex([(0, passage)], LeakRule(target_recall=0.1))
    with mock.patch.object(
        decontamination._KeyTable, "copies", return_value=[]
    ) as mock_copies:
        index.search([text])
    assert len(prefix) in mock_copies.call_args.args[1]


def test_skips_embedding_for_text_repeating_one_matching_bigram():
    item = Words([" ".join(["the", "the", *BENCHMARK_ITEMS[5]]).encode()]).hashes
    with mock.patch.object(decontamination._KeyTable, "copies") as mock_copies:
        PassageIndex([(0, item)], LeakRule()).search([b"the " * 100_000])
    mock_copies.assert_not_called()


def test_finds_edited_items_at_target_recall_without_false_positives(spark):
    texts, expected = [], {}
    for doc_id in range(600):
        item = BENCHMARK_ITEMS[doc_id % 30]
        edited = apply_random_edits(item, len(item) // 5 + 3 * (doc_id >= 450), doc_id)
        words = (
            generate_words(doc_id % 40, doc_id)
            + edited
            + generate_words(doc_id % 7, -doc_id)
        )
        texts.append(" ".join(words))
        if (distance := reference_edit_distance(item, words)) <= len(item) // 5:
            expected[doc_id, doc_id % 30] = distance
    docs_df = create_documents_df(
        spark, texts + [generate_text(500, seed) for seed in range(100)]
    )
    leaks = find_leaks(
        docs_df, create_benchmark_df(spark, map(" ".join, BENCHMARK_ITEMS))
    ).collect()
    actual = {(row.doc_id, row.item_id): row.distance for row in leaks}
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.98 * len(expected) > 440
    )


def test_matching_ignores_case_and_punctuation_but_does_not_span_documents(spark):
    item = BENCHMARK_ITEMS[3]
    texts = [
        " ".join(item[:12]),
        " ".join(item[12:]),
        "so " + "!!\n".join(item).upper() + " on",
    ]
    docs_df = (
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, [" ".join(item)])).drop(
        "text_hash"
    )
    assert sorted_rows(leaks_df) == [(2, 0, 0, 26)]


def test_detects_any_passage_of_long_item_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_LEAKS", 0)
    item = generate_words(300, 77)
    docs_df = create_documents_df(
        spark, [" ".join(item[-70:]), " ".join(item[:70]), generate_text(90, 1)]
    )
    benchmark_df = create_benchmark_df(spark, [" ".join(item)])
    rule = LeakRule(passages_per_pass=2)
    clean_df = drop_contaminated(docs_df, benchmark_df, rule)
    assert [row.doc_id for row in clean_df.collect()] == [2]
    assert "Exchange" not in executed_plan(clean_df)
    report_df = contamination_report(docs_df, benchmark_df, rule).select(
        "doc_id", "contaminated"
    )
    assert sorted_rows(report_df) == [(0, True), (1, True), (2, False)]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd):
    suffix = " ".join(generate_words(120_000, 8)[-20:])
    texts = [
        None,
        "",
        "the",
        generate_text(40, 4),
        generate_text(40, 4),
        generate_text(40, 6),
        generate_text(40, 7),
        suffix,
    ]
    benchmark_df = create_benchmark_df(spark, texts).withColumn("doc_id", F.lit("mine"))
    report_df = contamination_report(odd, benchmark_df)
    assert report_df.count() == len(odd_rows())
    expected = [
        (n, True, item, 0) for n, item in ((4, 3), (4, 3), (5, 5), (None, 6), (6, 7))
    ]
    assert sorted_rows(report_df.where("contaminated")) == sorted_rows(expected)
    clean_df = drop_contaminated(odd, benchmark_df)
    assert clean_df.dtypes == odd.dtypes and clean_df.count() == len(odd_rows()) - len(
        expected
    )


def test_handles_empty_corpus_or_benchmark(spark, odd, empty):
    assert (
        contamination_report(
            empty, create_benchmark_df(spark, [generate_text(20, 1)])
        ).count()
        == 0
    )
    assert drop_contaminated(odd, create_benchmark_df(spark, [])).count() == len(
        odd_rows()
    )


def test_rejects_edit_rate_too_high_for_bigram_filter():
    with pytest.raises(ValueError):
        LeakRule(max_edit_rate=0.5)
