"""Tests for the weakly supervised quality classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelytics.llm.quality import (
    drop_low_quality,
    fit_label_model,
    score_quality,
    train_quality_classifier,
)
from quotelytics.llm.text_signals import compute_signals
from tests.llm.corpora import (
    executed_plan,
    create_documents_df,
    odd_rows,
    generate_text,
    generate_words,
)


def junk(seed: int) -> str:
    """Generate one of four kinds of synthetic low-quality text, selected by ``seed``."""
    words = generate_words(80, seed)
    return (
        " ".join(f"{word}~~~" for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:10] * 8),
        " / ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words[:3] for _ in range(30)),
    )[seed % 4]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        junk(n) if n % 5 == 0 else generate_text(2 + n % 150, n) for n in range(600)
    ]
    return train_quality_classifier(create_documents_df(spark, texts))


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    good_acc = np.array([0.95, 0.9, 0.8, 0.97, 0.7])
    junk_acc = np.array([0.9, 0.6, 0.85, 0.5, 0.75])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(is_good, good_acc, junk_acc)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_acc, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(junk_acc, abs=0.02)


def test_signals_match_hand_computed_values(spark):
    signals = (
        create_documents_df(spark, ["Go go go go | NOW!!"])
        .select(compute_signals(F.col("text")))
        .first()[0]
    )
    assert signals.asDict() == pytest.approx(
        {
            "words": 5,
            "alphanumeric_share": 11 / 14,
            "symbol_share": 1 / 14,
            "mark_run_share": 1 / 14,
            "wordless_token_share": 1 / 6,
            "capital_share": 4 / 11,
            "short_word_share": 1,
            "sentence_mark_rate": 2 / 5,
            "doubled_word_share": 3 / 5,
            "repeated_phrase_share": 1 / 3,
            "vocabulary_exponent": np.log(3) / np.log(6),
        }
    )


def test_drops_junk_and_keeps_prose_on_unseen_data(spark, classifier):
    texts = [
        junk(n) if n % 3 == 0 else generate_text(n - 895, n) for n in range(900, 1200)
    ]
    filtered_df = drop_low_quality(create_documents_df(spark, texts), classifier)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300) if n % 3
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = create_documents_df(spark, [generate_text(1 + n, n) for n in range(200)])
    assert drop_low_quality(clean_df, train_quality_classifier(clean_df)).count() == 200


def test_scores_edge_case_rows_and_drops_texts_without_words(odd):
    model = train_quality_classifier(odd)
    rows = score_quality(odd, model).collect()
    assert len(rows) == len(odd_rows())
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert all(row.keep for row in rows if row.doc_id in (4, 5, 6))
    result_df = drop_low_quality(odd, model)
    assert result_df.columns == odd.columns and result_df.count() == sum(
        row.keep for row in rows
    )
    assert executed_plan(result_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in executed_plan(result_df)


def test_classifier_trained_on_empty_table_keeps_texts_with_words(spark, empty):
    model = train_quality_classifier(empty)
    assert score_quality(empty, model).count() == 0
    assert (
        drop_low_quality(create_documents_df(spark, ["word", ""]), model).count() == 1
    )
