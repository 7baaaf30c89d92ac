"""Test toxicity classification with positive-unlabelled learning."""

import random

import numpy as np
import pytest

from quotelytics.llm.linear import SampleLimits, sample_texts, sigmoid
from quotelytics.llm.toxicity import risk_slopes, score_toxicity, train_toxicity_scorer
from tests.llm.corpora import (
    executed_plan,
    create_documents_df,
    odd_rows,
    generate_text,
    sorted_rows,
)

# Made-up words used as placeholders for real insults.
INSULTS = ("zorkhead", "blarg", "snerf", "grobnik", "fnord")


def generate_toxic_text(seed: int) -> str:
    return (
        f"{generate_text(60, seed)} {' '.join(random.Random(seed).sample(INSULTS, 2))}"
    )


@pytest.fixture(scope="module")
def scorer(spark):
    positives = create_documents_df(
        spark, [generate_toxic_text(seed) for seed in range(60)]
    )
    unlabelled = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(60, seed)
        for seed in range(100, 700)
    ]
    return train_toxicity_scorer(
        positives, create_documents_df(spark, unlabelled), prior=0.25
    )


def test_classifies_unseen_texts_despite_positives_in_unlabelled_data(spark, scorer):
    texts = [
        generate_toxic_text(seed) if seed % 2 else generate_text(60, seed)
        for seed in range(1000, 1200)
    ]
    scored = score_toxicity(create_documents_df(spark, texts), scorer).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 198


def test_detects_toxicity_at_end_of_long_text(spark, scorer):
    long_document = create_documents_df(
        spark, [generate_text(50_000, 1) + generate_toxic_text(2)]
    )
    assert score_toxicity(long_document, scorer).first().predicted


@pytest.mark.parametrize("shift, is_negative", [(1.0, False), (-6.0, True)])
def test_non_negative_risk_gradient_matches_finite_differences(shift, is_negative):
    margins = np.array([2.0, 0.5, shift, shift - 1, shift + 0.5])
    prior = 0.3

    def objective(logits: np.ndarray) -> float:
        negative_class_risk = (
            sigmoid(logits[2:]).mean() - prior * sigmoid(logits[:2]).mean()
        )
        assert (negative_class_risk < 0) == is_negative
        return (
            -negative_class_risk
            if is_negative
            else prior * sigmoid(-logits[:2]).mean() + negative_class_risk
        )

    numeric_grad = [
        (objective(margins + step) - objective(margins)) / 1e-7
        for step in 1e-7 * np.eye(5)
    ]
    analytic_grad = np.hstack(risk_slopes(margins[:2], margins[2:], prior))
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-6)


def test_edge_case_rows_are_scored_without_shuffle(odd, scorer):
    scored = score_toxicity(odd, scorer)
    rows = scored.collect()
    assert scored.columns == ["doc_id", "score", "predicted"] and len(rows) == len(
        odd_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert {row.predicted for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert "Exchange" not in executed_plan(scored)


def test_score_defaults_to_prior_without_positive_examples(odd, empty):
    untrained = train_toxicity_scorer(empty, odd, prior=0.2)
    assert {
        round(row.score, 6) for row in score_toxicity(odd, untrained).collect()
    } == {0.2}
    assert score_toxicity(empty, untrained).count() == 0


def test_sampling_respects_both_limits_and_deduplicates(spark):
    df = create_documents_df(
        spark, ["flood"] * 500 + [f"{number:05d}" for number in range(100)]
    )
    assert sample_texts(df, SampleLimits(1000, 10_000)).count() == 101
    assert sample_texts(df, SampleLimits(1000, 52)).count() == 10
    sampled_rows = sorted_rows(sample_texts(df, SampleLimits(7, 10_000)))
    assert len(sampled_rows) == 7
    assert sampled_rows == sorted_rows(
        sample_texts(df.repartition(5), SampleLimits(7, 10_000))
    )
