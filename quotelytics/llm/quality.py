"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristics vote on every document. Expectation-maximisation estimates their accuracies
from their agreement (Dawid and Skene, 1979), which maps each combination of votes to a probability
that the document is good. These soft labels train a linear scorer on hashed text-shape and
frequent-word features, so it can also score documents on which the heuristics abstain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.linear import (
    LinearScorer,
    SampleLimits,
    SparseRows,
    minimize_adam,
    extract_features,
    sample_texts,
    score_text,
    sigmoid,
)
from quotelytics.llm.tasks import flatten_lists
from quotelytics.llm.text_signals import FEATURE_BITS, shape_features, compute_signals

GOOD, ABSTAIN, JUNK = 1, 0, -1
MAX_LABELLERS = 12
STEPS, RATE, SHRINKAGE = 150, 0.2, 1e-4


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes by comparing a signal to ``good`` and ``junk`` thresholds.

    It abstains between the thresholds, and on texts with fewer than ``min_words`` words.
    """

    signal: str
    good: float
    junk: float
    min_words: int = 0

    def vote(self, signals: Column) -> Column:
        """Return the vote for a text, given its ``compute_signals`` output."""
        sign = 1 if self.good > self.junk else -1
        value = sign * signals[self.signal]
        return (
            F.when(signals["words"] < self.min_words, ABSTAIN)
            .when(value >= sign * self.good, GOOD)
            .when(value <= sign * self.junk, JUNK)
            .otherwise(ABSTAIN)
        )


LABELLERS = (
    Labeller("alphanumeric_share", good=0.88, junk=0.75, min_words=3),
    Labeller("symbol_share", good=0.02, junk=0.07),
    Labeller("mark_run_share", good=0.01, junk=0.08),
    Labeller("wordless_token_share", good=0.05, junk=0.3, min_words=3),
    Labeller("capital_share", good=0.15, junk=0.5, min_words=3),
    Labeller("short_word_share", good=0.2, junk=0.08, min_words=25),
    Labeller("sentence_mark_rate", good=0.05, junk=0.01, min_words=50),
    Labeller("doubled_word_share", good=0.05, junk=0.3, min_words=6),
    Labeller("repeated_phrase_share", good=0.3, junk=0.6, min_words=12),
    Labeller("vocabulary_exponent", good=0.8, junk=0.65, min_words=12),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``votes``."""
        good_accuracy = self.accuracy_on_good
        junk_accuracy = self.accuracy_on_junk
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(good_accuracy / (1 - junk_accuracy))
            + (votes == JUNK) @ np.log((1 - good_accuracy) / junk_accuracy)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the scorer trained on its soft labels."""

    label_model: LabelModel
    scorer: LinearScorer


def train_quality_classifier(
    documents: DataFrame,
    labellers: tuple[Labeller, ...] = LABELLERS,
    limits: SampleLimits = SampleLimits(),
) -> QualityClassifier:
    """Train a quality classifier using only the ``text`` column.

    Labeller accuracies are estimated from the votes on all documents, aggregated by vote
    combination. Only the scorer is fitted on a sample, bounded by ``limits``. Empty input gives a
    classifier that keeps every text containing a word.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(
            f"use 1 to {MAX_LABELLERS} labellers, so that vote combinations stay few"
        )
    signals = compute_signals(F.col("text"))
    votes = (
        F.array(*(labeller.vote(signals) for labeller in labellers))
        .cast("array<byte>")
        .alias("votes")
    )
    vote_counts = documents.select(votes).groupBy("votes").count().toArrow()
    label_model = fit_label_model(
        _to_vote_matrix(vote_counts, labellers), vote_counts["count"].to_numpy()
    )

    features = extract_features(F.col("text"), shape_features)
    sample = sample_texts(documents, limits).select(*features, votes).toArrow()
    targets = label_model.posterior(_to_vote_matrix(sample, labellers))
    return QualityClassifier(
        label_model, fit_scorer(SparseRows.from_arrow(sample), targets)
    )


def score_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return ``doc_id``, the ``score`` of the full ``text``, and a ``keep`` flag (score >= 0.5).

    Every row is scored, including duplicates and rows with a null id. A text with no letters or
    digits, such as a null or empty one, scores 0. Other columns are ignored.
    """
    scored = documents.select(
        "doc_id", _quality_score(documents, classifier).alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= 0.5)


def drop_low_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Filter to the rows ``score_quality`` keeps, preserving all columns and avoiding a shuffle."""
    return documents.where(_quality_score(documents, classifier) >= 0.5)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Estimate labeller accuracies from the distinct rows of ``votes`` and their ``counts``.

    A weak prior assumes that a labeller rarely flags good text and detects half of the junk. This
    prevents label switching, even when the corpus contains only one class.
    """
    voted_good = votes == GOOD
    voted_junk = votes == JUNK
    voted = voted_good | voted_junk
    posterior = 0.1 ** voted_junk.sum(axis=1)
    for _ in range(max_steps):
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        good_accuracy = (good_counts @ voted_good + 49) / (good_counts @ voted + 50)
        junk_accuracy = (junk_counts @ voted_junk + 5) / (junk_counts @ voted + 10)
        good_share = (good_counts.sum() + 8) / (counts.sum() + 10)
        model = LabelModel(
            float(good_share),
            good_accuracy,
            np.maximum(junk_accuracy, 1 - good_accuracy),
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(previous_posterior, posterior, rtol=0, atol=1e-9):
            break
    return model


def fit_scorer(features: SparseRows, targets: np.ndarray) -> LinearScorer:
    """Fit a logistic regression on soft ``targets``."""
    active_features, columns = np.unique(features.columns, return_inverse=True)
    rows = SparseRows(features.sizes, columns, features.values)

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = (sigmoid(rows.dot(params) + params[-1]) - targets) / max(len(rows), 1)
        weight_grad = (
            rows.transposed_dot(errors, len(active_features)) + SHRINKAGE * params[:-1]
        )
        return np.append(weight_grad, errors.sum())

    fitted_params = minimize_adam(
        gradient, np.zeros(len(active_features) + 1), STEPS, RATE
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = fitted_params[:-1]
    return LinearScorer(shape_features, weights, float(fitted_params[-1]))


def _quality_score(documents: DataFrame, classifier: QualityClassifier) -> Column:
    text = F.col("text").cast("string")
    score = score_text(documents.sparkSession, classifier.scorer, text)
    return F.when(text.rlike(r"[\p{L}\p{N}]"), score).otherwise(0.0)


def _to_vote_matrix(table: pa.Table, labellers: tuple[Labeller, ...]) -> np.ndarray:
    return flatten_lists(table["votes"])[0].reshape(-1, len(labellers))
