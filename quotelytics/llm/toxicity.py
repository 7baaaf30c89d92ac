"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled clean text.

The risk of classifying clean text as toxic is estimated as that risk on all text minus the
contribution of toxic text, weighted by the class prior. A flexible model can drive this estimate
below zero by overfitting, so it is constrained to be non-negative, as in Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.linear import (
    FEATURES_SCHEMA,
    LinearScorer,
    SampleLimits,
    SparseRows,
    minimize_adam,
    extract_features,
    sample_texts,
    score_text,
    sigmoid,
)
from quotelytics.llm.tasks import map_batches
from quotelytics.llm.words import Words
from quotelytics.session import materialize

FEATURE_BITS = 22
STEM_LENGTHS = (4, 5, 6, 7)
SCREENING_EVIDENCE = 4.0
SCREENING_PRECISION = 0.5
STEPS, RATE, SHRINKAGE = 300, 0.3, 2e-5
DOUBT = 0.1


def word_features(texts: list[bytes]) -> SparseRows:
    """Return hashed, log-scaled term frequencies for the words and stems in each text."""
    words = Words(texts)
    rows, hashes = [words.owners], [words.hashes]
    for length in STEM_LENGTHS:
        is_longer = words.lengths > length
        rows.append(words.owners[is_longer])
        hashes.append(words.stems(length)[is_longer])
    counts = SparseRows.counting(
        np.hstack(rows), np.hstack(hashes), len(texts), FEATURE_BITS
    )
    return SparseRows(counts.sizes, counts.columns, 1 + np.log(counts.values))


def train_toxicity_scorer(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    limits: SampleLimits = SampleLimits(),
) -> LinearScorer:
    """Train a scorer on the ``text`` columns of confirmed toxic rows and unlabelled rows.

    ``prior`` is the fraction of toxic texts in ``unlabelled_df``. Each input is sampled within
    ``limits``. If either is empty, or the prior is 0 or 1, every score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be between 0 and 1, not {prior}")
    feature_cols = extract_features(F.col("text"), word_features)
    positives, unlabelled = (
        materialize(sample_texts(df, limits).select(*feature_cols), "word-features")
        for df in (toxic_df, unlabelled_df)
    )
    feature_ids, g_statistics = _select_features(positives, unlabelled, prior)
    # Regularize features with weaker evidence more strongly.
    l2_penalty = SHRINKAGE + DOUBT / g_statistics**3
    samples = (
        _collect_selected_features(df, feature_ids) for df in (positives, unlabelled)
    )
    params = fit_weights(*samples, prior, l2_penalty)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[feature_ids] = params[:-1]
    return LinearScorer(word_features, weights, float(params[-1]))


def score_toxicity(documents: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Return ``doc_id``, the ``score`` of the full ``text`` and ``predicted`` (1 if score >= 0.5).

    Every row is scored, including duplicates and rows with a null id, and no shuffle is required.
    Null or empty text has no features and therefore gets the lowest score. Other columns are
    ignored.
    """
    score = score_text(documents.sparkSession, scorer, F.col("text"))
    scored_df = documents.select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_weights(
    positives: SparseRows, unlabelled: SparseRows, prior: float, l2_penalty: np.ndarray
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss and return the weights, then the bias.

    Weights are constrained to be non-negative, so padding abusive text with harmless words cannot
    lower its score.
    """
    n_features = len(l2_penalty)
    base_rate = min(max(prior, 1e-9), 1 - 1e-9)
    initial = np.append(np.zeros(n_features), np.log(base_rate / (1 - base_rate)))
    if not (len(positives) and len(unlabelled) and 0 < prior < 1):
        return initial

    def gradient(params: np.ndarray) -> np.ndarray:
        positive_grad, unlabelled_grad = risk_slopes(
            positives.dot(params) + params[-1],
            unlabelled.dot(params) + params[-1],
            prior,
        )
        grad = positives.transposed_dot(positive_grad, n_features)
        grad = (
            grad
            + unlabelled.transposed_dot(unlabelled_grad, n_features)
            + l2_penalty * params[:-1]
        )
        return np.append(grad, positive_grad.sum() + unlabelled_grad.sum())

    return minimize_adam(
        gradient, initial, STEPS, RATE, lowest=np.append(np.zeros(n_features), -np.inf)
    )


def risk_slopes(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the training objective with respect to the margins of both samples.

    While the estimated risk on clean text is negative, the objective switches to increasing it.
    """
    positive_probs = sigmoid(positive_margins)
    unlabelled_probs = sigmoid(unlabelled_margins)
    positive_grad = prior * positive_probs * (1 - positive_probs) / len(positive_probs)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_probs)
    clean_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
    if clean_risk < 0:
        return positive_grad, -unlabelled_grad
    # Positives contribute twice: to the false-negative risk and to the clean risk correction.
    return -2 * positive_grad, unlabelled_grad


def _select_features(
    positive_df: DataFrame, unlabelled_df: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and G-test statistics of the features that occur mostly in toxic texts."""
    size_ratio = positive_df.count() / max(unlabelled_df.count(), 1)
    observed = F.col("hits")
    expected = (F.col("elsewhere") + 0.5) * size_ratio
    lift = F.try_divide(observed, expected)
    g_statistic = 2 * (observed * F.log(lift) - observed + expected)
    selected = (
        positive_df.withColumn("toxic", F.lit(True))
        .unionByName(unlabelled_df.withColumn("toxic", F.lit(False)))
        .select("toxic", F.explode("columns").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count_if("toxic").alias("hits"),
            F.count_if(~F.col("toxic")).alias("elsewhere"),
        )
        .where((observed > 1) & (prior * lift >= SCREENING_PRECISION))
        .select("feature", g_statistic.alias("evidence"))
        .where(F.col("evidence") >= SCREENING_EVIDENCE)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _collect_selected_features(
    features_df: DataFrame, feature_ids: np.ndarray
) -> SparseRows:
    """Collect a sample to the driver with only the ``feature_ids`` columns, reindexed from 0."""

    def filter_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = SparseRows.from_arrow(batch)
        yield rows.where(np.isin(rows.columns, feature_ids, kind="table")).to_arrow()

    rows = SparseRows.from_arrow(
        map_batches(features_df, filter_batch, FEATURES_SCHEMA).toArrow()
    )
    return SparseRows(
        rows.sizes, np.searchsorted(feature_ids, rows.columns), rows.values
    )
