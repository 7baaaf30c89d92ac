"""Tests for raking to target marginals and sampling with the calibrated probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelytics.llm import mixing
from quotelytics.llm.mixing import (
    Marginal,
    Mixture,
    with_sampling_decisions,
    rake,
    sample_mixture,
)
from quotelytics.llm.queries import balanced_mixture
from tests.llm.corpora import executed_plan, create_documents_df, odd_rows

TARGETS = {
    "source": {"0": 0.4, "1": 0.35, "2": 0.25},
    "lang": {"0": 0.5, "1": 0.5},
    "topic": {"0": 0.3, "1": 0.7},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a corpus with correlated attributes, skewed towards one source."""
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "greatest(id % 6 - 3, 0) AS source",
        "int(id % 5 < 1 + id % 6 / 3) AS lang",
        "int(id % 7 < 2 + id % 5) AS topic",
        "10 + id % 11 * 3 AS size",
    )


def build_target_mixture(sample_fraction: float, **options) -> Mixture:
    marginals = [Marginal(F.col(name), shares) for name, shares in TARGETS.items()]
    return Mixture(marginals, F.col("size"), sample_fraction, **options)


def probabilities(cells_df) -> dict[tuple, float]:
    return {tuple(row.cell): row.probability for row in cells_df.collect()}


def test_weights_match_reference_iterative_proportional_fitting(corpus):
    cells = rake(corpus, build_target_mixture(0.1, tolerance=1e-9)).collect()
    token_counts = np.zeros((3, 2, 2))
    for row in cells:
        token_counts[tuple(map(int, row.cell))] = row.tokens
    fitted = token_counts.copy()
    for axis, shares in list(enumerate(TARGETS.values())) * 100:
        sums = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.1 * token_counts.sum() * np.reshape([*shares.values()], sums.shape) / sums
        )
    for row in cells:
        assert row.probability * row.tokens == pytest.approx(
            fitted[tuple(map(int, row.cell))]
        )


def test_sample_matches_marginals_deterministically_without_udfs(corpus):
    sample_df = sample_mixture(corpus, build_target_mixture(0.4))
    assert not any(
        node in executed_plan(sample_df) for node in ("Python", "Arrow", "RDD")
    )
    sample_pdf = sample_df.toPandas()
    assert sample_pdf["size"].sum() == pytest.approx(0.4 * 25 * 60_000, rel=0.02)
    for name, shares in TARGETS.items():
        actual = sample_pdf.groupby(name)["size"].sum() / sample_pdf["size"].sum()
        assert actual.tolist() == pytest.approx([*shares.values()], abs=0.01)
    repartitioned_pdf = sample_mixture(
        corpus.repartition(3), build_target_mixture(0.4)
    ).toPandas()
    assert set(repartitioned_pdf.doc_id) == set(sample_pdf.doc_id)


@pytest.mark.parametrize("limit", [mixing.MAX_BROADCAST_CELLS, 0])
def test_fully_samples_rare_values_and_excludes_unlisted_values(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", limit)
    rows = [("rare", 10), ("big", 600), (None, 300), ("unlisted", 90), ("hollow", None)]
    shares = {"rare": 1, "big": 1, None: 1, "absent": 5, "hollow": 1}
    mixture = Mixture([Marginal(F.col("source"), shares)], F.col("size"), keep=0.31)
    actual = probabilities(
        rake(spark.createDataFrame(rows, "source string, size long"), mixture)
    )
    expected = {
        ("rare",): 1,
        ("big",): 0.25,
        (None,): 0.5,
        ("unlisted",): 0,
        ("hollow",): 0,
    }
    assert actual == pytest.approx(expected)


def test_high_cardinality_raking_gives_same_weights_without_window(corpus, monkeypatch):
    skewed = Marginal(
        F.nullif(F.greatest(F.col("doc_id") % 90 - 30, F.lit(0)), F.lit(7)), None, 0
    )
    mixture = Mixture(
        [skewed, *build_target_mixture(0.8).marginals[1:]],
        F.col("size"),
        0.8,
        max_sweeps=2,
    )
    single_task_result = probabilities(rake(corpus, mixture))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.delattr(mixing, "Window")
    assert probabilities(rake(corpus, mixture)) == pytest.approx(single_task_result)


def test_first_marginal_takes_precedence_when_targets_conflict(spark):
    rows = [("a", "x", 100), ("b", "y", 100)]
    df = spark.createDataFrame(rows, "source string, lang string, n long")
    marginals = [
        Marginal(F.col("source"), {"a": 3, "b": 1}),
        Marginal(F.col("lang"), exponent=0),
    ]
    actual = probabilities(rake(df, Mixture(marginals, F.col("n"), 0.2, max_sweeps=3)))
    assert actual == pytest.approx({("a", "x"): 0.3, ("b", "y"): 0.1})


def test_classifies_topics_and_estimates_token_counts(spark):
    df = create_documents_df(
        spark, ["MIT License, see a://b", "x = 1", "me@example.org", " a\nb ", None]
    )
    text = F.col("text")
    result_df = df.orderBy("doc_id").select(
        mixing.classify_topic(text), mixing.estimate_token_count(text)
    )
    expected = [
        ("legal", 5),
        ("technical", 4),
        ("contact", 2),
        ("general", 3),
        ("general", 1),
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_sampling_decisions_cover_edge_cases_and_match_for_duplicates(odd, empty):
    decisions_df = with_sampling_decisions(odd, balanced_mixture())
    rows = decisions_df.select("doc_id", "probability", "sampled", "cell").collect()
    assert sorted(decisions_df.columns) == sorted(odd.columns) and len(rows) == len(
        odd_rows()
    )
    assert all(0 < row.probability <= 1 and row.cell == "mine" for row in rows)
    assert len({row for row in rows if row.doc_id == 4}) == 1
    assert sample_mixture(empty, balanced_mixture()).count() == 0
