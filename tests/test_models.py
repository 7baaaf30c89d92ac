"""Evaluate models on held-out dates and check for look-ahead leakage."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from quotelytics.models.behaviour import cluster_stocks
from quotelytics.models.next_move import FEATURES, move_examples
from quotelytics.models.turnover_forecast import forecast_turnover
from quotelytics.models.unusual_days import score_stock_days
from quotelytics.plans.learned import queries as learned
from quotelytics.sources.datasets import read_quotes
from tests.builders import DAY_S, OPEN_S, make_history_df, quote, series, values
from tests.comparison import assert_same_rows, query_statement


def reference_labelled_moves(data_dir):
    """Sequentially compute each example's date, move direction and label, keyed by ``seq``."""
    prices_by_stock_day = defaultdict(list)
    quotes = query_statement(
        "priced_quotes", "epoch_s, seq, code, trade_date, price", data_dir
    )
    for _, seq, code, day, price in sorted(quotes):
        prices_by_stock_day[code, day].append((seq, price))
    examples = {}
    for (_, day), prices in prices_by_stock_day.items():
        moves = [
            (seq, curr > prev)
            for (_, prev), (seq, curr) in zip(prices, prices[1:])
            if curr != prev
        ]
        examples |= {
            seq: (day, is_up, label)
            for (seq, is_up), (_, label) in zip(moves, moves[1:])
        }
    return examples


def test_next_move_classifier_beats_base_rate_on_holdout(spark, sample_dir):
    examples = reference_labelled_moves(sample_dir)
    holdout_start = sorted({day for day, _, _ in examples.values()})[-3]
    holdout = {
        seq: example for seq, example in examples.items() if example[0] >= holdout_start
    }
    base_rate = np.mean(
        [label for day, _, label in examples.values() if day < holdout_start]
    )
    persistence_accuracy = np.mean(
        [is_up == label for _, is_up, label in holdout.values()]
    )

    scored_pdf = learned.next_move_classifier(spark, sample_dir).toPandas()
    assert sorted(zip(scored_pdf.seq, scored_pdf.label)) == sorted(
        (s, e[2]) for s, e in holdout.items()
    )
    assert (scored_pdf.predicted == (scored_pdf.p_up >= 0.5)).all()
    assert (
        scored_pdf.predicted == scored_pdf.label
    ).mean() >= persistence_accuracy - 0.03
    assert ((scored_pdf.p_up - scored_pdf.label) ** 2).mean() < (
        (base_rate - scored_pdf.label) ** 2
    ).mean()


def test_move_features_are_finite_and_have_no_lookahead(spark, awkward_dir):
    quotes_df = read_quotes(spark, awkward_dir)
    truncated_df = quotes_df.where(F.col("epoch_s") < OPEN_S + 3 * DAY_S + 40)
    full, partial = (
        values(move_examples(df), "seq", *FEATURES) for df in (quotes_df, truncated_df)
    )
    assert {row[0] for row in full} == set(reference_labelled_moves(awkward_dir))
    assert np.isfinite(np.array(full)).all()
    assert partial and set(partial) < set(full)


def test_turnover_forecast_beats_previous_day_baseline(spark, sample_dir):
    pdf = learned.daily_turnover_forecast(spark, sample_dir).toPandas()
    assert pdf.trade_date.nunique() == 3
    assert (pdf.forecast > 0).all()
    model_error, baseline_error = (
        np.log(pdf[c] / pdf.actual).abs().mean() for c in ("forecast", "previous")
    )
    assert model_error < baseline_error


def test_turnover_forecast_has_no_same_day_leakage(spark, tmp_path):
    rng = random.Random(2)
    rates = {(f"SH{n}", day): rng.uniform(1, 3) for n in range(5) for day in range(8)}

    def run_forecast(last_day_factor):
        factors = [1] * 7 + [last_day_factor]
        quotes = [
            quote(10.0, day * DAY_S, code, turnover_rate=rate * factors[day])
            for (code, day), rate in rates.items()
        ]
        forecast_df = forecast_turnover(
            make_history_df(spark, quotes), f"{tmp_path}/{last_day_factor}"
        )
        return values(forecast_df, "code", "trade_date", "previous", "forecast")

    baseline = run_forecast(1)
    assert [row[2] for row in baseline] == [
        rate for (_, day), rate in rates.items() if 4 <= day < 7
    ]
    assert_same_rows(run_forecast(9), baseline)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_are_converged_ordered_and_have_inertia_no_worse_than_terciles(
    spark, request, tmp_path, tables
):
    quotes_df = read_quotes(spark, request.getfixturevalue(tables))
    stocks_pdf = (
        cluster_stocks(quotes_df, f"{tmp_path}/model")
        .orderBy("range_pct", "code")
        .toPandas()
    )
    points = np.log1p(stocks_pdf[["range_pct", "turnover_pct"]].to_numpy())
    clusters = [points[stocks_pdf.cluster_no == n] for n in range(3)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert stocks_pdf.groupby("cluster_no").range_pct.mean().is_monotonic_increasing
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == stocks_pdf.cluster_no).all()
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 3))
    saved_centroids = np.array(KMeansModel.load(f"{tmp_path}/model").clusterCenters())
    assert np.allclose(np.sort(saved_centroids, axis=0), np.sort(centroids, axis=0))


def test_identical_stocks_form_one_cluster(spark, tmp_path):
    quotes_df = make_history_df(spark, [quote(stock=f"SH{n}") for n in range(4)])
    assert (
        values(cluster_stocks(quotes_df, f"{tmp_path}/model"), "cluster_no")
        == [(0,)] * 4
    )


def test_injected_anomalies_score_highest_and_consistently_high_turnover_is_not_flagged(
    spark,
):
    rng = random.Random(4)
    quotes = []
    for code in (f"SH{n}" for n in range(12)):
        for day in range(15):
            close = 115.0 if (code, day) == ("SH3", 6) else 100 + rng.gauss(0, 0.5)
            is_high_turnover = (code, day) == ("SH5", 9) or code == "SH7"
            turnover = rng.uniform(0.8, 1.2) * (30 if is_high_turnover else 1)
            quotes += series([100.0], code, day * DAY_S)
            quotes.append(quote(close, day * DAY_S + 600, code, turnover_rate=turnover))
    scored_rows = (
        score_stock_days(make_history_df(spark, quotes))
        .orderBy(F.desc("score"))
        .collect()
    )
    causes = {row.code: row.main_cause for row in scored_rows[:2] if row.is_unusual}
    assert len(scored_rows) == 180
    assert causes == {"SH3": "range", "SH5": "turnover"}
    assert not any(row.is_unusual for row in scored_rows if row.code == "SH7")


def test_every_stock_day_gets_a_finite_score(spark, awkward_dir):
    scored_pdf = learned.unusual_stock_days(spark, awkward_dir).toPandas()
    stock_days = query_statement("stock_days", "code, trade_date", awkward_dir)
    assert_same_rows(zip(scored_pdf.code, scored_pdf.trade_date), stock_days)
    assert np.isfinite(scored_pdf.score).all()
