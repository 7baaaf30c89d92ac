"""Test corpus queries on the sample tables against reference implementations and held-out labels."""

import zlib
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from quotelytics.llm import queries
from quotelytics.llm.token_ids import get_tokenizer_path
from tests.llm.corpora import (
    odd_rows,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.llm.test_simhash import plain_fingerprint, reference_clusters


@pytest.fixture(scope="module")
def table(sample_dir):
    return cache(lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet"))


@pytest.fixture(scope="module")
def texts(table) -> dict[int, str]:
    return dict(sorted(zip(table("documents").doc_id, table("documents").text)))


def reference_token_ids(tokenizer_name: str, texts: dict[int, str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        enc.ids
        for enc in tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    ]


def test_toxicity_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, table, tmp_path
):
    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.index
    ]
    labels = table("labels").join(scored, "doc_id")
    assert (labels.predicted == labels.toxic)[labels.held_out].mean() >= 0.93

    flipped = labels.toxic.where(~labels.held_out, 1 - labels.toxic)
    labels[["doc_id"]].assign(toxic=flipped).to_parquet(tmp_path / "labels.parquet")
    table("documents").to_parquet(tmp_path / "documents.parquet")
    rescored = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert rescored.score.tolist() == pytest.approx(scored.score.tolist(), abs=1e-4)


def test_url_verdicts_match_reference_sql(spark, sample_dir, table):
    expected = (
        duckdb.connect().register("pages", table("pages")).sql(queries.URL_VERDICTS_SQL)
    )
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert verdicts.columns == expected.columns
    assert sorted_rows(verdicts) == sorted_rows(expected.fetchall())


def test_simhash_groups_match_pairwise_comparison(spark, sample_dir, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    group_by_fingerprint = {
        fp: group
        for group in reference_clusters(set(fingerprints.values()), 2)
        for fp in group
    }
    min_doc_ids = {}
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids.setdefault(group_by_fingerprint[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]
    assert sorted_rows(queries.simhash_groups(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_embedding_neighbours_meet_recall_target(spark, sample_dir, table):
    ids = table("embeddings").vec_id.to_numpy()
    vectors = np.vstack(table("embeddings").embedding).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = ids[np.argsort(-scores)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, nearest)
        if query_id % 20 == 0
        for vec_id in row
    }
    actual = (
        queries.embedding_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)


def test_shard_digests_match_reference_tokenizer(spark, sample_dir, texts):
    expected, start = [], 0
    for doc_id, ids in zip(texts, reference_token_ids(queries.SHARD_TOKENIZER, texts)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert sorted_rows(queries.token_shard_digests(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    counts = map(len, reference_token_ids(queries.COUNT_TOKENIZER, texts))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in zip(texts, counts)
    ]
    assert sorted_rows(queries.document_token_counts(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_raked_sample_expected_tokens_match_budget_and_target_shares(spark, sample_dir):
    sample = queries.raked_sample(spark, sample_dir).toPandas()
    expected = sample.tokens * sample.probability / (sample.tokens.sum() / 2)
    for column, exponent in {"source": 0, "lang": 0.8, "topic": 0.9}.items():
        target = sample.groupby(column).tokens.sum() ** exponent
        shares = expected.groupby(sample[column]).sum()
        assert shares.tolist() == pytest.approx(
            (target / target.sum()).tolist(), abs=1e-4
        )


def test_contamination_flags_all_verbatim_matches_with_few_false_positives(
    spark, sample_dir, table, texts
):
    items = table("benchmark").text.tolist()
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, sample_dir).where("contaminated")
    flagged_ids = {row.doc_id for row in report.collect()}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_quality_predictions_match_unseen_labels(spark, sample_dir, table):
    scored = queries.quality_scores(spark, sample_dir).toPandas().merge(table("labels"))
    assert (scored.keep == scored.quality).mean() >= 0.98


@pytest.fixture(scope="module")
def odd_and_empty_dirs(spark, odd, tmp_path_factory):
    """Return directories of edge-case tables (nulls, duplicates, name collisions) and empty tables."""
    table_specs = {
        "labels": (
            "doc_id long, toxic int",
            [(4, 1), (4, 1), (5, 0), (None, 1), (6, None)],
        ),
        "pages": (
            "page_id long, url string",
            [(None, None), (1, "a://b/"), (1, "a://b/")],
        ),
        "benchmark": (
            "item_id long, text string",
            [(None, generate_text(40, 4)), (1, None), (1, None)],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>",
            [(0, [1.0]), (1, [2.0]), (2, None)],
        ),
    }
    tables = {
        name: spark.createDataFrame(rows, schema)
        for name, (schema, rows) in table_specs.items()
    }
    data_dirs = tmp_path_factory.mktemp("odd-tables"), tmp_path_factory.mktemp(
        "empty-tables"
    )
    for name, df in {"documents": odd, **tables}.items():
        df = df if name in ("documents", "benchmark") else with_clashing_columns(df)
        df.write.parquet(f"{data_dirs[0]}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dirs[1]}/{name}.parquet")
    return [str(data_dir) for data_dir in data_dirs]


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.toxicity_scores, len(odd_rows())),
        (queries.url_verdicts, 3),
        (queries.simhash_groups, len(odd_rows())),
        (queries.embedding_neighbours, 1),
        (queries.token_shard_digests, len(odd_rows())),
        (queries.document_token_counts, len(odd_rows())),
        (queries.raked_sample, len(odd_rows())),
        (queries.benchmark_contamination, len(odd_rows())),
        (queries.quality_scores, len(odd_rows())),
    ],
)
def test_queries_handle_edge_case_and_empty_tables(
    spark, odd_and_empty_dirs, query, row_count
):
    assert [
        len(query(spark, data_dir).collect()) for data_dir in odd_and_empty_dirs
    ] == [row_count, 0]
