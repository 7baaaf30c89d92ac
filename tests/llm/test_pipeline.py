"""Tests for the pipeline from raw documents to token shards, using injected bad records."""

from pathlib import Path

import pytest

import corpus_pipeline
from quotelytics.llm.token_shards import read_token_shards
from quotelytics.session import materialize
from tests.llm.corpora import create_documents_df, odd_rows, generate_text, sorted_rows

CLEAN_DOC_COUNT = 120
BENCHMARK_ITEM = generate_text(30, 5000)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a benchmark and a synthetic corpus of clean, junk, duplicate and contaminated texts."""
    folder = tmp_path_factory.mktemp("corpus")
    clean = [
        generate_text(2000 if seed == 1 else 100, seed)
        for seed in range(CLEAN_DOC_COUNT)
    ]
    junk = [None, *(f"BUY{seed}!!! ### " * 40 for seed in range(9))]
    leak = f"{generate_text(50, 900)} {BENCHMARK_ITEM.upper()[:-4]} {generate_text(300, 901)}"
    injected = [clean[0], f"{clean[1]} extra", leak]
    create_documents_df(spark, clean + junk + injected).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, data_dir):
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["quality"] == [*range(CLEAN_DOC_COUNT), 130, 131, 132]
    assert ids_by_stage["near_dedup"] == [*range(CLEAN_DOC_COUNT), 132]
    assert ids_by_stage["decontamination"] == [*range(CLEAN_DOC_COUNT)]
    assert 0.35 * CLEAN_DOC_COUNT < len(ids_by_stage["mixing"]) < 0.65 * CLEAN_DOC_COUNT

    output_rows = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in output_rows] == ids_by_stage["mixing"]
    assert list(Path(output_rows[0].folder).glob("tokens-*.bin"))


def test_cli_writes_shards_to_output_directory(spark, data_dir, tmp_path, capsys):
    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    assert (
        f" {read_token_shards(spark, str(tmp_path)).count()}|"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, odd, empty, name, stage
):
    result_df = materialize(stage(spark, odd, data_dir), name)
    if stage is corpus_pipeline.write_token_ids:
        assert result_df.count() == len(odd_rows())
    else:
        assert result_df.dtypes == odd.dtypes
        assert set() < set(sorted_rows(result_df)) <= set(sorted_rows(odd))
    assert materialize(stage(spark, empty, data_dir), name).count() == 0
