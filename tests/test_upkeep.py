"""Tests for table maintenance jobs."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelytics.jobs import upkeep
from quotelytics.session import default_settings
from quotelytics.sources.datasets import read_quotes
from quotelytics.sources.tables import Table
from tests.builders import DAY_S, make_history_df, quote, values
from tests.comparison import assert_matches_sql


def test_export_is_globally_sorted_in_file_name_order(spark, awkward_dir, tmp_path):
    quotes_df = read_quotes(spark, awkward_dir)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        upkeep.export_by_time(quotes_df, f"{tmp_path}/export")
    files = sorted((tmp_path / "export").glob("*.parquet"))
    sort_numbers = [
        n for file in files for n in pq.read_table(file)["sort_no"].to_pylist()
    ]
    assert len(files) > 1
    assert sort_numbers == list(range(1, quotes_df.count() + 1))


def test_repeated_and_overlapping_loads_are_deduplicated(spark, awkward_dir, tmp_path):
    quotes_df = read_quotes(spark, awkward_dir)
    lower_seq, upper_seq = quotes_df.approxQuantile("seq", [0.3, 0.8], 0)
    seq = F.col("seq")
    for load_filter in (
        seq < upper_seq,
        seq < upper_seq,
        seq > lower_seq,
        seq < lower_seq,
    ):
        upkeep.merge_into_summary(quotes_df.where(load_filter), str(tmp_path))
    summary_df = upkeep.read_summary(spark, str(tmp_path))
    assert_matches_sql(summary_df, "daily_summary_upsert", awkward_dir)


def test_late_quote_rewrites_only_its_date_partition(spark, tmp_path):
    upkeep.merge_into_summary(
        make_history_df(spark, [quote(10.0, 5), quote(20.0, DAY_S)]), str(tmp_path)
    )
    other_partition = tmp_path / "trade_date=2024-01-13"
    files_before = set(other_partition.iterdir())
    upkeep.merge_into_summary(
        make_history_df(spark, [quote(8.0, 1, seq=3)]), str(tmp_path)
    )
    summary_df = upkeep.read_summary(spark, str(tmp_path))
    assert values(summary_df, "first_price", "last_price", "avg_price") == [
        (8, 10, 9),
        (20, 20, 20),
    ]
    assert set(other_partition.iterdir()) == files_before


def test_merge_source_is_idempotent_and_order_independent(spark, tmp_path):
    sources = {
        "raw_topic": [quote(1.0, 0, volume=900), quote(2.0, 1, volume=None)],
        "archive": [
            quote(3.0, 0, volume=5),
            quote(4.0, 0, volume=5),
            quote(9.0, 0, volume=None),
        ],
    }
    for source in ("raw_topic", "archive", "raw_topic"):
        upkeep.merge_source(
            make_history_df(spark, sources[source]), source, str(tmp_path)
        )
    merged_df = upkeep.read_merged_quotes(spark, str(tmp_path))
    assert values(merged_df, "source", "price", "volume", "source_count") == [
        ("archive", 4.0, 5, 2),
        ("raw_topic", 2.0, None, 1),
    ]


@pytest.mark.parametrize("stop", ["before the commit", "between delete and rename"])
def test_interrupted_merge_can_be_retried_without_data_loss(
    spark, tmp_path, monkeypatch, stop
):
    original_replace = Table._replace

    def replace_with_failure(table, df, covered):
        is_journal = table.path != str(tmp_path)
        if is_journal:
            original_replace(table, df, covered)
        else:
            shutil.rmtree(tmp_path / "trade_date=2024-01-12")
        if is_journal == (stop == "before the commit"):
            raise OSError("power cut")

    def collect_summary():
        return values(
            upkeep.read_summary(spark, str(tmp_path)), "quote_count", "low", "high"
        )

    upkeep.merge_into_summary(make_history_df(spark, [quote(10.0)]), str(tmp_path))
    updates_df = make_history_df(spark, [quote(12.0, 5, seq=2)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_replace", replace_with_failure)
        upkeep.merge_into_summary(updates_df, str(tmp_path))
    assert collect_summary() == [
        (1, 10.0, 10.0) if stop == "before the commit" else (2, 10.0, 12.0)
    ]
    upkeep.merge_into_summary(updates_df, str(tmp_path))
    upkeep.merge_into_summary(
        make_history_df(spark, [quote(9.0, 6, seq=3)]), str(tmp_path)
    )
    assert collect_summary() == [(3, 9.0, 12.0)]
    assert spark.read.parquet(str(tmp_path)).count() == 1
