"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from quotelytics.operators.envelopes import validate_messages, valid_quotes
from quotelytics.plans.catalog import named_queries
from quotelytics.session import default_settings
from quotelytics.sources.datasets import read_table

# The JVM interprets methods longer than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000

ORDERED_QUERIES = [
    "mid_price",
    "price_streaks",
    "turnover_increments",
    "volume_rollback_audit",
]
PARSING_QUERIES = [
    "ingest_round_counts",
    "quote_message_rejects",
    "archive_replay_leaderboard",
]


def get_max_method_code_size(plan):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))


@pytest.fixture
def explain(spark, sample_dir, capsys):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def get_plan(name, mode="simple"):
        with default_settings(spark, settings):
            named_queries()[name](spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name", [*ORDERED_QUERIES, "intraday_risk", "late_quote_audit"]
)
def test_quote_level_windows_are_partitioned_by_slice(explain, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", explain(name)
    )
    quote_windows = [window for window in windows if "seq#" in window]
    assert quote_windows
    assert all(re.search(r"slice#\d+,", window) for window in quote_windows)


@pytest.mark.parametrize(
    "name", [*ORDERED_QUERIES, *PARSING_QUERIES, "fast_change_with_turnover"]
)
def test_plan_avoids_python_udfs_and_cross_joins_and_fits_jit_limit(explain, name):
    plan = explain(name, "codegen")
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan)
    assert get_max_method_code_size(plan) < JIT_LIMIT_BYTES


def test_breadth_prunes_to_four_columns_and_does_not_sort_quotes(explain):
    plan = explain("market_breadth_long")
    first_stage = plan.rpartition("Exchange")[2]
    assert (
        "ReadSchema: struct<seq:bigint,code:string,price:double,epoch_s:bigint>"
        in first_stage
    )
    assert "Not(EqualTo(epoch_s,0))" in first_stage
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


@pytest.mark.parametrize(
    "name",
    [
        "daily_bars",
        "minute_bars",
        "daily_top_movers",
        "share_count_estimate",
        "mid_price",
    ],
)
def test_first_and_last_use_hash_aggregate_without_sorting_quotes(explain, name):
    first_stage = explain(name).rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_decoding_all_message_fields_fits_jit_limit(spark, sample_dir, capsys):
    valid_quotes(
        validate_messages(read_table(spark, sample_dir, "quote_messages"))
    ).explain("codegen")
    assert get_max_method_code_size(capsys.readouterr().out) < JIT_LIMIT_BYTES


def test_messages_are_parsed_once(explain):
    assert explain("quote_message_rejects").count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["trend_alerts_backfill", "fast_change_direction_audit"]
)
def test_quotes_are_scanned_and_shuffled_once(explain, name):
    assert explain(name).count("FileScan") == 1
