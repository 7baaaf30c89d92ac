"""Tests for the state that trend and turnover streams persist across micro-batches."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quotelytics.operators import envelopes, series, topic_backfill
from quotelytics.rules import TrendRule
from quotelytics.sources.tables import BatchTable
from quotelytics.sources.topics import FolderTopic
from quotelytics.streaming import trends, turnover
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.breakouts import start_breakout_alerts
from quotelytics.streaming.carried import StateTables
from tests.builders import DAY_S, make_df, make_history_df, make_messages, quote, values

ANY_MOVE_RULE = TrendRule(warn_count=0, threshold_pct=0)


@pytest.fixture
def run(spark, tmp_path):
    """Publish each list of quotes as one micro-batch, then run ``start_stream`` in catch-up mode."""
    topic = FolderTopic(f"{tmp_path}/topic", segments_per_trigger=1)

    def run_stream(start_stream, *batches, **kwargs):
        for n, quotes in enumerate(batches):
            topic.load(
                make_df(spark, "quote_messages", make_messages(quotes, 10_000 * n)),
                f"batch-{n}",
            )
        with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
            return start_stream(
                app, envelopes.decode(topic.read_stream(spark)), **kwargs
            )

    return run_stream


@pytest.fixture
def recalled(monkeypatch):
    """Record the state table partitions that each micro-batch reads, keyed by batch ID."""
    partitions_by_batch = {}
    original_recall = StateTables.recall

    def recall_spy(*args):
        state_df = original_recall(*args)
        partitions_by_batch[args[-1]] = {
            Path(file).parents[1].name for file in state_df.inputFiles()
        }
        return state_df

    monkeypatch.setattr(StateTables, "recall", recall_spy)
    return partitions_by_batch


def read_saved_state(spark, base_dir: Path, name: str, batch_id: int):
    paths = base_dir.glob(f"app/checkpoints/*/carried/{name}/*/batch_id={batch_id}")
    return spark.read.parquet(*map(str, paths))


def test_newly_reversed_streak_persists_across_batch_without_valid_quotes(spark, run):
    batches = (
        [quote(10.0), quote(9.0)],
        [quote(None)],
        [quote(9.0), quote(8.0), quote(9.0)],
    )
    alerts_df = run(trends.start_trend_alerts, *batches, rule=ANY_MOVE_RULE).read(spark)
    assert values(alerts_df, "msg_offset", "direction", "prices") == [
        (20_001, -1, [9.0, 8.0])
    ]


def test_single_stock_is_sliced_and_recovers_from_crash_with_different_slice_count(
    spark, run, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("disk is gone")

    prices = random.Random(4).choices([10.0, 11.0, 12.0], k=40_000)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(BatchTable, "write", fail_write)
        run(trends.start_trend_alerts, map(quote, prices), rule=ANY_MOVE_RULE)
    assert read_saved_state(spark, tmp_path, "streaks", 0).count() > 50

    monkeypatch.setattr(series, "MAX_SLICES", 5)
    alerts_df = run(trends.start_trend_alerts, rule=ANY_MOVE_RULE).read(spark)
    direction = 1
    streak_prices = prices[:1]
    expected = []
    for offset, price in enumerate(prices):
        if (price - streak_prices[-1]) * direction < 0:
            direction, streak_prices = -direction, [price]
        elif price != streak_prices[-1]:
            streak_prices = [*streak_prices, price]
        if len(streak_prices) > 1:
            expected.append((offset, streak_prices))
    assert values(alerts_df, "msg_offset", "prices") == expected


def test_batch_reads_and_writes_only_affected_state_partitions(
    spark, run, tmp_path, recalled
):
    daily_quotes = [quote(10.0, day * DAY_S) for day in range(30)]
    increments_df = run(
        turnover.start_increments, daily_quotes, [quote(10.0, DAY_S, volume=200_000)]
    ).read(spark)
    assert values(increments_df, "msg_offset", "rate") == [(10_000, 0.5)]
    (state_dir,) = tmp_path.glob("app/checkpoints/*/carried/trades")
    assert len(list(state_dir.glob("part=*"))) == 30
    written_partitions = {
        version.parent.name for version in state_dir.glob("*/batch_id=1")
    }
    assert recalled[1] == written_partitions == {"part=2024-01-13"}


def test_only_latest_two_state_versions_are_retained(spark, run, tmp_path):
    alerts_df = run(
        trends.start_trend_alerts, *([quote(10.0 + n)] for n in range(6))
    ).read(spark)
    assert values(alerts_df, "move_count") == [(5,)]
    versions = tmp_path.glob("app/checkpoints/*/carried/streaks/*/batch_id=*")
    assert sorted(version.name for version in versions) == ["batch_id=4", "batch_id=5"]


def test_breakouts_read_alert_state_only_for_dates_in_batch(spark, run, recalled):
    history_df = make_history_df(spark, [quote(10.0, -DAY_S)])
    tables = {
        "history": history_df,
        "watchlist": make_df(spark, "watchlist", [quote()]),
    }
    batches = [quote(11.0, day * DAY_S) for day in range(3)], [quote(12.0), quote(9.0)]
    alerts_df = run(start_breakout_alerts, *batches, **tables).read(spark)
    assert values(alerts_df, "msg_offset") == [(0,), (1,), (2,), (10_001,)]
    assert recalled[1] == {"part=2024-01-12"}


def test_second_topic_partition_fails_job_even_after_restart(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")

    def publish_and_consume(partition):
        records = [
            {**message, "partition_id": partition}
            for message in make_messages([quote()])
        ]
        topic.load(make_df(spark, "quote_messages", records), f"from-{partition}")
        with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
            turnover.start_increments(app, envelopes.decode(topic.read_stream(spark)))

    publish_and_consume(3)
    with pytest.raises(StreamingQueryException, match=r"partitions \[3, 5\]"):
        publish_and_consume(5)
    with pytest.raises(ValueError, match=r"partitions \[3, 5\]"):
        topic_backfill.trend_alerts(topic.read(spark))


def test_legacy_turnover_identifies_third_quote_across_single_quote_batches(spark, run):
    batches = (
        [quote(volume=volume)] for volume in (100_000, 120_000, 150_000, 190_000)
    )
    rates_table, _ = run(turnover.start_legacy_turnover, *batches)
    expected = [(0, 0.5), (20_000, 0.25), (30_000, 0.2)]
    assert values(rates_table.read(spark), "msg_offset", "rate") == expected


def test_volume_jump_confirms_next_batch_alerts_within_window(spark, run):
    jump_quotes = [
        quote(10.0, s, volume=v * 100_000)
        for s, v in ((0, 1), (1, 2), (50, 4), (50, 7))
    ]
    rising_quotes = [
        quote(price, second, volume=700_000)
        for price, second in ((11.0, 80), (12.0, 81))
    ]
    alerts_df = run(
        trends.start_confirmed_trends, jump_quotes, rising_quotes, rule=ANY_MOVE_RULE
    ).read(spark)
    assert values(alerts_df, "msg_offset", "jump_count", "jump_volume") == [
        (10_000, 2, 500_000)
    ]


@pytest.mark.parametrize("cut", [1, 2, 3, 4])
def test_late_alert_matches_previous_hour_jump_for_any_batch_boundary(spark, run, cut):
    ticks = ((10.0, 0, 1), (10.0, 1795, 2), (10.0, DAY_S // 4, 4), (11.0, 1805, 4))
    quotes = [
        quote(price, second, volume=lots * 100_000) for price, second, lots in ticks
    ]
    batches = filter(None, (quotes[:cut], quotes[cut:]))
    alerts_df = run(trends.start_confirmed_trends, *batches, rule=ANY_MOVE_RULE).read(
        spark
    )
    assert values(alerts_df, "rate", "jump_count", "jump_volume") == [
        (10.0, 1, 100_000)
    ]
