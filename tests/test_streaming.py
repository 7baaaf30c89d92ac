"""Tests for streams on live input: late data, starting offsets, failures and delivery order."""

import pytest
from pyspark.errors import StreamingQueryException

from quotelytics.operators import envelopes
from quotelytics.plans.streams import queries as streams
from quotelytics.rules import AlertScope
from quotelytics.sources import folders, topics
from quotelytics.sources.topics import FolderTopic
from quotelytics.streaming import app as stream_app
from quotelytics.streaming import applications, intake, turnover, windowed
from quotelytics.streaming.app import StreamApp
from tests.builders import OPEN_S, make_df, make_messages, quote, record, series, values
from tests.comparison import assert_same_rows, query_statement


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic", segments_per_trigger=1)


@pytest.fixture
def new_app(spark, tmp_path):
    return lambda: StreamApp(spark, f"{tmp_path}/app", catch_up=True)


def publish_quotes(spark, topic, quotes, first_offset):
    topic.load(
        make_df(spark, "quote_messages", make_messages(quotes, first_offset)),
        str(first_offset),
    )


def test_late_quote_counts_only_in_open_windows(spark, topic, new_app, caplog):
    batches = [{60: 10.0}, {61: 10.0}, {1: 50.0, 40: 11.0}, {200: 10.0}]
    for n, prices in enumerate(batches):
        publish_quotes(
            spark,
            topic,
            [quote(price, second) for second, price in prices.items()],
            10 * n,
        )
    with new_app() as app:
        quotes_df = intake.decode(app, topic.read_stream(spark))
        alerts = windowed.start_fast_change_alerts(app, quotes_df)
    assert "behind the watermark" in caplog.text
    assert values(alerts.read(spark), "window_start", "state", "rate") == [
        (OPEN_S + 35, "fall", 9.09),
        (OPEN_S + 40, "fall", 9.09),
    ]


def test_legacy_turnover_emits_first_quote_and_drops_second(spark, topic, new_app):
    volumes = [100_000, 120_000, 150_000, 150_000, 190_000]
    publish_quotes(
        spark, topic, [quote(volume=v, turnover_rate=v / 2e5) for v in volumes[:2]], 1
    )
    for resumed in (False, True):
        if resumed:
            publish_quotes(
                spark,
                topic,
                [quote(volume=v, turnover_rate=v / 2e5) for v in volumes[2:]],
                3,
            )
        with new_app() as app:
            quotes_df = intake.decode(app, topic.read_stream(spark))
            rates, leaderboard = turnover.start_legacy_turnover(app, quotes_df)
    assert values(rates.read(spark), "msg_offset", "rate") == [
        (1, 0.5),
        (3, 0.25),
        (5, 0.2),
    ]
    assert values(leaderboard.read_latest(spark), "place", "msg_offset") == [
        (1, 1),
        (2, 3),
        (3, 5),
    ]


def test_live_feed_skips_backlog_and_routes_late_quotes_to_side_output(
    spark, topic, tmp_path
):
    publish_quotes(spark, topic, series([10.0, 20.0], "SZ1"), 0)
    app = StreamApp(spark, f"{tmp_path}/app")
    try:
        alerts, late_quotes = applications.start_live_feed(
            app, applications.subscribe_from_latest(app, topic)
        )
        new_quotes = [quote(10.1, 4), quote(10.0, 2), quote(99.0, 1), quote(10.1, 100)]
        publish_quotes(spark, topic, new_quotes, 10)
        for query in app.queries:
            query.processAllAvailable()
    finally:
        app.stop()
    assert (
        values(alerts.read(spark), "stock_code", "state", "rate")
        == [("SH1", "rise", 1.0)] * 6
    )
    assert values(late_quotes.read(spark), "price", "lag_s") == [(99.0, 3)]


def test_restart_resumes_from_initial_subscription_offset(spark, topic, new_app):
    for first_offset in (0, 10):
        publish_quotes(spark, topic, [quote()], first_offset)
        with new_app() as app:
            output = app.append(applications.subscribe_from_latest(app, topic), "seen")
    assert values(output.read(spark), "msg_offset") == [(10,)]


def test_folder_topic_delivers_bounded_batches_in_offset_order(
    spark, topic, new_app, monkeypatch
):
    monkeypatch.setattr(topics, "SEGMENT_RECORDS", 10)
    records_df = make_df(
        spark, "quote_messages", [record(n * 37 % 120, "") for n in range(120)]
    )
    topic.load(records_df, "first")
    topic.load(records_df, "first")
    batches = []

    def collect_offsets(batch_df, _):
        batches.append(values(batch_df, "msg_offset"))

    with new_app() as app:
        app.on_each_batch(topic.read_stream(spark), "read", collect_offsets)
    assert [offset for batch in batches for (offset,) in batch] == list(range(120))
    assert max(map(len, batches)) <= 12


def test_folder_topic_preserves_order_when_mtime_cannot_be_set(
    spark, topic, new_app, monkeypatch
):
    monkeypatch.setattr(folders, "try_set_modified_ms", lambda *_: False)
    monkeypatch.setattr(topics, "_CLOCK_TICK_S", 0.01)
    for first_offset in (0, 40):
        records = [record(first_offset + n * 7 % 40, "") for n in range(40)]
        topic.load(make_df(spark, "quote_messages", records), f"from-{first_offset}")
    offsets = []
    with new_app() as app:
        stream_df = topic.read_stream(spark)
        app.on_each_batch(
            stream_df, "read", lambda df, _: offsets.extend(values(df, "msg_offset"))
        )
    assert offsets == [(offset,) for offset in range(80)]


@pytest.mark.parametrize("job", ["fast_change", "routing"])
def test_alerts_continue_after_far_future_timestamp(spark, topic, new_app, job):
    (future_message,) = make_messages([quote(stock="SZ1", epoch_s=9_999_999_999)])
    topic.load(
        make_df(spark, "quote_messages", [record(0, future_message["msg_value"])]),
        "wrong",
    )
    for n, (second, price) in enumerate(
        {0: 10.0, 1: 10.0, 2: 11.0, 100: 11.0}.items(), 1
    ):
        publish_quotes(spark, topic, [quote(price, second)], n)
    with new_app() as app:
        if job == "routing":
            alerts, _ = applications.start_live_feed(app, topic.read_stream(spark))
        else:
            quotes_df = envelopes.decode(topic.read_stream(spark))
            alerts = windowed.start_fast_change_alerts(app, quotes_df)
    assert values(alerts.read(spark), "stock_code", "rate") == [("SH1", 10.0)] * 6
    assert values(spark.read.parquet(app.path(f"{job}_future_quotes")), "code") == [
        ("SZ1",)
    ]


def test_live_feed_alert_stage_processes_backlog_in_bounded_batches(
    spark, tmp_path, new_app, monkeypatch
):
    topic = FolderTopic(f"{tmp_path}/topic", segments_per_trigger=100)
    cores = spark.sparkContext.defaultParallelism
    publish_quotes(spark, topic, [quote(10.0 + n % 2, n) for n in range(15 * cores)], 0)
    monkeypatch.setattr(topics, "SEGMENT_RECORDS", 5)
    with new_app() as app:
        alerts, _ = applications.start_live_feed(
            app, topic.read_stream(spark), input_complete=True
        )
    batch_sizes = [
        batch.numInputRows
        for batch in app.queries[-1].recentProgress
        if batch.numInputRows
    ]
    assert batch_sizes == [5 * cores] * 3
    assert alerts.read(spark).count() == 3 * cores + 5


def test_window_state_is_restored_with_cluster_checkpoint_settings(
    spark, topic, new_app, monkeypatch
):
    monkeypatch.setattr(stream_app, "_LOCAL_DISK_DEFAULTS", {})
    for offset, price in enumerate([10.0, 12.0]):
        publish_quotes(spark, topic, [quote(price, offset)], offset)
        with new_app() as app:
            quotes_df = envelopes.decode(topic.read_stream(spark))
            bars = windowed.start_minute_bars(
                app, quotes_df, windowed.Watermark(final_offset=1)
            )
    assert values(bars.read(spark), "open_price", "close_price") == [(10.0, 12.0)]


def test_single_query_failure_stops_application(spark, topic, tmp_path):
    def fail(*_):
        raise RuntimeError("sink is down")

    publish_quotes(spark, topic, [quote()], 0)
    app = StreamApp(spark, f"{tmp_path}/app")
    with pytest.raises(StreamingQueryException, match="sink is down"), app:
        app.append(topic.read_stream(spark), "healthy")
        app.on_each_batch(topic.read_stream(spark), "failing", fail)
    assert not any(query.isActive for query in app.queries)


def test_monitor_tracks_renamed_stock_with_null_field(spark, topic, new_app):
    rising_quotes = [
        quote(10.0 + n, n, name=f"name {n}", volume=1000 * (n + 1), pe_ttm=None)
        for n in range(6)
    ]
    publish_quotes(spark, topic, rising_quotes, 0)
    settings = applications.MonitorSettings(
        windowed.Watermark(final_offset=5), scope=AlertScope("code", required=("name",))
    )
    with new_app() as app:
        outputs = applications.start_monitor(
            app, topic.read_stream(spark), settings=settings
        )
    fast_changes = values(
        outputs["fast_change"].read(spark), "stock_code", "stock_name", "rate"
    )
    assert set(fast_changes) == {("SH1", "name 0", 40.0), ("SH1", "name 0", 50.0)}
    assert values(outputs["trend"].read(spark), "name", "move_count") == [("name 5", 5)]
    assert outputs["turnover"].read_latest(spark).count() == 5
    sources = [query.lastProgress.sources[0].description for query in app.queries]
    assert sum(topic.path in source for source in sources) == 1


def test_monitor_rejects_unknown_analyses(spark, topic, new_app):
    with pytest.raises(ValueError, match="momentum"):
        applications.start_monitor(
            new_app(), topic.read_stream(spark), ["trend", "momentum"]
        )


def test_heavy_hitters_are_within_error_bounds_on_sample_data(spark, sample_dir):
    exact_counts = dict(
        query_statement("stream_latest_quote_upsert", "code, message_count", sample_dir)
    )
    total = sum(exact_counts.values())
    report = streams.stream_heavy_stocks(spark, sample_dir).collect()
    assert {row.code for row in report} >= {
        code for code, n in exact_counts.items() if n >= 0.05 * total
    }
    assert report
    for code, estimate, total_count in report:
        assert total_count == total
        assert exact_counts[code] >= 0.04 * total
        assert abs(estimate - exact_counts[code]) <= 0.01 * total


def test_streaming_page_ingest_matches_batch_on_sample_data(spark, sample_dir):
    actual_df = streams.stream_ingest_pages(spark, sample_dir).drop("epoch_s")
    expected = query_statement(
        "ingest_pages_to_archive", "* EXCLUDE (epoch_s)", sample_dir
    )
    assert_same_rows(actual_df.collect(), expected)
