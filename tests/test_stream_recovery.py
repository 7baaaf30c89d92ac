"""Streams produce the same results across stops, restarts and replayed micro-batches.

All jobs run as one application. It is stopped after each part of the input, and each query's latest
commit log entry is then deleted to simulate a crash right after its output was written.
"""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelytics.operators import envelopes
from quotelytics.schema import (
    QUOTE_PAGES_SCHEMA,
    RAW_MESSAGES_SCHEMA,
    SNAPSHOT_LINES_SCHEMA,
)
from quotelytics.sources.archive import read_snapshots
from quotelytics.sources.datasets import read_quotes, read_table
from quotelytics.sources.topics import FolderTopic
from quotelytics.streaming import (
    heavy_stocks,
    intake,
    live_tables,
    trends,
    turnover,
    windowed,
)
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.breakouts import start_breakout_alerts
from quotelytics.streaming.late_quotes import start_side_output
from quotelytics.streaming.windowed import Watermark
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_statement_columns,
    query_statement,
)

NUM_PARTS = 3
NUM_COUNTERS = 5


def delete_latest_commits(app_dir: Path) -> None:
    for commits_dir in app_dir.glob("checkpoints/*/commits"):
        latest_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(latest_batch_id)).unlink()
        (commits_dir / f".{latest_batch_id}.crc").unlink()


def start_quote_jobs(app, topic, watermark, data_dir):
    """Start every job on the quote topic and return the outputs, keyed by reference SQL name if any."""
    quotes_df = intake.decode(app, topic.read_stream(app.spark))
    history_df = read_quotes(app.spark, data_dir)
    watchlist_df = read_table(app.spark, data_dir, "watchlist")
    routed = start_side_output(app, quotes_df, Watermark(max_lead_s=None))
    return {
        "stream_decode_quotes": intake.start_quote_table(app, quotes_df),
        "stream_drop_relay_repeats": intake.start_deduplication(
            app, topic.read_stream(app.spark)
        ),
        "stream_latest_quote_upsert": live_tables.start_latest_quotes(app, quotes_df),
        "stream_late_quotes": routed.late,
        "stream_fast_change_alerts": windowed.start_fast_change_alerts(
            app, quotes_df, watermark
        ),
        "stream_minute_bars": windowed.start_minute_bars(app, quotes_df, watermark),
        "stream_quote_spells": windowed.start_quote_spells(app, quotes_df, watermark),
        "stream_trend_alerts": trends.start_trend_alerts(app, quotes_df),
        "stream_turnover_increments": turnover.start_increments(app, quotes_df),
        "stream_confirmed_trends": trends.start_confirmed_trends(app, quotes_df),
        "stream_watchlist_breakouts": start_breakout_alerts(
            app, quotes_df, history_df, watchlist_df
        ),
        "timely": routed.timely,
        "leaderboard": turnover.start_leaderboard(app, quotes_df),
        "message_counts": heavy_stocks.start_message_counts(
            app, quotes_df, NUM_COUNTERS
        ),
    }


def start_unordered_jobs(app, landing_dir):
    """Start the jobs whose input may arrive in any order."""

    def read_stream(name, schema):
        return app.spark.readStream.schema(schema).parquet(f"{landing_dir}/{name}")

    lines_df = read_stream("snapshot_lines", SNAPSHOT_LINES_SCHEMA)
    relay_topic = FolderTopic(app.path("relayed"))
    intake.start_relay(
        app, read_stream("raw_messages", RAW_MESSAGES_SCHEMA), relay_topic
    )
    intake.start_page_archive(
        app, read_stream("quote_pages", QUOTE_PAGES_SCHEMA), app.path("archive")
    )
    return {
        "relayed": relay_topic,
        "archive": app.path("archive"),
        "stream_archive_breadth": live_tables.start_breadth(app, lines_df),
    }


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, tmp_path_factory):
    app_dir = tmp_path_factory.mktemp("app")
    landing_dir = tmp_path_factory.mktemp("landing")
    messages_df = read_table(spark, awkward_dir, "quote_messages")
    offsets = sorted(row.msg_offset for row in messages_df.collect())
    topic = FolderTopic(f"{landing_dir}/topic")
    watermark = Watermark.lossless(messages_df)
    for part in range(NUM_PARTS):
        delete_latest_commits(app_dir)
        part_offsets = offsets[
            part * len(offsets) // NUM_PARTS : (part + 1) * len(offsets) // NUM_PARTS
        ]
        topic.load(
            messages_df.where(
                F.col("msg_offset").between(part_offsets[0], part_offsets[-1])
            ),
            f"part-{part}",
        )
        for name in ("raw_messages", "quote_pages", "snapshot_lines"):
            df = read_table(spark, awkward_dir, name)
            df.where(F.monotonically_increasing_id() % NUM_PARTS == part).write.parquet(
                f"{landing_dir}/{name}", "append"
            )
        with StreamApp(spark, str(app_dir), catch_up=True) as app:
            job_outputs = start_quote_jobs(app, topic, watermark, awkward_dir)
            job_outputs |= start_unordered_jobs(app, landing_dir)
    return job_outputs


def assert_holds(df, name, data_dir):
    """Assert that ``df`` matches the reference SQL statement ``name`` on that statement's columns."""
    assert_matches_sql(df.select(get_statement_columns(name, data_dir)), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_archive_breadth",
        "stream_confirmed_trends",
        "stream_decode_quotes",
        "stream_drop_relay_repeats",
        "stream_fast_change_alerts",
        "stream_late_quotes",
        "stream_latest_quote_upsert",
        "stream_minute_bars",
        "stream_quote_spells",
        "stream_trend_alerts",
        "stream_turnover_increments",
        "stream_watchlist_breakouts",
    ],
)
def test_output_matches_uninterrupted_run(spark, outputs, awkward_dir, name):
    assert_holds(outputs[name].read(spark), name, awkward_dir)


def test_leaderboard_is_published_after_each_batch(spark, outputs, awkward_dir):
    leaderboard_output = outputs["leaderboard"]
    assert_holds(
        leaderboard_output.read_latest(spark),
        "stream_turnover_leaderboard",
        awkward_dir,
    )
    assert leaderboard_output.read(spark).count() == 5 * NUM_PARTS


def test_raw_records_are_relayed_exactly_once_with_unique_offsets(
    spark, outputs, awkward_dir
):
    relayed_df = envelopes.unwrap(outputs["relayed"].read(spark), with_origin=True)
    assert_holds(
        relayed_df.withColumnRenamed("msg_value", "envelope"),
        "relay_raw_topic",
        awkward_dir,
    )
    assert relayed_df.select("msg_offset").distinct().count() == relayed_df.count()


def test_every_message_is_on_time_late_or_quarantined(spark, outputs, awkward_dir):
    quarantine_df = spark.read.parquet(
        str(Path(outputs["timely"].path).parent / "rejected_messages")
    )
    output_dfs = (
        outputs["timely"].read(spark),
        outputs["stream_late_quotes"].read(spark),
        quarantine_df,
    )
    offsets = [row for df in output_dfs for row in df.select("msg_offset").collect()]
    assert_same_rows(offsets, query_statement("envelopes", "msg_offset", awkward_dir))


def test_page_archive_matches_batch_ingest(spark, outputs, awkward_dir):
    assert_holds(
        read_snapshots(spark, outputs["archive"]),
        "ingest_pages_to_archive",
        awkward_dir,
    )


def test_message_counts_respect_counter_limit_and_error_bound(
    spark, outputs, awkward_dir
):
    exact_counts = dict(
        query_statement(
            "stream_latest_quote_upsert", "code, message_count", awkward_dir
        )
    )
    summary_df = outputs["message_counts"].read_latest(spark)
    estimates = dict(summary_df.collect())
    total = estimates.pop(None)
    assert total == sum(exact_counts.values())
    assert len(estimates) <= NUM_COUNTERS < len(exact_counts)
    assert all(
        0 <= n - estimates.get(code, 0) <= total / (NUM_COUNTERS + 1)
        for code, n in exact_counts.items()
    )
    assert [
        row.code for row in heavy_stocks.report(summary_df, 0.3, NUM_COUNTERS).collect()
    ] == ["SH1"]
