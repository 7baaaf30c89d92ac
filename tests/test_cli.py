"""End-to-end CLI tests using local directories."""

import pytest

from quotelytics.cli import build_parser, main
from quotelytics.plans.catalog import named_queries
from quotelytics.schema import RAW_MESSAGES_SCHEMA
from quotelytics.sources.topics import FolderTopic, KafkaTopic
from tests.builders import (
    DAY_S,
    make_df,
    line,
    with_sequence_numbers,
    make_page,
    quote,
    record,
    values,
    write_tables,
)

# One stock with steadily rising price and volume, and a final quote that closes all earlier windows.
RISING_QUOTES = [quote(10 + n / 10, 4 * n, volume=100_000 * (n + 1)) for n in range(7)]
CLOSING_QUOTE = quote(10.0, 600, "SZ1")


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, replacing ``~`` with the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def test_pipeline_from_landed_pages_to_reports_and_replayed_alerts(
    spark, run, tmp_path, capsys
):
    pages = [make_page([q], n + 1, 0, 4 * n) for n, q in enumerate(RISING_QUOTES)]
    write_tables(
        tmp_path / "landing",
        quote_pages=[*pages, make_page([CLOSING_QUOTE], 10, 0, 600)],
    )

    run("ingest --pages ~/landing --archive ~/archive --quarantine ~/bad-pages")
    for job in ("market-report", "stock-report", "load-archive"):
        run(
            f"{job} --archive ~/archive --output ~/{job} --quarantine ~/bad --date 2024-01-12"
        )
    run("watch-archive --archive ~/archive --folder ~/live --catch-up")
    run(
        "watch-archive --archive ~/archive --folder ~/once --catch-up --files-are-final"
    )
    run("watch-pages --pages ~/landing --archive ~/streamed --folder ~/live --catch-up")
    run(
        "market-report --archive ~/streamed --output ~/streamed-report --quarantine ~/bad"
    )
    run("publish --archive ~/archive --topic ~/topic")
    run(
        "monitor --topic ~/topic --folder ~/live --start earliest --catch-up --analyses trend"
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert "SH" in capsys.readouterr().out
    for breadth_path in (
        "market-report",
        "streamed-report",
        "live/breadth",
        "once/breadth",
    ):
        assert values(read_output(breadth_path), "market", "rise", "const") == [
            ("SH", 1, 0),
            ("SZ", 0, 1),
        ]
    assert values(read_output("stock-report"), "return_text") == [("0.0%",), ("6.0%",)]
    assert (
        read_output("load-archive").count()
        == spark.read.csv(f"{tmp_path}/streamed/*").count()
        == 8
    )
    assert values(spark.read.json(f"{tmp_path}/live/trend_alerts"), "rate") == [
        (5.0,),
        (6.0,),
    ]
    assert not (tmp_path / "live/fast_change_alerts").exists()

    for file in (tmp_path / "streamed/2024-01-12").iterdir():
        file.write_text("")
    run(
        "market-report --archive ~/streamed --output ~/streamed-report --quarantine ~/bad"
    )
    assert read_output("streamed-report").count() == 0


def test_pipeline_from_raw_topic_to_alerts_and_derived_tables(spark, run, tmp_path):
    records = [
        record(n, line(q).encode())
        for n, q in enumerate([*RISING_QUOTES, CLOSING_QUOTE])
    ]
    FolderTopic(f"{tmp_path}/raw", RAW_MESSAGES_SCHEMA).load(
        make_df(spark, "raw_messages", records), "all"
    )
    write_tables(
        tmp_path,
        quotes=with_sequence_numbers([quote(10.25, -DAY_S)]),
        watchlist=RISING_QUOTES[:1],
    )
    common_args = "--topic ~/topic --folder ~/live --start earliest --catch-up"

    run("relay --raw-topic ~/raw --topic ~/topic --folder ~/relay --catch-up")
    run(f"monitor {common_args} --analyses turnover --leaderboard-size 2 --show")
    run(f"derive {common_args} --outputs latest_quotes minute_bars")
    run(
        f"breakouts {common_args} --quotes ~/quotes.parquet --watchlist ~/watchlist.parquet"
    )
    run(
        "raw-alerts --raw-topic ~/raw --folder ~/alerts --catch-up --fast-threshold 5.5"
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/live/{name}")

    assert values(read_output("leaderboard"), "place", "price") == [
        (1, 10.1),
        (2, 10.2),
    ]
    assert values(read_output("latest_quotes"), "code", "message_count") == [
        ("SH1", 7),
        ("SZ1", 1),
    ]
    assert values(read_output("minute_bars"), "open_price", "close_price") == [
        (10.0, 10.6)
    ]
    assert values(read_output("breakout_alerts"), "side", "price") == [
        ("above", 10.3),
        ("below", 10.0),
    ]
    assert (
        values(spark.read.json(f"{tmp_path}/alerts/fast_change_alerts"), "rate")
        == [(6.0,)] * 2
    )


@pytest.mark.parametrize(
    ("command", "row_count"),
    [
        ("export --quotes ~/quotes.parquet", 3),
        ("compact --quotes ~/quotes.parquet", 2),
        ("update-summary --quotes ~/quotes.parquet", 1),
        ("merge-source --quotes ~/quotes.parquet --source history", 2),
        ("query --name daily_bars --data ~", 1),
    ],
)
def test_history_jobs_write_expected_row_counts(
    spark, run, tmp_path, command, row_count
):
    write_tables(
        tmp_path, quotes=with_sequence_numbers([quote(), quote(), quote(11.0, 5)])
    )
    run(f"{command} --output ~/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == row_count


def test_every_named_query_is_listed_with_a_description(run, capsys):
    run("queries")
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()


def test_results_can_be_delivered_only_to_kafka():
    command = ["live-feed", "--topic", "topic", "--folder", "out", "--deliver-to"]
    args = build_parser().parse_args([*command, "kafka://one:9092,two:9092/alerts"])
    assert args.deliver_to == KafkaTopic("one:9092,two:9092", "alerts")
    with pytest.raises(SystemExit):
        build_parser().parse_args([*command, "some/folder"])
