"""Test the snapshot archive and daily report jobs. Malformed inputs are synthetic test data."""

import csv
import json
import os
import time
from datetime import date

import pytest

from quotelytics.jobs import archiving, reports
from quotelytics.operators import pages, snapshots
from quotelytics.schema import QUOTE_PAGES_SCHEMA
from quotelytics.sources import archive
from quotelytics.sources.datasets import read_table
from quotelytics.sources.tables import file_stream
from quotelytics.sources.topics import FolderTopic
from quotelytics.streaming import intake, live_tables
from quotelytics.streaming.app import StreamApp
from tests.builders import (
    DAY_S,
    OPEN_S,
    make_df,
    line,
    make_page,
    quote,
    series,
    make_snapshot,
    values,
)

FRIDAY = date(2024, 1, 12)
SATURDAY = date(2024, 1, 13)


def ingest(spark, base_dir, *raw_pages):
    raw_pages = make_df(spark, "quote_pages", raw_pages)
    archiving.ingest_pages(raw_pages, f"{base_dir}/archive", f"{base_dir}/quarantine")
    return archive.read_snapshots(spark, f"{base_dir}/archive")


def create_snapshot_lines_df(spark, *files):
    return make_df(spark, "snapshot_lines", [row for rows in files for row in rows])


def test_ingest_keeps_first_duplicate_quote_per_round(spark, tmp_path):
    raw_pages = [
        make_page([quote()], 1, 1, 1),
        make_page([quote()], 1, 0, 0),
        make_page([quote()], 2, 0, 5),
    ]
    failed_page = {**make_page([], 2, 1, 6), "body": "<html>busy</html>"}
    archived = ingest(spark, tmp_path, *raw_pages, failed_page)
    assert values(archived, "round_no", "epoch_s") == [(1, OPEN_S), (2, OPEN_S + 5)]
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "outcome") == [
        ("not_json",)
    ]


def test_archive_files_are_headerless_csv_and_preserve_stock_names(spark, tmp_path):
    names = [
        "a,b",
        '"a"',
        'a"b',
        " a ",
        " ",
        "#a",
        "a\\",
        "示例\t",
        "two\nlines",
        "null",
    ]
    archived = ingest(spark, tmp_path, make_page([quote(name=name) for name in names]))
    (file,) = (tmp_path / "archive/2024-01-12").iterdir()
    assert file.name == "stock_2024-01-12_1th.0.csv"
    with file.open(encoding="utf-8", newline="") as handle:
        assert [(fields[0], len(fields)) for fields in csv.reader(handle)] == [
            (n, 13) for n in names
        ]
    assert sorted(row.name for row in archived.collect()) == sorted(names)
    parsed_quotes = snapshots.parse_snapshot_quotes(
        archive.read_lines(spark, f"{tmp_path}/archive")
    )
    ordered_names = [name for _, name in values(parsed_quotes, "line_no", "name")]
    assert ordered_names == [name.replace("\n", "") for name in names]


def test_reingest_overwrites_only_input_rounds(spark, tmp_path):
    ingest(spark, tmp_path, make_page([quote(1.0)], 1), make_page([quote(2.0)], 2))
    archived = ingest(
        spark,
        tmp_path,
        make_page([quote(3.0)], 2),
        make_page([quote(4.0)], 1, 0, DAY_S),
    )
    assert values(archived, "trade_date", "round_no", "price") == [
        (FRIDAY, 1, 1.0),
        (FRIDAY, 2, 3.0),
        (SATURDAY, 1, 4.0),
    ]


def test_multi_file_round_is_read_in_listing_order(spark, tmp_path):
    prices = [float(n * 37 % 101) for n in range(101)]
    page_rows = [
        make_page(map(quote, prices[5 * n : 5 * n + 5]), 1, n) for n in range(21)
    ]
    raw_pages = make_df(spark, "quote_pages", page_rows)
    deduplicated = pages.deduplicate_round_quotes(
        pages.extract_quotes(pages.parse_pages(raw_pages))
    )
    archive.write_snapshots(deduplicated, str(tmp_path), pages_per_file=2)
    archived = snapshots.parse_snapshot_quotes(archive.read_lines(spark, str(tmp_path)))
    assert len(list(tmp_path.rglob("*.csv"))) > 10
    assert [price for _, price in values(archived, "line_no", "price")] == prices


def test_crawler_files_are_read_with_line_numbers(spark, tmp_path):
    for day in (FRIDAY, SATURDAY):
        (tmp_path / str(day)).mkdir()
        (tmp_path / f"{day}/stock_{day}_10th.txt").write_bytes(
            b'first\r\n\n"third\nfourth\n'
        )
    lines = archive.read_lines(spark, str(tmp_path), [FRIDAY])
    assert set(values(lines, "file_path")) == {
        ("2024-01-12/stock_2024-01-12_10th.txt",)
    }
    expected = [(1, "first\r"), (2, ""), (3, '"third'), (4, "fourth")]
    assert values(lines, "line_no", "line") == expected
    assert archive.read_lines(spark, str(tmp_path)).count() == 8
    assert archive.read_lines(spark, str(tmp_path), [date(2024, 1, 1)]).collect() == []


def test_daily_reports_aggregate_by_stock_and_market(spark, tmp_path):
    quotes = [
        *series([10.0, 10.5, 10.2], "SH1"),
        *series([20.0, 19.0, 20.0], "SH2"),
        *series([5.0, 5.1, 4.9], "SZ1"),
    ]
    lines = create_snapshot_lines_df(spark, make_snapshot(map(line, reversed(quotes))))
    stock_report = reports.publish_stock_report(
        lines, f"{tmp_path}/stocks", f"{tmp_path}/bad"
    )
    market_report = reports.publish_market_report(
        lines, f"{tmp_path}/markets", f"{tmp_path}/bad"
    )
    assert values(
        stock_report.read(spark), "code", "avg_price", "high", "low", "return_text"
    ) == [
        ("SH1", 10.233, 10.5, 10.0, "2.0%"),
        ("SH2", 19.667, 20.0, 19.0, "0.0%"),
        ("SZ1", 5.0, 5.1, 4.9, "-2.0%"),
    ]
    assert values(market_report.read(spark), "market", "rise", "const", "fall") == [
        ("SH", 1, 1, 0),
        ("SZ", 0, 0, 1),
    ]


def test_single_date_report_preserves_other_dates(spark, tmp_path):
    def publish(prices, trade_date):
        files = (
            make_snapshot(map(line, series(prices)), day=str(day))
            for day in (FRIDAY, SATURDAY)
        )
        lines = create_snapshot_lines_df(spark, *files)
        return reports.publish_market_report(
            lines, f"{tmp_path}/r", f"{tmp_path}/q", trade_date
        )

    publish([1.0, 2.0], None)
    report = publish([2.0, 1.0], SATURDAY).read(spark)
    assert values(report, "trade_date", "rise", "fall") == [
        (FRIDAY, 1, 0),
        (SATURDAY, 0, 1),
    ]


def test_ingest_and_report_is_idempotent(spark, tmp_path):
    raw_pages = make_df(
        spark, "quote_pages", [make_page([quote(2.0), quote(1.0), quote(2.0)])]
    )
    for _ in range(2):
        report = reports.ingest_and_report(
            raw_pages, *(f"{tmp_path}/{name}" for name in "arq")
        )
        assert values(report.read(spark), "line_count", "fall") == [(2, 1)]


def test_every_line_is_either_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "snapshot_lines")
    loaded = archiving.load_quotes(lines, f"{tmp_path}/quotes", f"{tmp_path}/bad").read(
        spark
    )
    quarantined = spark.read.parquet(f"{tmp_path}/bad")
    assert loaded.count() + quarantined.count() == lines.count()
    assert {row.reason for row in quarantined.collect()} == {
        "bad_path",
        "blank",
        "field_count",
        "bad_price",
        "bad_time",
    }


def test_publish_lines_appends_in_numeric_round_order_on_each_run(spark, tmp_path):
    other_day = make_snapshot(["z"], 1, str(SATURDAY))
    lines = create_snapshot_lines_df(
        spark,
        make_snapshot(["d"], 10),
        make_snapshot(["c"], 2),
        make_snapshot(["a", ""]),
        other_day,
    )
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        archiving.publish_lines(lines, topic, FRIDAY)
    messages = [
        json.loads(text)
        for _, text in values(topic.read(spark), "msg_offset", "msg_value")
    ]
    assert messages == [{"value": text} for text in ("a\n", "\n", "c\n", "d\n")] * 2


def test_rerun_clears_empty_round_and_removes_repaired_page_from_quarantine(
    spark, tmp_path
):
    def make_malformed_page(round_no):
        return {**make_page([], round_no), "body": "{"}

    ingest(
        spark,
        tmp_path,
        make_page([quote(1.0)], 1),
        make_page([quote(2.0)], 1, 100),
        make_malformed_page(2),
        make_malformed_page(3),
    )
    archived = ingest(spark, tmp_path, make_page([], 1), make_page([quote(3.0)], 2))
    assert values(archived, "round_no", "price") == [(2, 3.0)]
    assert values(spark.read.parquet(f"{tmp_path}/quarantine"), "round_no") == [(3,)]
    ingest(spark, tmp_path, make_page([], 3))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 0


def test_repaired_line_is_loaded_and_removed_from_quarantine(spark, tmp_path):
    def load(*files):
        return archiving.load_quotes(
            create_snapshot_lines_df(spark, *files), f"{tmp_path}/ok", f"{tmp_path}/bad"
        )

    load(make_snapshot(["cut,off"]), make_snapshot(["also,cut"], day=str(SATURDAY)))
    assert values(load(make_snapshot([line(quote())])).read(spark), "trade_date") == [
        (FRIDAY,)
    ]
    assert values(spark.read.parquet(f"{tmp_path}/bad"), "line") == [("also,cut",)]


@pytest.mark.parametrize(
    "publish", [reports.publish_market_report, reports.publish_stock_report]
)
def test_report_is_cleared_for_date_without_valid_lines(spark, tmp_path, publish):
    def run_report(files, trade_date=None):
        publish(
            create_snapshot_lines_df(spark, *files),
            f"{tmp_path}/r",
            f"{tmp_path}/q",
            trade_date,
        )
        return values(spark.read.parquet(f"{tmp_path}/r"), "trade_date")

    run_report(
        [make_snapshot([line(quote())], day=str(day)) for day in (FRIDAY, SATURDAY)]
    )
    assert run_report([make_snapshot(["cut,off"])]) == [(SATURDAY,)]
    assert run_report([], SATURDAY) == []


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    page = make_page([quote(7.0)])
    body = page["body"].replace('"current"', '"current": 1, "current"')
    body = body.replace('{"data"', '{"error_code": 0, "error_code": 0, "data"')
    assert values(ingest(spark, tmp_path, {**page, "body": body}), "price") == [(7.0,)]


def test_late_arriving_page_is_merged_into_its_round(spark, tmp_path):
    zero_epoch_page = {**make_page([quote(5.0)], 9), "epoch_s": 0}
    batches = [
        [make_page([quote(2.0), quote(3.0)], 1, 1)],
        [make_page([quote(4.0)], 1, 0, 21 * DAY_S)],
        [
            make_page([quote(3.0), quote(1.0)], 1, 0),
            make_page([quote(2.0), quote(3.0)], 1, 1),
            zero_epoch_page,
        ],
    ]
    for batch in batches:
        make_df(spark, "quote_pages", batch).coalesce(1).write.parquet(
            f"{tmp_path}/in", "append"
        )
        with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
            page_stream = (
                file_stream(spark).schema(QUOTE_PAGES_SCHEMA).parquet(f"{tmp_path}/in")
            )
            intake.start_page_archive(app, page_stream, f"{tmp_path}/archive")
    archived = snapshots.parse_snapshot_quotes(
        archive.read_lines(spark, f"{tmp_path}/archive")
    )
    ordered_rows = values(archived, "trade_date", "line_no", "price")
    assert [price for *_, price in ordered_rows] == [5.0, 3.0, 1.0, 2.0, 4.0]


def test_stream_reads_snapshot_with_old_modification_time(spark, tmp_path):
    (tmp_path / f"archive/{FRIDAY}").mkdir(parents=True)
    for round_no, age_s in ((1, 0), (2, 10 * DAY_S)):
        file = tmp_path / f"archive/{FRIDAY}/stock_{FRIDAY}_{round_no}th.txt"
        file.write_text(line(quote(10.0 + round_no, round_no)))
        os.utime(file, (time.time() - age_s,) * 2)
        with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
            lines = archive.stream_lines(spark, f"{tmp_path}/archive")
            breadth = live_tables.start_breadth(app, lines)
    assert values(breadth.read(spark), "line_count", "rise") == [(2, 1)]


def test_live_breadth_updates_when_rounds_are_extended_or_emptied(spark, tmp_path):
    def ingest_and_read_breadth(*raw_pages):
        ingest(spark, tmp_path, *raw_pages)
        with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
            breadth = live_tables.start_archive_breadth(app, f"{tmp_path}/archive")
        return values(breadth.read(spark), "market", "line_count", "rise", "fall")

    last_round = 2 * live_tables.ROUNDS_PER_RANGE
    opening_page = make_page([quote(10.0)], 1)
    closing_page = make_page([quote(11.0)], last_round, 0, 60)
    late_page = make_page([quote(9.0), quote(5.0, stock="SZ1")], last_round, 1, 61)
    assert ingest_and_read_breadth(opening_page, closing_page) == [("SH", 2, 1, 0)]
    assert ingest_and_read_breadth(closing_page, late_page) == [
        ("SH", 3, 0, 1),
        ("SZ", 1, 0, 0),
    ]
    assert archive.read_lines(spark, f"{tmp_path}/archive").count() == 4
    assert ingest_and_read_breadth(make_page([], 1), make_page([], last_round)) == []


def test_round_filter_prunes_scanned_files(spark, tmp_path):
    ingest(
        spark, tmp_path, *(make_page([quote()], round_no) for round_no in range(1, 6))
    )
    lines = snapshots.snapshot_lines(
        archive.read_lines(spark, f"{tmp_path}/archive", [FRIDAY])
    )
    quotes = snapshots.parse_snapshot_quotes(lines.where("round_no div 2 = 1"))
    assert len(quotes.collect()) == 2
    scan = quotes._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2
