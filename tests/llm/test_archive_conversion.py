"""Tests for ARC parsing and ARC-to-WARC conversion. All captures are synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelytics.llm.arc import read_arc
from quotelytics.llm.archive_conversion import (
    REVISIT_PROFILE,
    ConversionConfig,
    convert_archives,
)
from quotelytics.llm.warc import compute_digest, pack_record, read_records, read_warc
from tests.llm.corpora import sorted_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def build_arc_record(
    version: int, url: str, content: bytes, date: str = "19990203040506"
) -> bytes:
    extra = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{extra} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def description(version: int) -> bytes:
    return build_arc_record(
        version, "filedesc://crawl.arc", b"%d 0 Example\nURL IP-address\n" % version
    )


def create_paths_df(spark, folder: Path, files: dict[str, bytes]):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return spark.createDataFrame(
        [(str(folder / name),) for name in files], "path string"
    )


def parse_arc_contents(data: bytes) -> list:
    return [
        record and (record.url, record.content) for record in read_arc(io.BytesIO(data))
    ][1:]


@pytest.mark.parametrize("version", [1, 2])
def test_reads_content_by_declared_length(version):
    embedded_record = b"\n\n" + build_arc_record(version, "http://inner/", b"\xff\x00")
    captures = [("http://a/with space", embedded_record), ("http://b/", b"")]
    data = description(version) + b"".join(
        build_arc_record(version, *args) for args in captures
    )
    assert parse_arc_contents(data) == captures


def test_reports_corruption_once_and_resumes_reading():
    bad_date = build_arc_record(1, "http://x/", b"", "19991399000000")
    corrupt = b"noise\n" + bad_date + build_arc_record(2, "http://y/", b"")
    truncated = b"http://z/ 0 19990203040506 text/html 99999999999999\nabc"
    data = (
        description(1) + corrupt + build_arc_record(1, "http://a/", b"kept") + truncated
    )
    assert parse_arc_contents(data) == [None, ("http://a/", b"kept"), None]


def test_reads_concatenated_files_with_different_versions():
    data = description(1) + description(2) + build_arc_record(2, "http://a/", b"second")
    assert parse_arc_contents(data)[-1] == ("http://a/", b"second")


def test_validates_digests_on_read():
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    record = gzip.decompress(pack_record({"WARC-Type": "resource"}, b"payload", 1))
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(record.replace(b"payload", b"pAyload"))))


def test_keeps_earliest_capture_and_writes_duplicates_as_revisits(spark, tmp_path):
    later_arc = description(1) + build_arc_record(
        1, "http://late/", HTTP_HEADERS + b"same", "20010101000000"
    )
    members = [
        description(2),
        build_arc_record(2, "http://early/", b"HTTP/1.1 200 OK\n\nsame"),
        build_arc_record(2, "http://long/", HTTP_HEADERS + b"x" * 9_000_000),
        build_arc_record(2, "ftp://file/", b"same"),
    ]
    files = {
        "one.arc": later_arc + b"noise\n",
        "two.arc.gz": b"".join(map(gzip.compress, members)),
    }
    manifest_df = convert_archives(
        create_paths_df(spark, tmp_path, files), str(tmp_path / "out")
    )
    assert sorted_rows(manifest_df.drop("source", "path")) == [
        (1, 0, 1, 0, 1),
        (1, 2, 0, 1, 0),
    ]

    records = read_warc(manifest_df).collect()
    by_uri = {row.target_uri: row for row in records}
    assert len({row.record_id for row in records}) == 6
    assert by_uri["ftp://file/"].record_type == "resource"
    assert by_uri["ftp://file/"].payload == b"same"
    assert len(by_uri["http://long/"].payload) == 9_000_000
    with gzip.open(next((tmp_path / "out").glob("one-*.warc.gz"))) as stream:
        _, (headers, block) = read_records(stream)
    assert block == HTTP_HEADERS
    assert headers == {
        "warc-type": "revisit",
        "warc-record-id": by_uri["http://late/"].record_id,
        "warc-date": "2001-01-01T00:00:00Z",
        "warc-target-uri": "http://late/",
        "warc-ip-address": "192.0.2.7",
        "warc-profile": REVISIT_PROFILE,
        "warc-refers-to": by_uri["http://early/"].record_id,
        "warc-refers-to-target-uri": "http://early/",
        "warc-refers-to-date": "1999-02-03T04:05:06Z",
        "warc-truncated": "length",
        "warc-payload-digest": compute_digest(b"same"),
        "warc-block-digest": compute_digest(HTTP_HEADERS),
        "content-type": "application/http;msgtype=response",
        "content-length": str(len(HTTP_HEADERS)),
    }


def test_handles_ties_small_payloads_and_duplicate_or_null_paths(spark, tmp_path):
    records = build_arc_record(
        1, "http://big/", HTTP_HEADERS + b"large"
    ) + build_arc_record(1, "http://small/", HTTP_HEADERS + b"s")
    paths_df = create_paths_df(
        spark, tmp_path, {"flood.arc": description(1) + records * 300, "empty.arc": b""}
    )
    null_path_df = spark.createDataFrame([(None,)], "path string")
    input_df = (
        paths_df.union(paths_df)
        .union(null_path_df)
        .withColumn("revisits", F.lit("mine"))
    )
    null_rank = F.lit(None).cast("int")
    config = ConversionConfig(min_revisit_bytes=2)
    manifest_df = convert_archives(input_df, str(tmp_path / "out"), null_rank, config)
    assert sorted_rows(manifest_df.select("response", "revisit")) == [
        (0, 0),
        (301, 299),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    manifest_df = convert_archives(
        create_paths_df(spark, tmp_path, {}), str(tmp_path / "out")
    )
    assert read_warc(manifest_df).count() == 0
