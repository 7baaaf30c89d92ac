"""Check the options and rows passed to the Kafka connector, using a fake with Kafka's columns.

No broker is involved: the fake data source treats the bootstrap server address as a directory
and writes produced values there. Reader options are returned as a record.
"""

import json
import sys
import time
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from quotelytics.operators.envelopes import wrap_lines
from quotelytics.sources import topics
from quotelytics.sources.topics import KafkaTopic, open_topic
from quotelytics.streaming.app import StreamApp
from quotelytics.streaming.delivery import start_delivery
from tests.builders import values

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


class OptionsReader(SimpleDataSourceStreamReader):
    """Emits a single record whose value is the reader's options as JSON."""

    def __init__(self, options):
        timestamp = datetime.fromtimestamp(0, timezone.utc)
        self.record = (b"key", json.dumps(options).encode(), "quotes", 3, 7, timestamp)

    def initialOffset(self):
        return {"served": 0}

    def read(self, start):
        return iter([] if start["served"] else [self.record]), {"served": 1}

    def readBetweenOffsets(self, start, end):
        return self.read(start)[0]


class RecordingWriter(DataSourceWriter, DataSourceStreamWriter):
    """Writes each task's values to a file named by topic and timestamp."""

    def __init__(self, options):
        self.prefix = f"{options['kafka.bootstrap.servers']}/{options['topic']}"

    def write(self, iterator):
        payloads = [row.value for row in iterator]
        Path(f"{self.prefix}-{time.time_ns()}").write_text(json.dumps(payloads))
        return WriterCommitMessage()

    def commit(self, *_):
        pass


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return KAFKA_RECORD_SCHEMA

    def simpleStreamReader(self, schema):
        return OptionsReader(dict(self.options))

    def writer(self, schema, overwrite):
        return RecordingWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return RecordingWriter(self.options)


@pytest.fixture
def topic(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    return KafkaTopic(str(tmp_path), "quotes", connector=FakeKafkaDataSource.name())


def read_produced_values(topic):
    files = sorted(Path(topic.servers).glob(f"{topic.name}-*"))
    return [value for file in files for value in json.loads(file.read_text())]


def test_reads_from_latest_offset_and_publishes_results_as_json(spark, topic, tmp_path):
    results_topic = replace(topic, name="results")
    with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
        table = app.append(topic.read_new(spark, "unused").drop("record_ts"), "records")
        app.settle()
        start_delivery(app, table, results_topic)
    assert values(table.read(spark), "topic", "partition_id", "msg_offset") == [
        ("quotes", 3, 7)
    ]
    (result,) = map(json.loads, read_produced_values(results_topic))
    options = json.loads(result["msg_value"])
    assert (options["subscribe"], options["startingoffsets"]) == ("quotes", "latest")
    assert int(options["maxoffsetspertrigger"]) > 0


def test_messages_are_produced_in_order_across_segments(spark, topic, monkeypatch):
    monkeypatch.setattr(topics, "SEGMENT_RECORDS", 10)
    unordered_df = spark.range(30).selectExpr("id * 7 % 30 as n", "'key' as msg_key")
    topic.send(unordered_df.selectExpr("*", "string(n) as msg_value"), ["n"], "unused")
    assert read_produced_values(topic) == [str(n) for n in range(30)]


def test_messages_keyed_by_stock_are_produced_in_parallel_with_per_key_ordering(
    spark, topic
):
    unordered_df = spark.range(300).selectExpr("id * 7 % 300 as n")
    lines_df = unordered_df.selectExpr(
        "n", """concat('"Stock, ', n % 20, '",', n) as line"""
    )
    replace(topic, by_stock=True).send(wrap_lines(lines_df), ["n"], "unused")
    task_outputs = [
        json.loads(file.read_text()) for file in Path(topic.servers).glob("quotes-*")
    ]
    seqs_by_task = [
        [int(json.loads(msg)["value"].split(",")[-1]) for msg in output]
        for output in task_outputs
    ]
    assert sum(map(bool, seqs_by_task)) > 1
    for stock in range(20):
        actual = [
            stock_seqs
            for seqs in seqs_by_task
            if (stock_seqs := [n for n in seqs if n % 20 == stock])
        ]
        assert actual == [list(range(stock, 300, 20))]


def test_assigned_partition_is_consumed_from_earliest_offset(spark, topic, tmp_path):
    parsed_topic = open_topic("kafka://host:9092/quotes?partition=3&key=stock")
    assert parsed_topic == KafkaTopic("host:9092", "quotes", by_stock=True, partition=3)
    with StreamApp(spark, f"{tmp_path}/app", catch_up=True) as app:
        table = app.append(replace(topic, partition=3).read_stream(spark), "records")
    options = json.loads(table.read(spark).first().msg_value)
    assert (options["assign"], options["startingoffsets"]) == (
        '{"quotes": [3]}',
        "earliest",
    )
