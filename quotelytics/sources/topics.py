"""Topics backed by Kafka, or by a directory when no broker is available.

Both yield records with the columns ``msg_offset``, ``topic``, ``partition_id``, ``record_ts``,
``msg_key`` and ``msg_value``, in bounded micro-batches in offset order.
"""

import json
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quotelytics.functions.text import to_json_object, split_fields
from quotelytics.schema import QUOTE_MESSAGES_SCHEMA
from quotelytics.session import core_count, new_work_folder, partition_count
from quotelytics.sources import folders
from quotelytics.sources.tables import file_stream

# Maximum records per segment. A task reads one segment; a micro-batch has at most one per core.
SEGMENT_RECORDS = 1_000_000

# Modification times on object stores have one-second resolution.
_CLOCK_TICK_S = 1

_PART_FILE = re.compile(r"part-(\d+)-.*-c(\d+)\.")


def _write_segments(sorted_df: DataFrame, folder: str) -> list[str]:
    """Write sorted rows, at most ``SEGMENT_RECORDS`` per file, and return the paths in order."""
    sorted_df.write.option("maxRecordsPerFile", SEGMENT_RECORDS).parquet(folder)
    names = folders.list_names(sorted_df.sparkSession, folder)
    names.sort(
        key=lambda name: [int(number) for number in _PART_FILE.match(name).groups()]
    )
    return [f"{folder}/{name}" for name in names]


@dataclass(frozen=True)
class FolderTopic:
    """A single-partition topic stored as Parquet files, each holding one offset range.

    Supports one writer at a time. Writes are atomic and idempotent: each is identified by a
    ``delivery`` name and is skipped if that name has already been written.
    """

    path: str
    schema: str = QUOTE_MESSAGES_SCHEMA
    segments_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        folders.create(spark, self.path)
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from the query's checkpoint."""
        folders.create(spark, self.path)
        reader = file_stream(spark, self._trigger_width(spark)).schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_new(self, spark: SparkSession, offset_path: str) -> DataFrame:
        """Stream the records that arrive after the first call with this ``offset_path``."""
        if not folders.list_names(spark, offset_path):
            folders.create(spark, f"{offset_path}/{self._next_offset(spark)}")
        (start_offset,) = folders.list_names(spark, offset_path)
        return self.read_stream(spark).where(F.col("msg_offset") >= int(start_offset))

    def send(self, messages: DataFrame, order_by: Sequence[str], delivery: str) -> None:
        """Append ``msg_key``, ``msg_value`` and any other columns, sorted by ``order_by``."""
        spark = messages.sparkSession
        if self._has(spark, delivery):
            return
        # On sorted range partitions, this ID follows the sort order and is stable across retries.
        metadata_cols = {
            "msg_offset": self._next_offset(spark) + F.monotonically_increasing_id(),
            "topic": F.lit(self.path.rstrip("/").rpartition("/")[2]),
            "partition_id": F.lit(0),
            "record_ts": F.current_timestamp(),
        }
        self._deliver(messages.orderBy(*order_by).withColumns(metadata_cols), delivery)

    def load(
        self, records: DataFrame, delivery: str, min_triggers: int | None = None
    ) -> None:
        """Append ``records``, preserving their offsets and metadata.

        With ``min_triggers``, each task writes a segment, producing enough for at least that many
        micro-batches. Otherwise Spark may coalesce small partitions into one file.
        """
        spark = records.sparkSession
        if self._has(spark, delivery):
            return
        if min_triggers is None:
            df = records.repartitionByRange("msg_offset")
        else:
            min_segments = (
                min_triggers * self._trigger_width(spark) if min_triggers > 1 else 1
            )
            df = records.repartitionByRange(
                max(min_segments, partition_count(spark)), "msg_offset"
            )
        self._deliver(df.sortWithinPartitions("msg_offset"), delivery)

    def _trigger_width(self, spark: SparkSession) -> int:
        return self.segments_per_trigger or core_count(spark)

    def _next_offset(self, spark: SparkSession) -> int:
        for delivery_dir in folders.glob_paths(spark, self.path, "[0-9]*"):
            records = spark.read.schema(self.schema).parquet(delivery_dir)
            (max_offset,) = records.agg(F.max("msg_offset")).first()
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _has(self, spark: SparkSession, delivery: str) -> bool:
        return any(folders.glob_paths(spark, self.path, f"{'?' * 10}-{delivery}"))

    def _deliver(self, sorted_df: DataFrame, delivery: str) -> None:
        """Commit a numbered segment directory, with increasing mtimes to order streaming reads."""
        spark = sorted_df.sparkSession
        sequence_number = 0
        earliest_ms = time.time_ns() // 1_000_000
        if latest_dir := next(folders.glob_paths(spark, self.path, "[0-9]*"), None):
            sequence_number = int(latest_dir.rpartition("/")[2].partition("-")[0]) + 1
            if segment := next(folders.glob_paths(spark, latest_dir, "part-*"), None):
                earliest_ms = max(earliest_ms, folders.modified_ms(spark, segment) + 1)
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        segments = _write_segments(sorted_df, staging_dir)
        mtimes = enumerate(segments, earliest_ms)
        if not all(
            folders.try_set_modified_ms(spark, path, mtime) for mtime, path in mtimes
        ):
            staging_dir = _rewrite_sequentially(
                spark, staging_dir, segments, sorted_df.schema
            )
        folders.rename(
            spark, staging_dir, f"{self.path}/{sequence_number:010d}-{delivery}"
        )


def _rewrite_sequentially(
    spark: SparkSession, folder: str, segments: list[str], schema: StructType
) -> str:
    """Rewrite segments one at a time where mtimes cannot be set, and return the new directory."""
    for segment in segments:
        time.sleep(_CLOCK_TICK_S)
        spark.read.schema(schema).parquet(segment).coalesce(1).write.parquet(
            f"{folder}+", "append"
        )
    folders.remove_work_folder(spark, folder)
    return f"{folder}+"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    Unless ``by_stock`` is set, messages keep their shared key, so they go to a single partition in
    total order. With ``by_stock``, order-dependent jobs each consume one ``partition``.
    """

    servers: str
    name: str
    schema: str = QUOTE_MESSAGES_SCHEMA
    connector: str = "kafka"
    by_stock: bool = False
    partition: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, or resume from the query's checkpoint."""
        return self._subscribe(spark, "earliest")

    def read_new(self, spark: SparkSession, offset_path: str) -> DataFrame:
        """Stream from the latest offset or the query's checkpoint. ``offset_path`` is unused."""
        return self._subscribe(spark, "latest")

    def send(self, messages: DataFrame, order_by: Sequence[str], delivery: str) -> None:
        """Produce ``msg_key`` and ``msg_value``, sorted by ``order_by``.

        With ``by_stock``, messages are keyed by stock name, order is preserved per key, and all
        tasks produce in parallel. Otherwise, total ordering allows only one producer at a time:
        messages are sorted in parallel, staged on shared storage, and sent segment by segment.
        """
        spark = messages.sparkSession
        messages = messages.select("msg_key", "msg_value", *order_by)
        if self.by_stock:
            stock_name = F.get(
                split_fields(F.get_json_object("msg_value", "$.value")), 0
            )
            keyed_df = messages.withColumn("msg_key", F.coalesce(stock_name, "msg_key"))
            self._produce(
                keyed_df.repartition(partition_count(spark), "msg_key"), order_by
            )
        else:
            staging_dir = new_work_folder(spark, "outbox")
            for path in _write_segments(messages.orderBy(*order_by), staging_dir):
                self._produce(
                    spark.read.schema(messages.schema).parquet(path).coalesce(1),
                    order_by,
                )
            folders.remove_work_folder(spark, staging_dir)

    def json_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that produces each row as a JSON object."""
        json_df = df.select(to_json_object("*").alias("value"))
        return json_df.writeStream.format(self.connector).options(
            **self._producer_options
        )

    @property
    def _producer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def _produce(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        sorted_df = messages.sortWithinPartitions(*order_by)
        records = sorted_df.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.save(
            format=self.connector, mode="append", **self._producer_options
        )

    def _subscribe(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        assignment = {"assign": json.dumps({self.name: [self.partition]})}
        options = {
            "kafka.bootstrap.servers": self.servers,
            **({"subscribe": self.name} if self.partition is None else assignment),
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": SEGMENT_RECORDS * core_count(spark),
            "minPartitions": partition_count(spark),
        }
        value_type = StructType.fromDDL(self.schema)["msg_value"].dataType
        return spark.readStream.load(format=self.connector, **options).select(
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("partition").alias("partition_id"),
            F.col("timestamp").alias("record_ts"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast(value_type).alias("msg_value"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str, schema: str = QUOTE_MESSAGES_SCHEMA) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic otherwise.

    A Kafka URI may end in ``?key=stock`` for producing, or in ``?partition=N`` for consuming.
    """
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(uri, schema)
    options = dict(parse_qsl(parts.query))
    partition = int(options.pop("partition")) if "partition" in options else None
    if options not in ({}, {"key": "stock"}):
        raise ValueError(f"unknown options in {uri}")
    name = parts.path.lstrip("/")
    return KafkaTopic(
        parts.netloc, name, schema, by_stock=bool(options), partition=partition
    )
