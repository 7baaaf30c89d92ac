"""A group of streaming queries that share a directory and are run, stopped and resumed together."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelytics.session import (
    SHARED_CLASS_LOADER,
    SHUFFLE_PARTITIONS,
    default_settings,
    partition_count,
)
from quotelytics.sources import folders
from quotelytics.sources.tables import BatchTable, Table, schema_of

log = logging.getLogger(__name__)

_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, a session window would shuffle every quote of a high-volume stock to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    **SHARED_CLASS_LOADER,
}

# On local disk, the default checkpoint manager forks several processes per file, and Hadoop already
# writes its own checksums.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamApp:
    """Runs queries that write to ``<folder>/<name>`` and ``<folder>/checkpoints/<name>``.

    Starting the same jobs on the same directory resumes them. With ``catch_up``, each query
    processes the available data and terminates; otherwise it triggers every ``interval_s`` seconds
    until stopped. Exiting the ``with`` block waits for all queries, stopping them all if one fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        catch_up: bool = False,
        interval_s: int = 0,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.catch_up = catch_up
        self.interval_s = interval_s
        self.queries: list[StreamingQuery] = []
        self._last_logged: dict[str, int] = {}

    def __enter__(self) -> "StreamApp":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return self.path(f"checkpoints/{name}")

    def batch_table(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> BatchTable:
        """Return an output table for a ``foreachBatch`` handler to write to."""
        return BatchTable(self.path(name), schema, file_format)

    def append(
        self,
        df: DataFrame,
        name: str,
        *,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> Table:
        """Append a stream to a table with exactly-once semantics."""
        table = Table(self.path(name), schema_of(df), partition_by, file_format)
        writer = df.writeStream.format(file_format).option("path", table.path)
        self.start(writer.partitionBy(partition_by) if partition_by else writer, name)
        return table

    def on_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay the last one."""
        self.start(df.writeStream.outputMode(output_mode).foreachBatch(handler), name)

    def start(self, writer: DataStreamWriter, name: str) -> None:
        """Start a query with its own checkpoint."""
        writer = writer.option("checkpointLocation", self.checkpoint(name))
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_s} seconds")
        settings = {
            **_STREAM_DEFAULTS,
            SHUFFLE_PARTITIONS: str(partition_count(self.spark)),
        }
        if folders.is_on_local_disk(self.spark, self.folder):
            settings.update(_LOCAL_DISK_DEFAULTS)
        # A query copies the session's settings when it starts, so they can be restored afterwards.
        with default_settings(self.spark, settings):
            self.queries.append(writer.queryName(self.path(name)).start())

    def settle(self) -> None:
        """In catch-up mode, wait for all started queries so the next stage sees their output."""
        if self.catch_up:
            self.wait()

    def wait(self) -> None:
        """Wait for all queries to terminate, logging progress. Raises as soon as one fails."""
        active_queries = list(self.queries)
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(1):
                    active_queries.remove(query)
                self._log_new_batches(query)

    def stop(self) -> None:
        """Stop all queries, keeping their checkpoints."""
        for query in self.queries:
            query.stop()

    def _log_new_batches(self, query: StreamingQuery) -> None:
        progress = query.lastProgress
        if progress is None or progress.batchId == self._last_logged.get(progress.name):
            return
        for batch in query.recentProgress:
            if batch.numInputRows and batch.batchId > self._last_logged.get(
                batch.name, -1
            ):
                self._last_logged[batch.name] = batch.batchId
                label = f"{batch.name}, batch {batch.batchId}"
                log.info(
                    "%s: %d rows in %d ms",
                    label,
                    batch.numInputRows,
                    batch.batchDuration,
                )
                if num_dropped := sum(
                    op.numRowsDroppedByWatermark for op in batch.stateOperators
                ):
                    log.warning(
                        "%s: dropped %d updates behind the watermark",
                        label,
                        num_dropped,
                    )
