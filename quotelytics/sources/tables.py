"""File-based tables. Every read uses an explicit schema to avoid schema inference."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quotelytics.session import cached, core_count
from quotelytics.sources import folders

BATCH_ID = "batch_id"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_JOURNAL = "_journal"


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
    )


def schema_of(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def file_stream(
    spark: SparkSession, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with bounded micro-batches, by default one file per core.

    Sets ``maxFileAge`` so Spark does not silently skip files over a week older than the newest.
    """
    max_files = files_per_trigger or core_count(spark)
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="365000d")


@dataclass(frozen=True)
class Table:
    """A directory of data files, optionally partitioned by the ``partition_by`` column."""

    path: str
    schema: str
    partition_by: str | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, including committed but unapplied merges. A missing table is empty."""
        df = self._read_files(spark)
        for entry in self._unapplied(spark):
            is_replaced = self._folder_name(F.col(self.partition_by)).isin(
                entry._partitions(spark)
            )
            df = df.where(~is_replaced).unionByName(entry._read_files(spark))
        return df

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        return file_stream(spark).load(self.path, self.file_format, self.schema)

    def replace_partitions(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        The partition column of ``scope`` lists the partitions covered by the input that produced
        ``df``. Those are overwritten even if ``df`` has no rows for them.
        """
        spark, scope_partitions = df.sparkSession, set()
        if scope is not None and self._partitions(spark):
            names_df = scope.select(
                self._folder_name(F.col(self.partition_by))
            ).distinct()
            scope_partitions = {name for (name,) in names_df.collect()}
        self._replace(df, scope_partitions)

    def merge(
        self,
        spark: SparkSession,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list:
        """Rewrite the partitions in ``incoming_df`` as ``merge_fn(existing_df, incoming_df)``.

        Other partitions are neither read nor written. Returns the affected partition values.
        Finding them scans that column of ``incoming_df``, so cache it if it is costly to compute.

        Existing rows are never overwritten while they are the only copy. The merged result is first
        committed to a journal, from which readers and the next merge recover after an interruption.
        """
        for entry in self._unapplied(spark):
            self._apply(spark, entry)
        partition_col = F.col(self._partition_column())
        partitions_df = incoming_df.select(
            self._folder_name(partition_col), partition_col
        )
        affected_partitions = dict(partitions_df.distinct().collect())
        partition_values = list(affected_partitions.values())
        existing_df = self._read_files(spark).where(
            partition_col.isin(partition_values)
        )
        merged_df = merge_fn(existing_df, incoming_df).hint(
            "rebalance", self.partition_by
        )
        if affected_partitions.keys() & self._partitions(spark):
            entry = replace(self, path=f"{self.path}/{_JOURNAL}/{uuid.uuid4().hex}")
            entry.replace_partitions(merged_df)
            for name in [*affected_partitions, "_committed"]:
                folders.create(spark, f"{entry.path}/{name}")
            self._apply(spark, entry)
            folders.remove_work_folder(spark, f"{entry.path}/_committed")
            folders.remove_work_folder(spark, entry.path)
        elif affected_partitions:
            self.replace_partitions(merged_df)
        return partition_values

    def upsert(
        self, spark: SparkSession, incoming_df: DataFrame, keys: list[str]
    ) -> list:
        """Insert ``incoming_df``, replacing rows with matching ``keys``. See :meth:`merge`."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, keys, "left_anti").unionByName(
                updates_df
            )

        with cached(incoming_df):
            return self.merge(spark, incoming_df, merge_by_key)

    def _read_files(self, spark: SparkSession) -> DataFrame:
        if not folders.exists(spark, self.path):
            return empty(spark, self.schema)
        df = spark.read.load(self.path, self.file_format, self.schema)
        return df.select(*StructType.fromDDL(self.schema).names)

    def _replace(self, df: DataFrame, partitions: set[str]) -> None:
        """Write ``df`` with dynamic overwrite, then truncate any ``partitions`` left unchanged."""
        spark = df.sparkSession
        old_files = {
            name: folders.list_names(spark, f"{self.path}/{name}")
            for name in partitions
        }
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self._partition_column()).save(
            self.path, self.file_format, "overwrite"
        )
        for name, files in old_files.items():
            if files and folders.list_names(spark, f"{self.path}/{name}") == files:
                empty_df = empty(spark, self.schema).drop(self.partition_by)
                empty_df.write.save(
                    f"{self.path}/{name}", self.file_format, "overwrite"
                )

    def _unapplied(self, spark: SparkSession) -> list["Table"]:
        """Return any journal entry that was committed but not fully applied."""
        commit_markers = folders.glob_paths(
            spark, self.path, f"{_JOURNAL}/*/_committed"
        )
        entries = (
            replace(self, path=marker.rpartition("/")[0]) for marker in commit_markers
        )
        return [
            entry
            for entry in entries
            if not folders.exists(spark, f"{entry.path}/_applied")
        ]

    def _apply(self, spark: SparkSession, entry: "Table") -> None:
        self._replace(entry._read_files(spark), entry._partitions(spark))
        folders.create(spark, f"{entry.path}/_applied")

    def _partitions(self, spark: SparkSession) -> set[str]:
        return set(folders.list_names(spark, self.path))

    def _folder_name(self, value: Column) -> Column:
        value_str = F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))
        return F.concat(F.lit(f"{self.partition_by}="), value_str)

    def _partition_column(self) -> str:
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions to replace")
        return self.partition_by


def write_by_date(df: DataFrame, path: str, scope: DataFrame | None = None) -> Table:
    """Write ``df`` partitioned by ``trade_date``, overwriting its dates and those in ``scope``."""
    table = Table(path, schema_of(df), "trade_date")
    table.replace_partitions(df, scope)
    return table


@dataclass(frozen=True)
class BatchTable:
    """A table with one atomically written partition per micro-batch."""

    path: str
    schema: str
    file_format: str = "parquet"

    @property
    def _table(self) -> Table:
        return Table(
            self.path, f"{self.schema}, {BATCH_ID} bigint", BATCH_ID, self.file_format
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it already exists, since readers may have listed its files."""
        if not folders.exists(df.sparkSession, self._folder_of(batch_id)):
            columns = StructType.fromDDL(self.schema).names
            self._table.replace_partitions(
                df.select(*columns, F.lit(batch_id).alias(BATCH_ID))
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches."""
        return self._table.read(spark).drop(BATCH_ID)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        return Table(
            self._folder_of(batch_id), self.schema, None, self.file_format
        ).read(spark)

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """Read the latest non-empty batch."""
        batch_ids = [
            int(name.partition("=")[2]) for name in folders.list_names(spark, self.path)
        ]
        return self.read_batch(spark, max(batch_ids, default=0))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream, oldest batches first."""
        folders.create(spark, self.path)
        reader = file_stream(spark).option("recursiveFileLookup", "true")
        return reader.load(self.path, self.file_format, self.schema)

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"
