"""Small state tables persisted across micro-batches.

State is partitioned, for example by trade date, and a batch reads and writes only the partitions
its rows affect. Each batch writes a version under its own ID and reads the latest version with a
lower ID, so a batch replayed after a restart begins from the same state.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelytics.sources import folders
from quotelytics.sources.tables import BATCH_ID, empty

# Placeholder partition value for unpartitioned state tables.
UNPARTITIONED = ("all",)


@dataclass(frozen=True)
class StateSpec:
    """Definition of a state table. ``part`` is its optional partition expression."""

    name: str
    schema: str
    part: Column | None = None

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            value
            for (value,) in df.select(self.part.cast("string")).distinct().collect()
        ]


class StateTables:
    """Manages the state tables for one run of a query.

    Versions written by this run are deleted once no retry can need them, leaving at most two per
    partition. Versions from earlier runs are never deleted.
    """

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._written: dict[str, list[str]] = defaultdict(list)

    def recall(
        self,
        spark: SparkSession,
        state: StateSpec,
        partitions: Collection[str],
        batch_id: int,
    ) -> DataFrame:
        """Load the latest state of ``partitions`` written before ``batch_id``."""
        paths = []
        for folder in self._folders(state, partitions):
            versions = (
                int(name.partition("=")[2])
                for name in folders.list_names(spark, folder)
            )
            if earlier_versions := [
                version for version in versions if version < batch_id
            ]:
                paths.append(f"{folder}/{BATCH_ID}={max(earlier_versions)}")
        return _read_state(spark, state, paths)

    def save(
        self,
        df: DataFrame,
        state: StateSpec,
        partitions: Collection[str],
        batch_id: int,
    ) -> DataFrame:
        """Write ``df`` as the complete new state of ``partitions`` and return the stored copy."""
        spark = df.sparkSession
        partition_col = (
            F.lit(*UNPARTITIONED) if state.part is None else state.part.cast("string")
        )
        columns = StructType.fromDDL(state.schema).names
        state_df = df.select(
            *columns, partition_col.alias("part"), F.lit(batch_id).alias(BATCH_ID)
        )
        if len(partitions) > 1:
            state_df = state_df.hint("rebalance", "part")
        writer = state_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self._folder}/{state.name}", "overwrite", ["part", BATCH_ID])

        paths = []
        for folder in self._folders(state, partitions):
            if folders.exists(spark, path := f"{folder}/{BATCH_ID}={batch_id}"):
                paths.append(path)
                self._written[folder].append(path)
                if len(self._written[folder]) > 2:
                    folders.remove_work_folder(spark, self._written[folder].pop(0))
        return _read_state(spark, state, paths)

    def _folders(self, state: StateSpec, partitions: Collection[str]) -> list[str]:
        return [
            f"{self._folder}/{state.name}/part={partition}" for partition in partitions
        ]


def _read_state(spark: SparkSession, state: StateSpec, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(state.schema).parquet(*paths)
        if paths
        else empty(spark, state.schema)
    )
