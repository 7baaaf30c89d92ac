"""SparkSession configuration and shared storage for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import quotelytics

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# No job adds classes to a session, and per-session class loaders prevent codegen cache reuse.
SHARED_CLASS_LOADER = {"spark.sql.artifact.isolation.enabled": "false"}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "quotelytics",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Cluster sizing is left to ``spark-submit`` and ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column operation slows down building wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        **SHARED_CLASS_LOADER,
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the core count to plan for. A cluster still waiting for executors underreports it."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        SHUFFLE_PARTITIONS, None
    )
    return int(configured) if configured else core_count(spark)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelytics-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and lets multiple consumers
    apply column pruning to a result that is computed only once.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def narrowed_shuffles(spark: SparkSession, max_partitions: int) -> Iterator[None]:
    """Temporarily cap the shuffle partition count. No other thread may use the session meanwhile."""
    key = (
        _INITIAL_PARTITIONS
        if spark.conf.get(_INITIAL_PARTITIONS, None)
        else SHUFFLE_PARTITIONS
    )
    original_partitions = partition_count(spark)
    spark.conf.set(key, min(max_partitions, original_partitions))
    try:
        yield
    finally:
        spark.conf.set(key, original_partitions)


def ship_task_code() -> None:
    """Pickle this package's pandas functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(quotelytics)
