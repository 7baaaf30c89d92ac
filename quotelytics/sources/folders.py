"""Directory utilities for readers and writers, on any Hadoop file system."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way everywhere."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is accessed through the local file system."""
    fs, _ = _resolve(spark, path)
    return fs.getUri().getScheme() == "file"


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``, in reverse name order."""
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a working directory. Use only on one the caller created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. The destination must not already exist."""
    fs, source = _resolve(spark, path)
    _, destination = _resolve(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not rename {path} to {new_path}")


def modified_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def try_set_modified_ms(spark: SparkSession, path: str, mtime_ms: int) -> bool:
    """Set a file's modification time and return whether it succeeded. Object stores ignore it."""
    fs, hadoop_path = _resolve(spark, path)
    fs.setTimes(hadoop_path, mtime_ms, -1)
    return fs.getFileStatus(hadoop_path).getModificationTime() == mtime_ms
