"""The snapshot archive: headerless UTF-8 CSV, a directory per trade date and a file per crawl round.

Two file formats are supported, and they can coexist in one directory:

* ``2025-03-24/stock_2025-03-24_17th.txt``, uploaded by a crawler;
* ``2025-03-24/stock_2025-03-24_17th.0.csv``, written by :func:`write_snapshots`. Large rounds
  are split into additional part files, ``.1.csv`` and so on.

A snapshot file has roughly one row per stock, so it is small enough to read whole. Rewritten files
are listed in a hidden notification directory, which streaming queries can monitor.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelytics.operators.pages import LISTING_ORDER, ROUND_KEY
from quotelytics.schema import QUOTE_SCHEMA, QUOTE_FIELDS, SNAPSHOT_LINES_SCHEMA
from quotelytics.session import partition_count, ship_task_code
from quotelytics.sources import folders
from quotelytics.sources.files import file_exists, published_file
from quotelytics.sources.tables import empty, file_stream

PAGES_PER_FILE = 100

# Escape quote characters by doubling them, and preserve whitespace as part of the stock name.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}
_PART_FILE_OPTIONS = {
    "pathGlobFilter": "stock_*th.*.csv",
    "recursiveFileLookup": "true",
}
_PART_FILE_PATTERN = r"\Astock_(.+)_(-?\d+)th\.(\d+)\.csv\z"
_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_REWRITE_NOTICES_PATH = "_notices/rewritten"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Part files are well-formed CSV, where a newline inside a quoted field does not end the record.
# Uploaded files may contain truncated lines, so every newline in them ends a record.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")++)'
_TEXT_LINE_PATTERN = r"(?!\z)([^\n]*+)\n?"


def write_snapshots(
    snapshots: DataFrame,
    archive_dir: str,
    replacing: DataFrame | None = None,
    pages_per_file: int = PAGES_PER_FILE,
) -> None:
    """Write complete rounds to the archive in listing order, leaving other rounds untouched.

    Existing files of the rounds in ``replacing`` are emptied if they receive no quotes. Each task
    commits its own files with one atomic rename each, so there is no serial commit phase and an
    interrupted write is safe to retry.
    """
    spark = snapshots.sparkSession
    folders.create(spark, archive_dir)
    root = folders.qualify_path(spark, archive_dir)
    lines = snapshots.select(
        *ROUND_KEY,
        F.greatest(F.floor(F.col("page") / pages_per_file), F.lit(0)).alias("piece"),
        *LISTING_ORDER,
        F.concat(F.to_csv(F.struct(*QUOTE_FIELDS), _CSV_OPTIONS), F.lit("\n")).alias(
            "line"
        ),
    )
    if replacing is not None and folders.list_names(spark, archive_dir):
        placeholders = _list_round_files(archive_dir, replacing).withColumn(
            "line", F.lit("")
        )
        lines = lines.unionByName(placeholders, allowMissingColumns=True)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewritten_paths = []
        for path, chunks in groupby(_group_lines_by_file(batches), itemgetter(0)):
            if file_exists(f"{root}/{path}"):
                rewritten_paths.append(f"{path}\n".encode())
            with published_file(f"{root}/{path}") as file:
                file.writelines(chunk for _, chunk in chunks)
        if rewritten_paths:
            with published_file(
                f"{root}/{_REWRITE_NOTICES_PATH}/{uuid.uuid4().hex}.txt"
            ) as notice_file:
                notice_file.writelines(rewritten_paths)
        yield from ()

    ship_task_code()
    date_str = F.col("trade_date").cast("string")
    file_path = F.format_string(
        "%s/stock_%s_%dth.%d.csv", date_str, date_str, "round_no", "piece"
    )
    (
        lines.repartition(partition_count(spark), *ROUND_KEY, "piece")
        .sortWithinPartitions(*ROUND_KEY, "piece", *LISTING_ORDER)
        .select(file_path.alias("file"), "line")
        .mapInArrow(write_partition, "file string")
        .write.save(format="noop", mode="append")
    )


def read_snapshots(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the output of :func:`write_snapshots` as typed quotes with their trade date and round."""
    df = spark.read.load(
        archive_dir,
        "csv",
        QUOTE_SCHEMA,
        multiLine="true",
        **_CSV_OPTIONS,
        **_PART_FILE_OPTIONS,
    )
    return df.select(*_parse_file_name()[:2], *QUOTE_FIELDS)


def list_archived_dates(spark: SparkSession, archive_dir: str) -> list[str]:
    """List the names of the archive's date directories, including those with no data left."""
    return [
        path.rpartition("/")[2]
        for path in folders.glob_paths(spark, archive_dir, _DATE_FOLDER_GLOB)
    ]


def read_lines(
    spark: SparkSession, archive_dir: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the archive as ``file_path``, ``line_no`` and ``line``, optionally limited to ``dates``."""
    paths = (
        [archive_dir]
        if dates is None
        else _list_date_folders(spark, archive_dir, dates)
    )
    if not paths:
        return empty(spark, SNAPSHOT_LINES_SCHEMA)
    return _split_into_lines(spark.read.load(paths, "text", **_WHOLE_FILE_OPTIONS))


def stream_lines(
    spark: SparkSession, archive_dir: str, files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream the same columns as :func:`read_lines`, processing each file once when it arrives."""
    return _split_into_lines(
        file_stream(spark, files_per_trigger).load(
            archive_dir, "text", **_WHOLE_FILE_OPTIONS
        )
    )


def stream_changes(
    spark: SparkSession, archive_dir: str, files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream each snapshot's ``file_path`` when it arrives, and again whenever it is rewritten."""
    file_reader, notice_reader = (
        file_stream(spark, files_per_trigger) for _ in range(2)
    )
    new_files = file_reader.load(
        archive_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup="true"
    ).select("path")
    # Use a glob so that the notification directory does not have to exist yet.
    rewritten_files = notice_reader.text(f"{archive_dir}/{_REWRITE_NOTICES_PATH}*")
    return new_files.union(rewritten_files).select(
        _snapshot_path("path").alias("file_path")
    )


def _list_date_folders(
    spark: SparkSession, archive_dir: str, dates: Iterable[date]
) -> list[str]:
    return [
        path for day in dates if folders.exists(spark, path := f"{archive_dir}/{day}")
    ]


def _parse_file_name() -> list[Column]:
    """Extract ``trade_date``, ``round_no`` and ``piece`` (part number) from the input file name."""
    column_types = {"trade_date": "date", "round_no": "bigint", "piece": "bigint"}
    return [
        F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group)
        .try_cast(dtype)
        .alias(name)
        for group, (name, dtype) in enumerate(column_types.items(), 1)
    ]


def _list_round_files(archive_dir: str, rounds: DataFrame) -> DataFrame:
    """List existing part files for ``rounds``, scanning only their dates and reading no contents."""
    spark = rounds.sparkSession
    dates = [day for (day,) in rounds.select("trade_date").distinct().collect()]
    files = spark.read.load(
        _list_date_folders(spark, archive_dir, dates),
        "binaryFile",
        **_PART_FILE_OPTIONS,
    )
    return files.select(*_parse_file_name()).join(rounds, list(ROUND_KEY), "left_semi")


def _group_lines_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(path, bytes)`` for each group of consecutive lines for the same file in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        lines = pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.binary()))
        yield from zip(runs.values.to_pylist(), pc.binary_join(lines, b"").to_pylist())


def _snapshot_path(path_col: str) -> Column:
    """Normalize a path to ``<date>/<file name>``, mapping part files to their ``.txt`` snapshot."""
    return F.regexp_replace(
        F.substring_index(path_col, "/", -2), r"th\.\d+\.csv\z", "th.txt"
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Split files into lines, treating all part files of a round as one logical snapshot file."""
    file_path = _snapshot_path("_metadata.file_path")
    part_no = _parse_file_name()[2]
    # Line numbers must increase but need not be contiguous, so each part file gets its own range.
    line_offset = F.shiftleft(F.zeroifnull(part_no), 32)
    record_pattern = F.when(part_no.isNull(), _TEXT_LINE_PATTERN).otherwise(
        _CSV_RECORD_PATTERN
    )
    lines = F.regexp_extract_all("value", record_pattern, 1)
    return (
        files.select(
            file_path.alias("file_path"),
            line_offset.alias("base"),
            lines.alias("lines"),
        )
        .select("file_path", "base", F.posexplode_outer("lines").alias("index", "line"))
        .where(F.col("line").isNotNull())
        .select(
            "file_path", (F.col("base") + F.col("index") + 1).alias("line_no"), "line"
        )
    )
