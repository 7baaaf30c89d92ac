"""Convert legacy ARC archives to WARC, deduplicating payloads.

The archives are streamed twice: once to index their captures, and once to write them out. Only the
index is shuffled, to find captures with duplicate payloads.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.arc import DESCRIPTION_SCHEME, ArcRecord, open_archive, read_arc
from quotelytics.llm.files import map_files
from quotelytics.llm.warc import compute_digest, pack_record, split_http
from quotelytics.session import materialize
from quotelytics.sources import folders
from quotelytics.sources.files import published_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_COUNT_COLUMNS = ("warcinfo", "response", "revisit", "resource", "damaged")
_MANIFEST_SCHEMA = pa.schema(
    {"source": "string", "path": "string", **dict.fromkeys(_COUNT_COLUMNS, "int64")}
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "path": "string",
        "position": "int64",
        "url": "string",
        "date": "string",
        "http_headers": "string",
        "payload_bytes": "int64",
        "payload_digest": "string",
    }
)


@dataclass(frozen=True)
class ConversionConfig:
    """Payloads below ``min_revisit_bytes`` are not deduplicated. ``level`` is the gzip level."""

    min_revisit_bytes: int = 0
    level: int = 4


def index_captures(archives_df: DataFrame) -> DataFrame:
    """Return one row per HTTP response in the ARC files listed in the ``path`` column.

    Output columns are ``path``, ``position`` (the record index within the file), ``url``, ``date``,
    ``http_headers``, ``payload_bytes`` and ``payload_digest``.
    """

    def index_archive(archive: dict) -> Iterator[dict]:
        with open_archive(archive["path"]) as stream:
            for position, record in enumerate(read_arc(stream)):
                http_headers, payload = split_http(record.content if record else b"")
                if http_headers:
                    yield {
                        "path": archive["path"],
                        "position": position,
                        "url": _escape_header_value(record.url),
                        "date": _format_timestamp(record),
                        "http_headers": http_headers.decode("latin-1"),
                        "payload_bytes": len(payload),
                        "payload_digest": compute_digest(payload),
                    }

    return map_files(archives_df.select("path"), index_archive, _CAPTURE_SCHEMA)


def convert_archives(
    archives_df: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    config: ConversionConfig = ConversionConfig(),
) -> DataFrame:
    """Convert each ARC file in the ``path`` column to a WARC file in a new ``output_dir``.

    The file description becomes a warcinfo record, an HTTP capture a response, and any other
    capture a resource. Among HTTP captures with identical payloads, the one with the lowest
    ``precedence`` stays a response and the others become revisit records that refer to it.
    ``precedence`` is an expression over the ``index_captures`` columns and defaults to the date.
    Nulls sort last, and ties are broken by path and position.

    Record IDs are derived from path and position, so task retries write identical bytes. Null
    paths, duplicate paths and other columns are ignored. Corrupt sections are skipped and counted.

    Returns the manifest, which is also written to ``output_dir``: each file's ``source`` and
    ``path``, and its ``warcinfo``, ``response``, ``revisit``, ``resource`` and ``damaged`` counts.
    """
    spark = archives_df.sparkSession
    if folders.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = folders.qualify_path(spark, output_dir)
    paths_df = archives_df.select("path").dropna().distinct()
    revisits_df = _find_revisits(
        paths_df, F.col("date") if precedence is None else precedence, config
    )

    def convert_archive(archive: dict) -> Iterator[dict]:
        source = archive["path"]
        counts = Counter(dict.fromkeys(_COUNT_COLUMNS, 0))
        originals = {
            revisit["position"]: revisit["original"]
            for revisit in archive["revisits"] or ()
        }
        stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2])
        target = f"{output_dir}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}.warc.gz"
        with open_archive(source) as stream, published_file(target) as file:
            for position, record in enumerate(read_arc(stream)):
                if record is None:
                    counts["damaged"] += 1
                    continue
                headers, block = _to_warc_record(record, originals.get(position))
                headers["WARC-Record-ID"] = _make_record_id(source, position)
                file.write(pack_record(headers, block, config.level))
                counts[headers["WARC-Type"]] += 1
        yield {"source": source, "path": target, **counts}

    manifest_df = map_files(
        paths_df.join(revisits_df, "path", "left"), convert_archive, _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest_df.schema).parquet(f"{output_dir}/manifest")


def _find_revisits(
    paths_df: DataFrame, precedence: Column, config: ConversionConfig
) -> DataFrame:
    """Return the ``revisits`` per ``path``: each duplicate's ``position`` and ``original`` capture."""
    sort_key = F.struct(
        precedence.isNull().alias("unranked"),
        precedence.alias("rank"),
        *("path", "position", "url", "date"),
    )
    eligible_df = index_captures(paths_df).where(
        F.col("payload_bytes") >= config.min_revisit_bytes
    )
    captures_df = materialize(
        eligible_df.select("payload_digest", sort_key.alias("claim")), "captures"
    )
    originals_df = captures_df.groupBy("payload_digest").agg(
        F.min("claim").alias("original"), F.count("*").alias("copies")
    )
    # Materialize separately so that AQE can split join partitions skewed by a very common payload.
    duplicated_df = materialize(originals_df.where(F.col("copies") > 1), "originals")
    return (
        captures_df.join(duplicated_df, "payload_digest")
        .where(F.col("claim") != F.col("original"))
        .groupBy("claim.path")
        .agg(F.collect_list(F.struct("claim.position", "original")).alias("revisits"))
    )


def _to_warc_record(
    record: ArcRecord, original: dict | None
) -> tuple[dict[str, str], bytes]:
    """Convert an ARC record to the equivalent WARC headers and content block."""
    if record.url.startswith(DESCRIPTION_SCHEME):
        description = " ".join(
            record.content.decode(errors="replace").partition("\n")[0].split()
        )
        fields = (
            "format: WARC File Format 1.1\r\n"
            f"source: {_escape_header_value(record.url.removeprefix(DESCRIPTION_SCHEME))}\r\n"
            f"description: converted from ARC {description}\r\n"
        )
        headers = {
            "WARC-Date": _format_timestamp(record),
            "Content-Type": "application/warc-fields",
        }
        return {"WARC-Type": "warcinfo", **headers}, fields.encode()

    http_headers, payload = split_http(record.content)
    content_type = _escape_header_value(record.content_type)
    headers = {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Date": _format_timestamp(record),
        "WARC-Target-URI": _escape_header_value(record.url),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if http_headers else content_type
        ),
    }
    if record.ip_address not in ("", "-", "0", "0.0.0.0"):
        headers["WARC-IP-Address"] = _escape_header_value(record.ip_address)
    if original is None:
        return headers, record.content
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["path"], original["position"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        },
        http_headers,
    )


def _make_record_id(path: str, position: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{position}').urn}>"


def _format_timestamp(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"


def _escape_header_value(value: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), value)
