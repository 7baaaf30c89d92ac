"""Serialize WARC 1.1 records (ISO 28500) and read WARC archives into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from quotelytics.llm.arc import open_archive, read_exactly
from quotelytics.llm.files import map_files

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def compute_digest(data: bytes) -> str:
    """Return the ``sha1:``-prefixed base32 digest used in WARC headers."""
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers, including the blank line, and its payload.

    The headers are empty for non-HTTP blocks.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    return block[:header_end], block[header_end:]


def pack_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, adding block digest and length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + block + b"\r\n\r\n", level, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block, verifying any SHA-1 digest."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while field := stream.readline().decode(errors="replace").strip():
            name, _, value = field.partition(":")
            headers[name.lower()] = value.strip()
        block = read_exactly(stream, int(headers["content-length"]))
        expected_digest = headers.get("warc-block-digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != compute_digest(
            block
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        yield headers, block


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the WARC files listed in the ``path`` column, returning one row per record.

    The columns are ``path``; the header values ``record_id``, ``record_type``, ``target_uri``,
    ``date``, ``refers_to`` and ``payload_digest``; and the block, split into ``http_headers`` and
    ``payload``. Files are streamed one record at a time. A corrupt record fails the read.
    """

    def read_archive(archive: dict) -> Iterator[dict]:
        with open_archive(archive["path"]) as stream:
            for headers, block in read_records(stream):
                http_headers, payload = split_http(block)
                yield {
                    "path": archive["path"],
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "target_uri": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "refers_to": headers.get("warc-refers-to"),
                    "payload_digest": headers.get("warc-payload-digest"),
                    "http_headers": http_headers.decode("latin-1"),
                    "payload": payload,
                }

    return map_files(archives.select("path").dropna(), read_archive, _RECORD_SCHEMA)
