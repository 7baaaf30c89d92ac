"""Reader for legacy ARC web archives, versions 1 and 2."""

import gzip
import io
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from quotelytics.sources.files import open_file

# Record header fields by ARC version.
FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
DESCRIPTION_SCHEME = "filedesc://"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A web capture or the ``filedesc`` record at the start of a file. ``date`` is in UTC."""

    url: str
    ip_address: str
    date: datetime
    content_type: str
    content: bytes


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with io.BufferedReader(open_file(path), _READ_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == _GZIP_MAGIC
            else stream
        )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot over-allocate."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise EOFError("the archive ends inside a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | None]:
    """Yield the records in an ARC stream, with one None for each corrupt region.

    Content is read by its declared length, so it may contain arbitrary bytes. After a line that is
    not a valid header for the file's version, reading resumes at the next valid header.
    Concatenated files may have different versions.
    """
    version, in_corrupt_region = None, False
    try:
        while line := stream.readline():
            text = line.decode(errors="replace").rstrip("\r\n")
            if not text:
                continue
            is_filedesc = text.startswith(DESCRIPTION_SCHEME)
            header = (
                _parse_header(text, 2) or _parse_header(text, 1)
                if is_filedesc
                else _parse_header(text, version)
            )
            if header:
                *fields, length = header
                content = read_exactly(stream, length)
                if is_filedesc:
                    version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
                yield ArcRecord(*fields, content)
            elif not in_corrupt_region:
                yield None
            in_corrupt_region = not header
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _parse_header(
    line: str, version: int | None
) -> tuple[str, str, datetime, str, int] | None:
    field_names = FIELDS.get(version, ())
    # Split from the right because old crawlers left unescaped spaces in URLs.
    values = line.rsplit(" ", len(field_names) - 1)
    fields = dict(zip(field_names, values))
    if (
        len(values) != len(field_names)
        or not fields["length"].isdecimal()
        or len(fields["date"]) != 14
    ):
        return None
    timestamp = fields["date"]
    try:
        date = datetime(
            int(timestamp[:4]), *(int(timestamp[i : i + 2]) for i in range(4, 14, 2))
        )
        length = int(fields["length"])
    except ValueError:
        return None
    return fields["url"], fields["ip_address"], date, fields["content_type"], length
