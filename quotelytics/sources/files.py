"""File I/O for tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a Hadoop-style path, such as ``hdfs://host/a``, ``s3a://b/a`` or ``/a``."""
    filesystem, fs_path = _resolve(path)
    return filesystem.open_input_file(fs_path)


def file_exists(path: str) -> bool:
    """Return whether a file exists at ``path``."""
    filesystem, fs_path = _resolve(path)
    return filesystem.get_file_info(fs_path).is_file


@contextmanager
def published_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` once it is complete.

    A failed task leaves at most a hidden temporary file, and its retry rewrites ``path``.
    """
    filesystem, fs_path = _resolve(path)
    parent_dir, _, name = fs_path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), path
    encoded_suffix = quote(path[len(scheme) :], safe=":/@")
    return fs.FileSystem.from_uri(
        ("s3" if scheme == "s3a" else scheme) + encoded_suffix
    )
