"""File-level I/O on shared storage: mounted filesystems, HDFS and object stores."""

from __future__ import annotations

import math
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20
STAGING_PREFIX = ".filewharf-staging-"

_MAX_CONCURRENT_REMOTE_CALLS = 16
_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify ``path`` with Spark's default filesystem, so that Python and Spark resolve the same location."""
    path = os.fspath(path)
    if _SCHEME_PATTERN.match(path):
        return path.rstrip("/")
    default_fs = _default_filesystem(spark)
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    return f"{default_fs.rstrip('/')}/{path.strip('/')}"


@lru_cache(maxsize=8)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a qualified ``uri`` and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Yield a unique URI for a hidden staging directory in ``parent``, and delete it recursively on exit."""
    uri = f"{parent}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    try:
        yield uri
    finally:
        filesystem, path = open_filesystem(uri)
        with suppress(OSError):
            filesystem.delete_dir(path)


@contextmanager
def partial_file(filesystem: fs.FileSystem, folder: str) -> Iterator[str]:
    """Yield a hidden temporary path in ``folder`` to write and then rename. The file is deleted on error.

    Each attempt gets a unique name, so retried and speculative tasks cannot conflict.
    """
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    try:
        yield temp_path
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_raw(filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    """Write ``chunks`` without compression, even for names such as ``*.gz``, and return the byte count."""
    with filesystem.open_output_stream(path, compression=None) as sink:
        return sum(sink.write(chunk) for chunk in chunks)


def write_atomically(
    filesystem: fs.FileSystem,
    path: str,
    chunks: Iterable[bytes],
    via: str | None = None,
) -> None:
    """Write to a temporary file and move it to ``path`` when complete, replacing any existing file.

    The temporary file is created in ``via``, which defaults to the parent directory of ``path``.
    """
    with partial_file(filesystem, via or posixpath.dirname(path)) as temp_path:
        write_raw(filesystem, temp_path, chunks)
        filesystem.move(temp_path, path)


def open_raw(filesystem: fs.FileSystem, path: str) -> pa.NativeFile:
    """Open a file for reading without decompression, even for names such as ``*.gz``."""
    return filesystem.open_input_stream(path, compression=None)


def iter_chunks(source) -> Iterator[bytes]:
    """Iterate over an open binary stream in chunks of at most ``CHUNK_BYTES``."""
    return iter(lambda: source.read(CHUNK_BYTES), b"")


def map_files(filesystem: fs.FileSystem, func: Callable, items: Iterable) -> Iterator:
    """Apply ``func`` to each item and yield results in order. Remote stores use a thread pool to hide I/O latency."""
    if isinstance(filesystem, fs.LocalFileSystem):
        yield from map(func, items)
        return
    items = iter(items)
    with ThreadPoolExecutor(_MAX_CONCURRENT_REMOTE_CALLS) as pool:
        while batch := list(islice(items, _MAX_CONCURRENT_REMOTE_CALLS)):
            yield from pool.map(func, batch)


class DirectoryEntry(NamedTuple):
    """A file or subdirectory. When known, ``length`` is in bytes and ``modified_at`` is in epoch microseconds."""

    name: str
    is_folder: bool
    length: int | None = None
    modified_at: int | None = None


def list_directory(
    filesystem: fs.FileSystem, folder: str, stat_limit: float = 0
) -> Iterator[DirectoryEntry]:
    """Yield the direct children of ``folder``, or nothing if it does not exist. No files are opened.

    Remote listings include file size and modification time. On a mounted filesystem these require
    a stat call per file, which is made only for the first ``stat_limit`` entries.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield DirectoryEntry(
                info.base_name,
                not info.is_file,
                info.size,
                info.mtime_ns and info.mtime_ns // 1000,
            )
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for index, entry in enumerate(entries):
            if entry.is_dir() or index >= stat_limit:
                yield DirectoryEntry(entry.name, entry.is_dir())
            elif file := stat_mounted_file(entry.path):
                yield file


def stat_mounted_file(path: str) -> DirectoryEntry | None:
    """Stat a file on a mounted filesystem. Return None if it was deleted after being listed."""
    try:
        stat_result = os.stat(path)
    except FileNotFoundError:
        return None
    return DirectoryEntry(
        posixpath.basename(path),
        False,
        stat_result.st_size,
        stat_result.st_mtime_ns // 1000,
    )


def exists(uri: str) -> bool:
    filesystem, path = open_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_entry_names(uri: str) -> list[str]:
    return [entry.name for entry in list_directory(*open_filesystem(uri))]


def list_file_lengths(uri: str) -> dict[str, int]:
    """Return the size in bytes of each file directly in a directory, keyed by file name."""
    return {
        entry.name: entry.length
        for entry in list_directory(*open_filesystem(uri), math.inf)
        if not entry.is_folder
    }


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory."""
    with open_raw(*open_filesystem(uri)) as source:
        return source.read()


def write_bytes(uri: str, content: bytes) -> None:
    """Write a small file atomically, creating its parent directory if needed."""
    filesystem, path = open_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    write_atomically(filesystem, path, [content])
