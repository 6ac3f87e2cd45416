"""Task-written data files with sidecar indexes, and the manifest that commits them as an export.

Each export writes to a new subdirectory, and the sibling ``manifest`` table is replaced last. The manifest always
lists the files of the last complete export, even after a smaller or failed export, or after the directory is moved.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.llm.tasks import Item
from filewharf.operators.common import repartition_across_cores
from filewharf.sources.filesystem import CHUNK_BYTES, open_filesystem, partial_file
from filewharf.sources.output import Output

_SPLIT_BYTES = 16 << 20


def write_export(
    spark: SparkSession,
    export_dir: str,
    uri: str,
    write_files: Callable[[str], DataFrame],
) -> DataFrame:
    """Run ``write_files`` on a new subdirectory, then commit and return the manifest it produces.

    ``uri`` is the name of the manifest column that holds the file URIs.
    """
    output = Output(spark, export_dir)
    relative_path = F.substr(uri, F.lit(len(output.path("")) + 1))
    output.table("manifest").write(
        write_files(output.new_path("export")).withColumn(uri, relative_path)
    )
    return read_export(spark, export_dir, uri)


def read_export(spark: SparkSession, export_dir: str, uri: str) -> DataFrame:
    """Read the manifest of the last complete export in ``export_dir``."""
    output = Output(spark, export_dir)
    return (
        output.table("manifest")
        .read()
        .withColumn(uri, F.concat(F.lit(output.path("")), uri))
    )


def get_index_uri(uri: str) -> str:
    return f"{uri}.idx"


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream whose file appears at ``uri`` only once complete, so task retries are safe."""
    filesystem, path = open_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    with partial_file(filesystem, posixpath.dirname(path)) as temp_path:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as sink:
            yield sink
        filesystem.move(temp_path, path)


def roll_files(
    items: Iterable[Item],
    size_fn: Callable[[Item], int],
    file_bytes: int,
    output_dir: str,
    suffix: str,
) -> Iterator[tuple[str, Iterator[Item]]]:
    """Group a task's ``items`` into files of about ``file_bytes``. File names sort by partition, then write order."""
    bytes_written = 0

    def assign_file_index(item: Item) -> int:
        nonlocal bytes_written
        file_index = bytes_written // file_bytes
        bytes_written += size_fn(item)
        return file_index

    partition_id = TaskContext.get().partitionId()
    for file_index, file_items in groupby(items, assign_file_index):
        yield f"{output_dir}/part-{partition_id:07d}-{file_index:07d}{suffix}", file_items


def repartition_by_file_split(entries: DataFrame, uri: str) -> DataFrame:
    """Repartition index ``entries`` by file split, so multiple tasks can read a large file in parallel."""
    partitioned_df = repartition_across_cores(
        entries.withColumn("stretch", F.floor(F.col("offset") / _SPLIT_BYTES)),
        uri,
        "stretch",
    )
    return partitioned_df.sortWithinPartitions(uri, "offset").drop("stretch")


def read_ranges(entries: Iterable[tuple]) -> Iterator[tuple[tuple, bytes]]:
    """Yield each entry with the bytes in its range. Entries must start with (uri, offset, length)."""
    for uri, file_entries in groupby(entries, lambda entry: entry[0]):
        filesystem, path = open_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            buffer_start, buffer, previous_end = 0, b"", None
            for entry in file_entries:
                offset, length = entry[1:3]
                if offset < buffer_start or offset + length > buffer_start + len(
                    buffer
                ):
                    # Read-ahead only helps when entries are contiguous.
                    read_ahead_bytes = CHUNK_BYTES if offset == previous_end else 0
                    buffer_start, buffer = offset, source.read_at(
                        max(length, read_ahead_bytes), offset
                    )
                previous_end = offset + length
                yield entry, buffer[offset - buffer_start : previous_end - buffer_start]
