"""Write, list and read files under a storage root on the executors.

Paths in these DataFrames start with ``/`` and are relative to the root. Tasks are idempotent, so
Spark can safely retry them after losing an executor.
"""

from __future__ import annotations

import errno
import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filewharf.functions.paths import last_segment, parent_folder_name
from filewharf.operators.common import repartition_across_cores, to_record_batches
from filewharf.session import materialize, ship_package
from filewharf.sources.filesystem import (
    STAGING_PREFIX,
    list_directory,
    iter_chunks,
    map_files,
    stat_mounted_file,
    open_filesystem,
    open_raw,
    qualify_path,
    staging_folder,
    write_atomically,
)

_BATCH_BYTES = 32 << 20
# ``to_do`` is the pending action for a path: ``list`` a directory, ``measure`` (stat) a file, or null when done.
_LISTING_SCHEMA = pa.schema(
    {
        "to_do": pa.string(),
        "path": pa.string(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Staging can fail because a volume may be a separate mount and the root above it may not be writable.
_STAGING_ERRNOS = (errno.EXDEV, errno.EACCES, errno.EROFS)


def write_files(files_df: DataFrame, root: str, path: Column | str) -> DataFrame:
    """Write each row's ``content`` to ``path``. See :func:`put_files` for details."""
    return put_files(files_df, root, path, "content", lambda: pa.BufferReader)


def copy_files(
    files_df: DataFrame, source_root: str, root: str, path: Column | str
) -> DataFrame:
    """Like :func:`write_files`, but stream the content from ``source_path`` under ``source_root``."""
    source_root = qualify_path(files_df.sparkSession, source_root)

    def make_source_opener():
        filesystem, base = open_filesystem(source_root)
        return lambda source_path: filesystem.open_input_file(
            _resolve_path(base, source_path)
        )

    return put_files(files_df, root, path, "source_path", make_source_opener)


def put_files(
    files_df: DataFrame,
    root: str,
    path: Column | str,
    source_column: str,
    opener_factory: Callable[[], Callable],
) -> DataFrame:
    """Write each row's source to ``path``, skipping unchanged files. Return the rows without ``source_column``.

    Each task calls ``opener_factory`` to get a function that opens a value of ``source_column``. Files are
    written to a hidden per-call staging directory and moved into place when complete. A killed task
    therefore leaves no partial files at the destination; they are removed with the staging directory.
    If staging is not possible, the file is written to a hidden temporary path next to its target.
    """
    ship_package(files_df.sparkSession)
    root = qualify_path(files_df.sparkSession, root)

    def write_batches(
        staging_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(root)
        open_source = opener_factory()
        task_dir = f"{base}/{posixpath.basename(staging_uri)}/{uuid.uuid4().hex}"
        ensure_task_dir = cache(partial(filesystem.create_dir, task_dir))

        def write_file(file: tuple[str, pa.Scalar]) -> None:
            target, value = file
            with open_source(value.as_py()) as source:
                if _has_same_content(filesystem, target, source):
                    return
                try:
                    ensure_task_dir()
                    write_atomically(
                        filesystem,
                        target,
                        _iter_chunks_from_start(source),
                        via=task_dir,
                    )
                except OSError as error:
                    if error.errno not in _STAGING_ERRNOS:
                        raise
                    write_atomically(
                        filesystem, target, _iter_chunks_from_start(source)
                    )

        for batch in batches:
            targets = [
                _resolve_path(base, target) for target in batch["_target"].to_pylist()
            ]
            for folder in {posixpath.dirname(target) for target in targets}:
                filesystem.create_dir(folder)
            list(map_files(filesystem, write_file, zip(targets, batch[source_column])))
            yield batch.drop_columns(["_target", source_column])

    targets_df = files_df.withColumn(
        "_target", F.col(path) if isinstance(path, str) else path
    )
    with staging_folder(root) as staging_uri:
        return materialize(
            targets_df.mapInArrow(
                partial(write_batches, staging_uri), files_df.drop(source_column).schema
            )
        )


def make_folders(folders_df: DataFrame, root: str, path_column: str) -> DataFrame:
    """Create any missing directories listed in ``path_column`` and return the rows unchanged."""
    ship_package(folders_df.sparkSession)
    root = qualify_path(folders_df.sparkSession, root)

    def create_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(root)
        for batch in batches:
            for folder in batch[path_column].to_pylist():
                filesystem.create_dir(_resolve_path(base, folder))
            yield batch

    return folders_df.mapInArrow(create_dirs, folders_df.schema)


def make_file_reader_udf(
    spark: SparkSession, root: str, read_fn: Callable[..., bytes]
) -> Callable[..., Column]:
    """Build a UDF that opens the file at a path and returns ``read_fn(file, *values)``.

    Spark optimizes the UDF like any other expression: it is pruned if its column is unused, and
    filters on other columns are applied first. Results are returned in size-limited Arrow batches.
    """
    ship_package(spark)
    root = qualify_path(spark, root)

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base = open_filesystem(root)

        def read_file(args: tuple) -> bytes:
            with filesystem.open_input_file(_resolve_path(base, args[0])) as source:
                return read_fn(source, *args[1:])

        for batch in batches:
            results, n_bytes = [], 0
            for result in map_files(
                filesystem,
                read_file,
                zip(*(column.to_pylist() for column in batch.flatten())),
            ):
                if results and n_bytes + len(result) > _BATCH_BYTES:
                    yield pa.array(results, pa.binary())
                    results, n_bytes = [], 0
                results.append(result)
                n_bytes += len(result)
            yield pa.array(results, pa.binary())

    reader_udf = F.arrow_udf(read_batches, "binary")
    return lambda path, *values: reader_udf(F.struct(path, *values))


def read_files(df: DataFrame, root: str, path_column: str) -> DataFrame:
    """Add a ``content`` column read from the file at ``path_column``. Files are opened only if the query needs them."""
    return df.withColumn(
        "content",
        make_file_reader_udf(df.sparkSession, root, lambda source: source.read())(
            path_column
        ),
    )


def list_files(
    spark: SparkSession,
    root: str,
    entries_per_task: int = 20_000,
    kinds: Sequence[str] = (),
    below: str = "",
) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of every file under ``root``, including empty and hidden files.

    ``kinds`` restricts the result to files whose parent directory has one of those names, and
    ``below`` restricts the traversal to that subtree. No files are opened.

    Spark's ``binaryFile`` source collects all paths in one process and cannot open names containing
    a colon, which names derived from URLs may have. This function instead lists the top levels until
    there is a directory for every core. Each task then traverses until it has seen ``entries_per_task``
    entries, and unvisited directories are repartitioned for the next round. Tasks emit results in batches.

    On a mounted filesystem, each file's size requires a separate stat call. A task stats the first
    ``entries_per_task`` entries of a directory, and the rest are distributed across all cores.
    """
    ship_package(spark)
    root = qualify_path(spark, root)

    def walk(
        work_items: Iterable[tuple[str, str]], max_pending: int
    ) -> Iterator[tuple]:
        filesystem, base = open_filesystem(root)
        n_seen = 0
        for action, path in work_items:
            if action == "measure":
                if file := stat_mounted_file(_resolve_path(base, path)):
                    yield None, path, file.length, file.modified_at
                continue
            pending = deque([path])
            while pending:
                folder = pending.popleft()
                matches_kind = not kinds or posixpath.basename(folder) in kinds
                for entry in list_directory(
                    filesystem,
                    _resolve_path(base, f"{folder}/"),
                    entries_per_task if matches_kind else 0,
                ):
                    n_seen += 1
                    if entry.is_folder and not entry.name.startswith(STAGING_PREFIX):
                        pending.append(f"{folder}/{entry.name}")
                    elif matches_kind and not entry.is_folder:
                        next_action = "measure" if entry.length is None else None
                        yield next_action, f"{folder}/{entry.name}", entry.length, entry.modified_at
                if n_seen >= entries_per_task or len(pending) >= max_pending:
                    break
            yield from (("list", folder, None, None) for folder in pending)

    def walk_batches(
        max_pending: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        work_items = (
            item
            for batch in batches
            for item in zip(batch["to_do"].to_pylist(), batch["path"].to_pylist())
        )
        return to_record_batches(walk(work_items, max_pending), _LISTING_SCHEMA)

    listing_dfs, max_pending = [], spark.sparkContext.defaultParallelism
    pending_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit("list"), F.lit(below.rstrip("/")))
        .toDF("to_do", "path")
    )
    while True:
        listing_df = pending_df.mapInArrow(
            partial(walk_batches, max_pending), from_arrow_schema(_LISTING_SCHEMA)
        )
        listing_dfs.append(materialize(listing_df))
        pending_df = listing_dfs[-1].where("to_do IS NOT NULL").select("to_do", "path")
        if pending_df.isEmpty():
            return (
                reduce(DataFrame.union, listing_dfs)
                .where("to_do IS NULL")
                .drop("to_do")
            )
        pending_df, max_pending = (
            repartition_across_cores(pending_df, "path"),
            entries_per_task,
        )


def scan_volumes(
    spark: SparkSession,
    root: str,
    kinds: Sequence[str],
    suffixes: Sequence[str] = ("",),
    below: str = "",
) -> DataFrame:
    """Run :func:`list_files` for the given ``kinds`` and add ``kind``, ``file_name`` and ``content`` columns.

    Empty files, hidden files and names that match none of the ``suffixes`` are excluded. A query opens
    only the files that pass its filters on the other columns, and none if it does not use ``content``.
    """
    name = F.col("file_name")
    files_df = (
        list_files(spark, root, kinds=kinds, below=below)
        .withColumns(
            {"kind": parent_folder_name("path"), "file_name": last_segment("path")}
        )
        .where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
        .where(F.exists(F.lit(list(suffixes)), lambda suffix: name.endswith(suffix)))
    )
    return read_files(repartition_across_cores(files_df, "path"), root, "path")


def _resolve_path(base: str, path: str) -> str:
    if not path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"The path {path!r} does not stay below the storage root")
    return base + path


def _has_same_content(
    filesystem: fs.FileSystem, path: str, source: pa.NativeFile
) -> bool:
    if filesystem.get_file_info(path).size != source.size():
        return False
    with open_raw(filesystem, path) as existing_file:
        return all(
            chunk == source.read(len(chunk)) for chunk in iter_chunks(existing_file)
        )


def _iter_chunks_from_start(source: pa.NativeFile) -> Iterator[bytes]:
    source.seek(0)
    return iter_chunks(source)
