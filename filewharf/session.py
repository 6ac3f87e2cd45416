"""Utilities for creating a Spark session, managing shared scratch space and shipping the package to workers."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from filewharf.sources.filesystem import open_filesystem, qualify_path, write_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance tuning only: job results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row may hold a whole file, so the default of 4,096 rows per batch could exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, so executors can skip remote class lookups during code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative jobs and micro-batches reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If ``master`` is omitted, use the one from spark-submit."""
    builder = SparkSession.builder.appName("filewharf").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The URI of the folder that all machines of the cluster can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset and get a temporary folder instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='filewharf-')}")
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder URI on shared storage, namespaced by Spark application ID."""
    return f"{get_shared_folder(spark)}/filewharf-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it as Parquet on shared storage, where it survives executor loss.

    Unlike a checkpoint, Parquet supports downstream column pruning and gives Spark accurate size
    statistics, so a small input that has fanned out is not broadcast by mistake.
    """
    folder = new_scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    _scratch_folders.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the folders ``materialize`` created in this block, so repeated steps do not leak storage.

    DataFrames that read those folders must not be used outside the block.
    """
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for filesystem, path in map(open_filesystem, created_folders):
            with suppress(OSError):
                filesystem.delete_dir(path)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it materialized."""
    outer_scope_folders = _scratch_folders.get([])
    with scratch_space():
        result = materialize(compute())
        outer_scope_folders.append(_scratch_folders.get().pop())
    return result


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    # A package imported from an archive was submitted with --py-files, so the workers already have it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        uri = f"{new_scratch_folder(spark, package_dir.name)}.zip"
        write_bytes(uri, buffer.getvalue())
        sc.addPyFile(uri)
    _contexts_with_package.add(sc)
