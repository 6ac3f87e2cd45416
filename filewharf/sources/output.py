"""Tables and reports written to a job's output directory."""

from __future__ import annotations

import json
import logging
import os
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filewharf.session import new_scratch_folder
from filewharf.sources.filesystem import (
    list_entry_names,
    exists,
    qualify_path,
    read_bytes,
    write_bytes,
)

logger = logging.getLogger(__name__)


class Table:
    """A versioned Parquet table. Each write goes to a new directory, with a ``_schema`` file as its commit marker.

    Nothing is deleted, so a failed job leaves existing data intact. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, uri: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.uri = uri
        self.partition_by = partition_by

    def exists(self) -> bool:
        return bool(self.portions())

    def read(self) -> DataFrame:
        if portion_dirs := self.portions():
            return self._read(*portion_dirs.values())
        raise FileNotFoundError(f"Nothing has been written to the table {self.uri}")

    def write(self, df: DataFrame, portion: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, or append it as a named ``portion`` if one is given.

        Appends are idempotent: a committed portion is not written again, so a restarted job can retry
        its last step. Returns the data read back from storage, which truncates its lineage.
        """
        version = (
            self._current_version() if portion else max(self._versions(), default=0) + 1
        )
        for attempt in count():
            portion_dir = (
                f"{self.uri}/version={version}/portion={portion or 'all'}.{attempt}"
            )
            if not exists(portion_dir):
                df.write.parquet(
                    portion_dir, partitionBy=list(self.partition_by) or None
                )
                write_bytes(f"{portion_dir}/_schema", df.schema.json().encode())
            if exists(f"{portion_dir}/_schema"):
                return self._read(portion_dir)

    def portions(self) -> dict[str, str]:
        """Return the directory of each committed portion in the current version, keyed by portion name."""
        version_dir = f"{self.uri}/version={self._current_version()}"
        committed = (
            name
            for name in list_entry_names(version_dir)
            if exists(f"{version_dir}/{name}/_schema")
        )
        return {
            name.removeprefix("portion=").rpartition(".")[0]: f"{version_dir}/{name}"
            for name in committed
        }

    def _versions(self) -> list[int]:
        return [
            int(name.removeprefix("version="))
            for name in list_entry_names(self.uri)
            if name.startswith("version=")
        ]

    def _current_version(self) -> int:
        versions_desc = sorted(self._versions(), reverse=True)
        return next(
            (
                n
                for n in versions_desc
                if exists(f"{self.uri}/version={n}/portion=all.0/_schema")
            ),
            0,
        )

    def _read(self, *paths: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(read_bytes(f"{paths[0]}/_schema")))
        reader = self.spark.read.schema(schema).option(
            "basePath", posixpath.dirname(paths[0])
        )
        return reader.parquet(*paths).select(schema.names)


class Output:
    """A job's output directory: ``out_dir`` if given, otherwise a new scratch directory on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | os.PathLike | None = None):
        self.spark = spark
        self.uri = (
            qualify_path(spark, out_dir)
            if out_dir
            else new_scratch_folder(spark, "output")
        )
        logger.info("Writing to %s", self.uri)

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique path in the output directory, prefixed with ``name``."""
        return self.path(f"{name}-{uuid.uuid4().hex}")

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log ``metrics`` and write them to ``{name}.json``."""
        text = json.dumps(metrics, ensure_ascii=False)
        logger.info("%s: %s", name, text)
        write_bytes(self.path(f"{name}.json"), f"{text}\n".encode())
