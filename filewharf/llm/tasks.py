"""Rows into and out of the Python code that runs within tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filewharf.session import ship_package

Batches = Iterable[pa.RecordBatch]
Item = TypeVar("Item")

_CHUNK_ITEMS, _CHUNK_BYTES = 10_000, 4 << 20


def iter_rows(batches: Batches, step: int = 256) -> Iterator[tuple]:
    """The rows of ``batches`` as tuples, converted ``step`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def chunk_by_size(
    items: Iterable[Item], size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Consecutive ``items`` of a few megabytes in all, however large or small each is."""
    chunk, n_bytes = [], 0
    for item in items:
        chunk.append(item)
        n_bytes += size(item)
        if n_bytes >= _CHUNK_BYTES or len(chunk) >= _CHUNK_ITEMS:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def map_partitions(
    rows: DataFrame, produce: Callable[[Batches], Iterable[tuple]], columns: str
) -> DataFrame:
    """The tuples that ``produce`` makes of each partition's Arrow batches, handed on as they come."""
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(columns))
    wide = [
        at
        for at, field in enumerate(schema)
        if field.type in (pa.string(), pa.binary())
    ]

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            produce(batches), lambda row: sum(len(row[at] or "") for at in wide)
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)
        # The worker lives on, and would keep what this task has freed while later stages need it.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(run, columns)
