"""Driver-side operations on large numbers of schemas, tables or volumes.

Creating or opening a table requires the SparkSession, so this work cannot run on the executors.
Input rows are fetched one partition at a time, calls run concurrently in a small thread pool, and
each query plan is limited to a fixed number of tables.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from filewharf.session import new_scratch_folder
from filewharf.sources.filesystem import exists

MAX_CONCURRENT_CALLS = 8
TABLES_PER_PLAN = 16


def for_each_row(df: DataFrame, func: Callable[[Row], object]) -> None:
    """Call ``func`` concurrently for each row on the driver. On error, stop submitting calls and re-raise."""
    _run_concurrently(df.sparkSession, func, df.toLocalIterator())


def union_tables(
    tables_df: DataFrame,
    read_fn: Callable[[Row], DataFrame],
    schema_ddl: str,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union the results of ``read_fn`` for each row, conformed to ``schema_ddl``.

    The result is materialized, so downstream plans read it in a single scan. If given, ``combine``
    pre-aggregates each batch of tables before it is written and must preserve the schema.
    """
    spark = tables_df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    scratch_dir = new_scratch_folder(spark, "gathered")
    row_iter = tables_df.toLocalIterator()

    def write_batch(batch: tuple[int, list[Row]]) -> None:
        batch_index, rows = batch
        union_df = reduce(DataFrame.union, (read_fn(row).to(schema) for row in rows))
        (combine(union_df) if combine else union_df).write.parquet(
            f"{scratch_dir}/{batch_index}"
        )

    _run_concurrently(
        spark,
        write_batch,
        enumerate(iter(lambda: list(islice(row_iter, TABLES_PER_PLAN)), [])),
    )
    return spark.read.schema(schema).parquet(
        *filter(exists, [scratch_dir]), recursiveFileLookup=True
    )


def _run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> None:
    futures = deque()
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        for item in items:
            # Each call gets its own copy of the caller's job group and scheduler pool.
            futures.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(futures) >= 2 * MAX_CONCURRENT_CALLS:
                futures.popleft().result()
        for future in futures:
            future.result()
