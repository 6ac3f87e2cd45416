"""Shared DataFrame helpers that keep query plans efficient and partitions balanced under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from filewharf.session import materialize, ship_package

MAX_BROADCAST_ROWS = 2_000_000

_MAX_HOT_KEYS = 1_000
_SLICE_BYTES = 256 << 10


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has just been grouped by the join key.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle, but
    a grouped side would reuse its existing partitioning. Adding a hash of the key to the join keys
    prevents that. Spark still broadcasts a side that turns out to be small at runtime.
    """
    key_hash = F.xxhash64(*key)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    rows_per_task: int = 1_000,
) -> DataFrame:
    """Run ``lookup`` with hot keys salted, at the cost of first counting the keys in ``df``.

    Rows of the 1,000 most frequent keys are assigned to salt buckets by a hash of ``salt_cols``,
    and the matching ``lookup_df`` row is replicated to every bucket. Any other key accounts for
    less than 0.1% of the rows.
    """
    key_hash = F.xxhash64(*key).alias("_hot")
    hot_key_buckets = F.least(
        F.ceil(F.col("count") / rows_per_task), F.lit(_MAX_HOT_KEYS)
    ).alias("_shares")
    frequent_keys = df.groupBy(key_hash).count().where(F.col("count") > rows_per_task)
    hot_keys = F.broadcast(
        frequent_keys.orderBy(F.desc("count"), "_hot")
        .limit(_MAX_HOT_KEYS)
        .select("_hot", hot_key_buckets)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(hot_keys, "_hot", "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_shares")
        )

    n_buckets = F.coalesce("_shares", F.lit(1))
    left = add_salt(df, F.pmod(F.xxhash64(*salt_cols), n_buckets))
    right = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return lookup(left, right, [*key, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow ``df`` (a few numeric columns) for broadcast, to avoid shuffling the wide side of a join.

    ``df`` is materialized and counted. Above ``max_rows``, the join shuffles both sides as usual.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join on ``df`` to be a sort-merge join, however small either side is.

    Spark collects a small side on the driver to broadcast it. In a job with many steps, each step's
    input is small, so entire tables would end up passing through the driver in increments.
    """
    return df.hint("merge")


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Each task shuffles at most one row per key."""
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    max_rows_df = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_best")
    )
    return max_rows_df.select(*key, "_best.*").select(df.columns)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per ``key``. Uses a window to avoid holding wide values in aggregation state."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.withColumn("_copy_no", row_number).where("_copy_no = 1").drop("_copy_no")


def split_by_range(
    df: DataFrame, column: str, sizes: Sequence[int]
) -> Iterator[DataFrame]:
    """Split ``df`` into ranges of ``column``, highest first, with row counts roughly proportional to ``sizes``."""
    remaining_df = df
    if len(sizes) > 1:
        quantiles = [
            1 - cumulative_size / sum(sizes)
            for cumulative_size in accumulate(sizes[:-1])
        ]
        accuracy = max(10_000, 10 * sum(sizes) // min(sizes))
        boundaries = df.agg(F.percentile_approx(column, quantiles, accuracy)).first()[0]
        for boundary in sorted(set(boundaries), reverse=True):
            yield remaining_df.where(F.col(column) > boundary)
            remaining_df = df.where(F.col(column) <= boundary)
    yield remaining_df


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate on the min/max range of ``column`` in ``df``, so that a scan can skip row groups."""
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop predicate pushdown from re-running a costly parser or decoder."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores. Meant for small rows that are expensive to process, such as file paths."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *key)


def repartition_small_scan(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has fewer partitions than cores. Larger scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, *key) if df.rdd.getNumPartitions() < n_cores else df


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Stream a task's output rows back to Spark as Arrow record batches of up to ``batch_size`` rows."""
    while batch := list(islice(rows, batch_size)):
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def make_file_udf(
    spark: SparkSession, func: Callable[[bytes], object], sql_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func``, which takes the bytes of one file, in an Arrow UDF.

    Parsed files are many times their stored size, so each batch is processed and returned in small
    slices. Duplicates within a slice are computed once. Null input returns null without calling ``func``,
    so callers null out the files already handled in SQL.
    """
    ship_package(spark)
    result_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contents in chain.from_iterable(map(_slice_by_size, batches)):
            dict_encoded = contents.dictionary_encode()
            results = pa.array(
                [func(content.as_py()) for content in dict_encoded.dictionary],
                arrow_type,
            )
            yield results.take(dict_encoded.indices)

    return F.arrow_udf(apply, result_type)


def _slice_by_size(contents: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of files totalling at most ``_SLICE_BYTES``. A larger file gets its own slice."""
    start, n_bytes = 0, 0
    for index, size in enumerate(pc.binary_length(contents).fill_null(0).to_pylist()):
        if index > start and n_bytes + size > _SLICE_BYTES:
            yield contents[start:index]
            start, n_bytes = index, 0
        n_bytes += size
    yield contents[start:]
