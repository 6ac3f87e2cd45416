"""Append-only Parquet state that jobs persist across waves and micro-batches.

Rows are partitioned by key hash or by day, so a step reads only the partitions it needs. Nothing is
rewritten or deleted. Each row is self-contained, so a retried append, or a partial one left by a
failed job, is safe. A directory supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filewharf.operators.common import repartition_across_cores, force_shuffle_join
from filewharf.sources.filesystem import list_entry_names, exists
from filewharf.sources.output import Output

# Config key for the bucket count of a new keyed table. Defaults to twice the number of cluster cores.
BUCKETS_SETTING = "spark.filewharf.state.buckets"

# Maximum number of route hashes a lookup checks against the Bloom filters. With many more, false
# positives would match most row groups.
MAX_PROBES = 5_000
ROW_GROUP_ROWS = 20_000

_WRITER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    "parquet.bloom.filter.enabled#route_hash": True,
    "parquet.bloom.filter.fpp#route_hash": 1e-6,
    # Sized for a full row group. Adaptive sizing gives smaller row groups a half, a quarter and so on.
    "parquet.bloom.filter.max.bytes": 128 << 10,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class KeyedTable:
    """A merge-on-read table that resolves each ``key`` to its highest ``version``, regardless of write order.

    Rows are stored under ``buckets={n}/bucket={hash % n}``. The hash is computed from ``route``, the
    lookup key: either ``key`` itself or expressions derived from it. Rows with the same key and version
    must be exact duplicates.

    The full hash is also stored as ``route_hash``, with a Parquet Bloom filter. A lookup that spans every
    bucket therefore still decodes only the row groups that contain its keys, and none for new keys.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema_ddl: str,
        key: Sequence[str],
        version: Sequence[str],
        route: Sequence[Column | str] = (),
    ):
        self.spark = output.spark
        self.schema = StructType.fromDDL(schema_ddl)
        self.key = key
        self.version = version
        self.route = F.struct(*(route or key))
        self.n_buckets = _get_bucket_count(self.spark, output.path(name))
        self.uri = output.path(f"{name}/buckets={self.n_buckets}")
        self.route_hash = F.xxhash64(self.route)
        self.bucket = F.pmod(self.route_hash, F.lit(self.n_buckets))

    def exists(self) -> bool:
        """Return whether at least one upsert has completed."""
        return exists(f"{self.uri}/_SUCCESS")

    def upsert(self, df: DataFrame) -> None:
        """Append the rows of ``df``, writing one file per affected bucket."""
        typed_df = df.select(self.schema.names).to(self.schema)
        bucketed_df = typed_df.withColumns(
            {"route_hash": self.route_hash, "bucket": self.bucket}
        )
        writer = repartition_across_cores(bucketed_df, "bucket").write.options(
            **_WRITER_OPTIONS
        )
        writer.parquet(self.uri, mode="append", partitionBy="bucket")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(
            self.spark.read.schema(self.schema).parquet(*filter(exists, [self.uri]))
        )

    def lookup(self, keys_df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the latest rows whose route appears in ``keys_df``, listing and reading only their buckets.

        ``keys_df`` is evaluated more than once. If given, ``among`` filters versions before the latest is selected.
        """
        if not exists(self.uri):
            return self.read().limit(0)
        routes = force_shuffle_join(
            keys_df.select(self.route.alias("_route")).distinct()
        )
        versions = (
            self._candidates(keys_df)
            .withColumn("_route", self.route)
            .join(routes, "_route", "left_semi")
        )
        # All versions of a key share a route, so the join's shuffle has already co-located them.
        return self._current(
            versions if among is None else versions.filter(among), "_route"
        )

    def _candidates(self, keys_df: DataFrame) -> DataFrame:
        """Scan all versions of the routes in ``keys_df``, pruning other rows as far as the layout allows."""
        probes = [
            value
            for (value,) in keys_df.select(self.route_hash)
            .distinct()
            .take(MAX_PROBES + 1)
        ]
        buckets = {probe % self.n_buckets for probe in probes}
        if len(probes) > MAX_PROBES:
            if len(buckets) < self.n_buckets:
                buckets = {
                    bucket
                    for (bucket,) in keys_df.select(self.bucket).distinct().collect()
                }
            return self._read_buckets(buckets)
        versions = self._read_buckets(buckets)
        # A SQL string sends the IN list to the JVM in one call instead of one call per value.
        return (
            versions.filter(
                f"route_hash IN ({', '.join(f'{probe}L' for probe in probes)})"
            )
            if probes
            else versions
        )

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        file_schema = StructType([*self.schema]).add("route_hash", "long")
        return _read_existing_folders(
            self.spark,
            self.uri,
            file_schema,
            (f"bucket={bucket}" for bucket in buckets),
        )

    def _current(self, versions: DataFrame, *shuffle_keys: str) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*shuffle_keys, *self.key).orderBy(
                *map(F.desc, self.version)
            )
        )
        return (
            versions.withColumn("_age", row_num)
            .filter("_age = 1")
            .select(self.schema.names)
        )


def _get_bucket_count(spark: SparkSession, uri: str) -> int:
    """Return the bucket count the table was first written with, or the configured count for a new table."""
    counts = [
        name.removeprefix("buckets=")
        for name in list_entry_names(uri)
        if name.startswith("buckets=")
    ]
    return int(
        counts[0]
        if counts
        else spark.conf.get(
            BUCKETS_SETTING, str(2 * spark.sparkContext.defaultParallelism)
        )
    )


class DailyLog:
    """An event log partitioned by ``day``, so the cost of reading given days does not grow with its history.

    A retried append writes duplicate rows. Readers deduplicate by key, which they must do anyway
    because the source can also contain duplicates.
    """

    def __init__(self, output: Output, name: str, schema: StructType):
        self.spark = output.spark
        self.uri = output.path(name)
        self.schema = schema

    def append(self, events: DataFrame) -> None:
        events.hint("rebalance", "day").write.parquet(
            self.uri, mode="append", partitionBy="day"
        )

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the events for every ``day`` that appears in ``df``."""
        partitions = (f"day={day}" for (day,) in df.select("day").distinct().collect())
        return _read_existing_folders(self.spark, self.uri, self.schema, partitions)


def _read_existing_folders(
    spark: SparkSession, base_uri: str, schema: StructType, names: Iterable[str]
) -> DataFrame:
    """Read the named partitions that exist under ``base_uri``, checking existence with one directory listing."""
    paths = [
        f"{base_uri}/{name}"
        for name in sorted(set(names).intersection(list_entry_names(base_uri)))
    ]
    reader = spark.read.schema(schema)
    return (
        (reader.option("basePath", base_uri) if paths else reader)
        .parquet(*paths)
        .select(schema.names)
    )
