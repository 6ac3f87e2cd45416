"""Skew-resistant window computations over ordered groups.

Partitioning a window by key sends all rows of a hot key to one task. Here the rows are first
range-partitioned into partitions of similar size. Windows run within each partition, and only keys
that span a partition boundary need a correction from adjacent partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.functions.times import floor_div, to_micros
from filewharf.session import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``. Both columns must be non-null and unique in combination."""

    key: str
    order: str

    def cut(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Range-partition the rows, as the other methods require. By default Spark picks the partition count."""
        partition_args = [num_partitions] if num_partitions else []
        partitioned_df = df.repartitionByRange(*partition_args, self.key, self.order)
        return materialize(
            partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
        )

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, or null for a key's last row. ``value`` itself must be non-null."""
        first_values = df.groupBy(self.key, _RANGE_COLUMN).agg(
            F.min_by(value, self.order).alias("_first")
        )
        carry_df = first_values.withColumn(
            "_carried", F.lead("_first").over(self._across())
        )
        df = df.withColumn(name, F.lead(value).over(self._within()))
        return (
            self._with_carried(df, carry_df)
            .withColumn(name, F.coalesce(name, "_carried"))
            .drop("_carried")
        )

    def with_total_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running total of ``value`` per key, excluding the current row; 0 for a key's first row."""
        preceding_frame = (Window.unboundedPreceding, -1)
        totals = df.groupBy(self.key, _RANGE_COLUMN).agg(F.sum(value).alias("_total"))
        carry_df = totals.withColumn(
            "_carried",
            F.sum("_total").over(self._across().rowsBetween(*preceding_frame)),
        )
        df = df.withColumn(
            name, F.sum(value).over(self._within().rowsBetween(*preceding_frame))
        )
        running_total = F.zeroifnull(name) + F.zeroifnull("_carried")
        return (
            self._with_carried(df, carry_df)
            .withColumn(name, running_total)
            .drop("_carried")
        )

    def _within(self):
        return Window.partitionBy(self.key, _RANGE_COLUMN).orderBy(self.order)

    def _across(self):
        return Window.partitionBy(self.key).orderBy(_RANGE_COLUMN)

    def _with_carried(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most one key spans each boundary, so there are fewer rows than partitions.
        boundary_df = carry_df.filter("_carried IS NOT NULL").select(
            self.key, _RANGE_COLUMN, "_carried"
        )
        return df.join(F.broadcast(boundary_df), [self.key, _RANGE_COLUMN], "left")


def peak_overlap(
    intervals: DataFrame, key: str, start: Column, end: Column
) -> DataFrame:
    """Return the ``peak`` number of concurrent half-open time intervals per ``key``.

    Each time bucket is summarized by its net change and its maximum running count. Timestamps are
    rolled up into seconds, then days, then one overall bucket, so window size is bounded by the
    time granularity and not by the number of intervals per key.
    """
    endpoints = F.array(
        F.struct(F.unix_micros(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_micros(end).alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.select(key, F.inline(endpoints))
        .groupBy(key, "at")
        .agg(F.sum("change").alias("change"))
    )
    buckets = deltas.withColumn("peak", F.col("change"))
    second, day = (
        floor_div(F.col("at"), to_micros(span))
        for span in (timedelta(seconds=1), timedelta(days=1))
    )
    for period in (second, day, F.lit(0)):
        running_window = (
            Window.partitionBy(key, "period")
            .orderBy("at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        concurrency = (
            F.sum("change").over(running_window) - F.col("change") + F.col("peak")
        )
        buckets = (
            buckets.withColumn("period", period)
            .withColumn("level", concurrency)
            .groupBy(key, "period")
            .agg(
                F.min("at").alias("at"),
                F.sum("change").alias("change"),
                F.max("level").alias("peak"),
            )
        )
    return buckets.select(key, "peak")
