"""Shuffle rows into a uniformly random order and split them into exactly sized shards, without a global sort.

Rows start in source partitions. First, the number of rows each source sends to each shard is sampled from
the multivariate hypergeometric distribution that a uniform permutation would produce. Each source is then
permuted and distributed according to those counts, and each shard is permuted again. See Gustedt,
"Randomized permutations in a coarse grained parallel environment" (2003).

Sources and shards can be any size: each is permuted by randomly assigning its rows to blocks,
permuting each block in a separate task, and numbering the rows consecutively across blocks.
The task count therefore scales with the data while the communication matrix stays small.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.llm.tables import as_comparable
from filewharf.operators.common import broadcast_if_small, with_expensive_column
from filewharf.session import materialize

BLOCK_BYTES = 32 << 20

# Minimum block count, even for tiny inputs, and the matrix cell budget that caps the number of sources.
_MIN_BLOCKS, _MATRIX_CELLS = 4, 1 << 16


def sample_multivariate_hypergeometric(
    counts: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n`` items without replacement from categories of sizes ``counts`` and return the count per category.

    Bernoulli sampling gives a uniform subset of approximately the right size, and items are then added or removed
    the same way until the size is exact. Unlike NumPy's sampler, this supports more than a billion items.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a count matrix whose row sums are ``source_sizes`` and whose column sums are ``target_sizes``."""
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    remaining_capacity = target_sizes.copy()
    for source, size in enumerate(source_sizes):
        matrix[source] = sample_multivariate_hypergeometric(
            remaining_capacity, int(size), rng
        )
        remaining_capacity -= matrix[source]
    return matrix


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive zero-based ``slot`` within it. Shard sizes differ by at most one.

    Blocks are assigned by hashing the entire row, and ties are broken by the row's values. The result depends
    on the rows and ``seed`` but not on input order or partitioning, so task retries are deterministic.
    Each task sorts about ``block_bytes``. Every row is shuffled twice in full, regardless of its size.

    Nulls and duplicate ids get no special handling, and each duplicate row gets its own position. Existing
    ``shard`` or ``slot`` columns are replaced and all others are preserved. Empty input produces empty output.
    """
    rows = rows.select(F.struct("*").alias("row"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), as_comparable(rows, "row")))
    row_sizes = materialize(
        rows.select(
            "order", F.octet_length(F.col("row").cast("string")).alias("n_bytes")
        )
    )
    n_blocks = max(
        _MIN_BLOCKS,
        math.ceil((row_sizes.agg(F.sum("n_bytes")).first()[0] or 0) / block_bytes),
    )
    n_sources = min(n_blocks, math.ceil(_MATRIX_CELLS / n_shards))
    blocks_per_shard = math.ceil(n_blocks / n_shards)

    source_block = _hash_bucket(n_blocks, F.col("order")).alias("block")
    source_block_offsets = _compute_block_offsets(
        row_sizes.select(source_block), n_sources
    )
    source_sizes = np.zeros(n_sources, np.int64)
    for source, size in (
        source_block_offsets.groupBy(F.col("block") % n_sources).sum("count").collect()
    ):
        source_sizes[source] = size
    matrix = sample_communication_matrix(
        source_sizes,
        _split_evenly(source_sizes.sum(), n_shards),
        np.random.default_rng(seed),
    )
    start_ranks = F.from_json(
        F.lit(json.dumps((matrix.cumsum(axis=1) - matrix).tolist())),
        "ARRAY<ARRAY<BIGINT>>",
    )

    def assign_shard_blocks(ranked_df: DataFrame) -> DataFrame:
        """Map each row's source ``block`` and ``rank`` to its ``block`` and ``order`` within the target shard."""
        ranked_df = ranked_df.withColumn("source", F.col("block") % n_sources)
        ranked_df = with_expensive_column(
            ranked_df,
            "shard",
            _find_shard_by_rank(start_ranks[F.col("source")], n_shards),
        )
        order = F.xxhash64(F.lit(seed), "source", "rank")
        block = _hash_bucket(blocks_per_shard, order) * n_shards + F.col("shard")
        return ranked_df.withColumns({"order": order, "block": block}).drop(
            "source", "shard", "rank"
        )

    def assign_ranks(df: DataFrame, block_offsets: DataFrame) -> DataFrame:
        """Compute each row's ``rank`` within its source or shard."""
        block_window = Window.partitionBy("block").orderBy(
            "order", as_comparable(df, "row")
        )
        numbered_df = df.repartitionById(n_blocks, "block").withColumn(
            "number", F.row_number().over(block_window)
        )
        return numbered_df.join(block_offsets, "block").selectExpr(
            "row", "block", "first + number - 1 AS rank"
        )

    # A rank's destination is independent of the row's contents, so shard block sizes are computed from ranks alone.
    ranks = source_block_offsets.repartitionById(n_blocks, "block")
    ranks = ranks.selectExpr(
        "block", "explode(sequence(first, first + count - 1)) AS rank"
    )
    shard_block_offsets = _compute_block_offsets(assign_shard_blocks(ranks), n_shards)

    sharded_df = assign_ranks(
        assign_shard_blocks(
            assign_ranks(rows.select("*", source_block), source_block_offsets)
        ),
        shard_block_offsets,
    )
    row = (
        F.col("row")
        .withField("shard", F.col("block") % n_shards)
        .withField("slot", F.col("rank"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def _hash_bucket(n_buckets: int, hash_value: Column) -> Column:
    return F.pmod(hash_value, F.lit(n_buckets)).cast("int")


def _find_shard_by_rank(start_ranks: Column, n_shards: int) -> Column:
    """Binary search for the last shard whose rank range in the source starts at or before the row's ``rank``."""

    def search_step(shard: Column, stride: Column) -> Column:
        return F.when(
            F.get(start_ranks, shard + stride) <= F.col("rank"), shard + stride
        ).otherwise(shard)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(n_shards.bit_length()))]),
        F.lit(0),
        search_step,
    )


def _compute_block_offsets(rows: DataFrame, n_groups: int) -> DataFrame:
    """Return each ``block``'s row ``count`` and ``first`` rank within its group, ``block % n_groups``."""
    cumulative_window = Window.partitionBy(F.col("block") % n_groups).orderBy("block")
    counts = rows.groupBy("block").count()
    return broadcast_if_small(
        counts.withColumn(
            "first", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
