import struct
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from filewharf.llm.queries import shard_documents
from filewharf.llm.sharding import (
    sample_communication_matrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
)
from filewharf.session import materialize
from tests.llm.corpus import (
    assert_native,
    create_df,
    edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import read_rows


def get_round_robin_positions(n_rows, n_shards):
    return [(n % n_shards, n // n_shards) for n in range(n_rows)]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sample_counts = Counter(
        tuple(sample_multivariate_hypergeometric(np.array([3, 0, 2, 4]), 4, rng))
        for _ in range(6_000)
    )
    for (a, from_empty_group, b, c), count in sample_counts.items():
        assert from_empty_group == 0 and a + b + c == 4
        assert count / 6_000 == pytest.approx(
            comb(3, a) * comb(2, b) * comb(4, c) / comb(9, 4), abs=0.02
        )


def test_communication_matrix_has_exact_marginals_for_100_billion_rows():
    source_sizes = np.array([6, 0, 3, 1]) * 10**10
    target_sizes = np.array([1, 1, 1, 1, 1]) * 2 * 10**10
    matrix = sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(0)
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


@pytest.mark.parametrize(
    ("n_shards", "block_bytes"),
    [(3, 10_000), (100, 10**9), (40_000, 10**9), (1, 10**9)],
)
def test_assigns_positions_to_edge_case_rows_and_preserves_columns(
    spark, n_shards, block_bytes
):
    docs_df = with_conflicting_columns(create_df(spark, edge_case_documents()))
    result = shuffle_into_shards(
        docs_df.withColumn("slot", docs_df.text), n_shards, block_bytes=block_bytes
    ).toArrow()
    assert_rows_equal(
        result.select(["shard", "slot"]),
        get_round_robin_positions(len(edge_case_documents()), n_shards),
    )
    assert_rows_equal(result.select(docs_df.columns), collect_rows(docs_df))


def test_shuffle_is_uniform_and_independent_of_partitioning(spark):
    def collect_shuffled_rows(n_partitions, seed):
        return sorted(
            collect_rows(
                shuffle_into_shards(spark.range(0, 4_000, 1, n_partitions), 4, seed)
            )
        )

    rows = collect_shuffled_rows(1, seed=1)
    assert rows == collect_shuffled_rows(7, seed=1) and rows != collect_shuffled_rows(
        1, seed=2
    )
    bin_counts = Counter(
        (row_id // 1_000, shard, slot // 250) for row_id, shard, slot in rows
    )
    assert (
        sum((count - 62.5) ** 2 / 62.5 for count in bin_counts.values()) < 90
        and len(bin_counts) == 64
    )


def compute_spark_hash(format_codes, *values):
    state = 42
    for format_code, value in zip(format_codes, values):
        state = xxhash.xxh64_intdigest(struct.pack(f"<{format_code}", value), state)
    return state - (state >> 63 << 64)


def test_positions_match_in_memory_reference_shuffle(spark, monkeypatch):
    monkeypatch.setattr("filewharf.llm.sharding._MIN_BLOCKS", 16)
    monkeypatch.setattr("filewharf.llm.sharding._MATRIX_CELLS", 15)
    seed, ids = 7, [*range(500), 3, 3]

    def permute_by_hash(hashed_rows, n_blocks):
        return [
            value
            for _, value in sorted(
                hashed_rows, key=lambda row: (row[0] % n_blocks, row)
            )
        ]

    hashed_rows = [(compute_spark_hash("iq", seed, value), value) for value in ids]
    sources = [
        permute_by_hash([row for row in hashed_rows if row[0] % 16 % 5 == source], 16)
        for source in range(5)
    ]
    sizes = np.array([*map(len, sources)]), np.array([168, 167, 167])
    matrix = sample_communication_matrix(*sizes, np.random.default_rng(seed))
    shards = [[], [], []]
    for source, values in enumerate(sources):
        for rank, shard in enumerate(np.repeat(range(3), matrix[source])):
            shards[shard].append(
                (compute_spark_hash("iiq", seed, source, rank), values[rank])
            )
    expected = [
        (value, n, slot)
        for n, shard in enumerate(shards)
        for slot, value in enumerate(permute_by_hash(shard, 6))
    ]
    assert_rows_equal(
        shuffle_into_shards(
            create_df(spark, [(n,) for n in ids], "id BIGINT"), 3, seed
        ),
        expected,
    )


def test_partition_size_stays_bounded_with_skewed_ids(spark):
    for n_rows in (4_000, 16_000):
        skewed_df = spark.range(n_rows).selectExpr(
            "CAST(NULL AS BIGINT) AS doc_id", "lpad(id, 92, '0') AS text"
        )
        sharded_df = shuffle_into_shards(skewed_df, 2, block_bytes=20_000)
        assert (
            get_executed_plan(sharded_df).count(
                "Exchange shufflepartitionidpassthrough"
            )
            == 2
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(sharded_df)
        rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
        assert max(Counter(row.task for row in rows).values()) < 270


def test_hash_collisions_are_resolved_by_row_content(spark):
    rows = [(None, "a", {"k": 1}), ("a", None, {"k": 1})]
    for schema in ("x STRING, y STRING", "x STRING, y STRING, tags MAP<STRING, INT>"):
        forward_df, reversed_df = (
            shuffle_into_shards(create_df(spark, input_rows, schema).coalesce(1), 2)
            for input_rows in (rows, rows[::-1])
        )
        assert_rows_equal(
            forward_df.drop("tags"), collect_rows(reversed_df.drop("tags"))
        )


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(create_df(spark, []), 8).isEmpty()


def test_texts_are_shuffled_into_shards_before_checksumming(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []

    def shuffle_and_capture(*args, **kwargs):
        captured_dfs.append(materialize(shuffle_into_shards(*args, **kwargs)))
        return captured_dfs[0]

    monkeypatch.setattr(
        "filewharf.llm.queries.shuffle_into_shards", shuffle_and_capture
    )
    create_df(spark, edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = shard_documents(spark, str(tmp_path))
    assert_rows_equal(
        captured_dfs[0].select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in edge_case_documents()],
    )
    sharded_rows = [
        (row.shard, row.slot, row.text.encode()) for row in captured_dfs[0].collect()
    ]
    expected = [
        (shard, slot, len(text) + 1, zlib.crc32(text))
        for shard, slot, text in sharded_rows
    ]
    assert_rows_equal(result.select("shard", "slot", "size", "text_crc32"), expected)


def test_splits_corpus_into_eight_shards_natively(spark, sample_tables):
    result = shard_documents(spark, sample_tables)
    assert_native(result)
    result = result.toArrow()
    docs = [
        (d["doc_id"], d["text"].encode()) for d in read_rows(sample_tables, "documents")
    ]
    assert_rows_equal(
        result.select(["shard", "slot"]), get_round_robin_positions(len(docs), 8)
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None) for doc_id, text in docs
    ]
    assert_rows_equal(result.drop(["shard", "slot"]), expected)
