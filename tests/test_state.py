"""Tests for keyed tables: latest-version resolution, and bucket and row group pruning on small lookups."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filewharf.operators.loader import WAVE_GROWTH_FACTOR, Loader, compute_wave_sizes
from filewharf.sources.host import RecordedHost
from filewharf.sources.output import Output
from filewharf.sources.state import (
    BUCKETS_SETTING,
    MAX_PROBES,
    ROW_GROUP_ROWS,
    KeyedTable,
)
from filewharf.sources.tables import read_table
from tests.support.compare import assert_rows_equal, read_files_recursively
from tests.support.plans import written_plans
from tests.support.settings import changed_settings
from tests.support.tables import (
    VOLUME_PATH,
    file_entry,
    make_listing_row,
    make_request_row,
    make_response_row,
)

STATE_SCHEMA = "key STRING, version INT, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        Output(spark, tmp_path), "state", STATE_SCHEMA, ["key"], ["version"]
    )


def make_state_df(spark, rows):
    return spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)


def test_latest_version_wins_regardless_of_upsert_order_and_duplicates(
    spark, table, tmp_path
):
    assert (
        not table.exists()
        and table.read().isEmpty()
        and table.lookup(make_state_df(spark, [("a", 1, 1)])).isEmpty()
    )
    rng, appended = random.Random(1), []
    history = [
        (str(key), version, key * version)
        for key in range(40)
        for version in range(key % 5)
    ]
    for batch_size in (0, 50, 50, 5):
        files_before = read_files_recursively(tmp_path)
        rows = rng.choices(history, k=batch_size)
        table.upsert(make_state_df(spark, rows))
        appended += rows
        assert (
            table.exists()
            and read_files_recursively(tmp_path).items() >= files_before.items()
        )
        assert_rows_equal(
            table.read(), {row[0]: row for row in sorted(appended)}.values()
        )

    latest_before_v2 = {row[0]: row for row in sorted(appended) if row[1] < 2}
    keys_df = make_state_df(spark, [(str(key), None, None) for key in range(20)] * 2)
    assert_rows_equal(
        table.lookup(keys_df, F.col("version") < 2),
        [row for key, row in latest_before_v2.items() if int(key) < 20],
    )


def test_table_keeps_initial_bucket_count_and_is_plain_parquet(spark, tmp_path):
    for n_buckets, version in [("5", 1), ("9", 2)]:
        with changed_settings(spark, {BUCKETS_SETTING: n_buckets}):
            table = KeyedTable(
                Output(spark, tmp_path), "state", STATE_SCHEMA, ["key"], ["version"]
            )
            table.upsert(
                make_state_df(spark, [(str(key), version, key) for key in range(100)])
            )
    assert len(list(tmp_path.glob("state/buckets=5/bucket=*/*.parquet"))) == 10
    assert spark.read.parquet(f"{tmp_path}/state").count() == 200
    result_df = table.lookup(make_state_df(spark, [("7", None, None)]))
    assert len(result_df.inputFiles()) == 2
    assert_rows_equal(result_df, [("7", 2, 7)])


def corrupt_row_groups(path, keys_to_preserve):
    """Corrupt the key column of each row group containing none of `keys_to_preserve`; return the intact row count."""
    parquet_file = pq.ParquetFile(path)
    content = bytearray(path.read_bytes())
    n_intact_rows = 0
    for group in range(parquet_file.num_row_groups):
        keys = parquet_file.read_row_group(group)["key"].to_pylist()
        chunk = parquet_file.metadata.row_group(group).column(0)
        if keys_to_preserve.isdisjoint(keys):
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            size = chunk.total_compressed_size
            content[start : start + size] = b"\xff" * size
        else:
            n_intact_rows += len(keys)
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()
    return n_intact_rows


def test_lookup_across_all_buckets_decodes_only_matching_row_groups(spark, tmp_path):
    with changed_settings(spark, {BUCKETS_SETTING: "2"}):
        table = KeyedTable(
            Output(spark, tmp_path), "state", STATE_SCHEMA, ["key"], ["version"]
        )
    for version, keys in enumerate([(0, 300_000), (5, 10), (1_000, 3_000)]):
        table.upsert(
            spark.range(*keys).selectExpr(
                "string(id) AS key", f"{version} AS version", "int(id) AS value"
            )
        )

    keys = {"7", "250000", *(f"new{n}" for n in range(200))}
    n_intact_rows = sum(
        corrupt_row_groups(path, keys) for path in tmp_path.glob("state/*/*/*.parquet")
    )
    assert n_intact_rows <= 2 * ROW_GROUP_ROWS + 5
    assert_rows_equal(
        table.lookup(make_state_df(spark, [(key, None, None) for key in keys])),
        [("7", 1, 7), ("250000", 0, 250_000)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


@pytest.mark.parametrize("n_wanted", [0, MAX_PROBES, MAX_PROBES + 1])
def test_lookup_matches_all_keys_including_null_with_and_without_probes(
    spark, table, n_wanted
):
    state_df = spark.range(2 * MAX_PROBES).selectExpr(
        "string(nullif(id, 0)) AS key", "1 AS version", "int(id) AS value"
    )
    table.upsert(state_df)
    result_df = table.lookup(state_df.filter(F.col("value") < n_wanted))
    assert_rows_equal(
        result_df, [(str(n) if n else None, 1, n) for n in range(n_wanted)]
    )


@pytest.mark.parametrize("max_probes, n_passes", [(1, 2), (100, 1)])
def test_lookup_rescans_keys_only_when_probes_miss_buckets(
    spark, tmp_path, monkeypatch, max_probes, n_passes
):
    with changed_settings(spark, {BUCKETS_SETTING: "4"}):
        table = KeyedTable(
            Output(spark, tmp_path), "state", STATE_SCHEMA, ["key"], ["version"]
        )
    rows = [(str(key), 1, key) for key in range(200)]
    table.upsert(keys_df := make_state_df(spark, rows))
    original_collect = type(keys_df).collect
    collect_calls = []
    monkeypatch.setattr("filewharf.sources.state.MAX_PROBES", max_probes)
    monkeypatch.setattr(
        type(keys_df),
        "collect",
        lambda df: collect_calls.append(df) or original_collect(df),
    )
    result_df = table.lookup(keys_df)
    assert len(collect_calls) == n_passes
    assert_rows_equal(result_df, rows)


def test_lookup_shuffles_each_side_once_and_keeps_keys_with_same_route_distinct(
    spark, tmp_path
):
    table = KeyedTable(
        Output(spark, tmp_path),
        "state",
        STATE_SCHEMA,
        ["key"],
        ["version"],
        route=[F.lower("key")],
    )
    table.upsert(
        make_state_df(
            spark,
            [
                (key, version, version)
                for key in ("a", "A", "b", "", None)
                for version in (1, 2, 2)
            ],
        )
    )
    result_df = table.lookup(
        make_state_df(spark, [(key, None, None) for key in ("a", "a", "", None)])
    )
    with written_plans(spark) as plans:
        result_df.write.format("noop").mode("append").save()
    assert plans[0].count("Exchange") == 2
    assert_rows_equal(result_df, [(key, 2, 2) for key in ("a", "A", "", None)])


def test_single_file_load_reads_only_matching_bucket(spark, make_tables, tmp_path):
    def run_load(batch_id, names, content):
        tables = make_tables(
            load_requests=[make_request_row(batch_id, batch_id, "/a")],
            listing_responses=[
                make_listing_row(batch_id, "/a", [file_entry(name) for name in names])
            ],
            download_responses=[
                make_response_row(batch_id, name, content) for name in names
            ],
        )
        loader.load(
            read_table(spark, tables, "load_requests"),
            RecordedHost.from_tables(spark, tables),
        )

    loader = Loader(Output(spark, tmp_path))
    run_load(1, [f"f{n}" for n in range(300)], b"old")
    keys_df = spark.createDataFrame([(f"{VOLUME_PATH}//pdf/f7",)], "dest_path STRING")
    (target_bucket_file,) = loader.receipts.lookup(keys_df).inputFiles()
    other_bucket_files = [
        path
        for path in tmp_path.glob("receipts/*/*/*.parquet")
        if not target_bucket_file.endswith(str(path))
    ]
    # Corrupt the other buckets so that reading any of them fails the test.
    for path in other_bucket_files:
        path.write_bytes(b"spoiled")

    for content in (b"new", b"changed within its run"):
        run_load(2, ["f7"], content)
        assert_rows_equal(
            loader.receipts.lookup(keys_df).select("action", "length"),
            [("replaced", len(content))],
        )
    assert (
        other_bucket_files
        and len(list(tmp_path.glob("receipts/*/*/*.parquet")))
        == len(other_bucket_files) + 3
    )


@pytest.mark.parametrize("n_requests", [0, 1, 20_001, 10**6, 10**10])
def test_total_receipt_reads_across_waves_scale_linearly_with_requests(n_requests):
    sizes = compute_wave_sizes(n_requests, 0, 20_000)
    completed_before_wave = [sum(sizes[:n]) for n in range(len(sizes))]
    assert (
        sum(sizes) == n_requests
        and sum(completed_before_wave) <= (WAVE_GROWTH_FACTOR + 1) * n_requests
    )
    assert all(
        size <= 1.5 * max(20_000, n / WAVE_GROWTH_FACTOR)
        for size, n in zip(sizes, completed_before_wave)
    )
