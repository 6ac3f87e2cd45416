"""Tests that plan size and concurrency stay bounded for jobs that process many tables."""

import threading
import time

import pytest

from filewharf.operators import csv_files
from filewharf.plans.csv_upload import upload_csv_tables
from filewharf.plans.workspace_tables import build_workspace_tables
from filewharf.sources.many import (
    MAX_CONCURRENT_CALLS,
    TABLES_PER_PLAN,
    for_each_row,
    union_tables,
)
from tests.support.compare import assert_rows_equal
from tests.support.documents import build_jpeg
from tests.support.tables import make_volume_file_row, make_workspace_row


def count_plan_nodes(df):
    return len(df._jdf.queryExecution().optimizedPlan().treeString().splitlines())


def test_for_each_row_limits_concurrency_and_stops_on_error(spark):
    active_ids = set()
    concurrency_by_id = {}
    lock = threading.Lock()

    def process_row(row):
        with lock:
            active_ids.add(row.id)
            concurrency_by_id[row.id] = len(active_ids)
        time.sleep(0.2)
        active_ids.remove(row.id)
        if row.id == 50:
            raise KeyError(row.id)

    with pytest.raises(KeyError):
        for_each_row(spark.range(1_000, numPartitions=3), process_row)
    assert 1 < max(concurrency_by_id.values()) <= MAX_CONCURRENT_CALLS
    assert (
        set(range(51))
        <= set(concurrency_by_id)
        <= set(range(51 + 2 * MAX_CONCURRENT_CALLS))
    )


@pytest.mark.parametrize("n_tables", [0, 2 * TABLES_PER_PLAN + 1])
def test_union_tables_preserves_all_rows(spark, n_tables):
    union_df = union_tables(
        spark.range(n_tables), lambda row: spark.range(0, row.id, 1, 1), "id INT"
    )
    assert_rows_equal(union_df, [(n,) for size in range(n_tables) for n in range(size)])
    assert count_plan_nodes(union_df) == 1


def test_upload_plan_size_is_independent_of_header_count(spark, make_tables):
    plan_sizes = set()
    for n_headers in (2, TABLES_PER_PLAN + 2):
        files = [
            make_volume_file_row(f"csv/{n}.csv", f"column {n}\n{n}".encode())
            for n in range(n_headers)
        ]
        cells_df = upload_csv_tables(spark, make_tables(volume_files=files))
        assert_rows_equal(
            cells_df.select("column_name", "bigint_value"),
            [(f"column {n}", n) for n in range(n_headers)],
        )
        plan_sizes.add(count_plan_nodes(cells_df))
    assert len(plan_sizes) == 1


def test_upload_decodes_each_file_once(spark, make_tables, tmp_path, monkeypatch):
    def decode_and_log(content, encoding):
        with open(tmp_path / "calls", "a") as log_file:
            print(content.hex(), file=log_file)
        return content.decode(encoding)

    monkeypatch.setattr(csv_files, "decoded_text", decode_and_log)
    contents = [f"品\n{n}".encode("cp932") for n in range(3)]
    files = [
        make_volume_file_row(f"csv/{n}.csv", content)
        for n, content in enumerate(contents)
    ]
    assert upload_csv_tables(spark, make_tables(volume_files=files)).count() == 3
    assert sorted((tmp_path / "calls").read_text().split()) == [
        content.hex() for content in contents
    ]


def test_workspace_tables_plan_size_is_independent_of_schema_count(spark, make_tables):
    plan_sizes = set()
    for n_schemas in (2, TABLES_PER_PLAN + 2):
        volumes = [f"many{n_schemas}/s{n}/v" for n in range(n_schemas)]
        tables = make_tables(
            workspaces=[
                make_workspace_row(n, volume) for n, volume in enumerate(volumes)
            ],
            volume_files=[
                make_volume_file_row(
                    "", build_jpeg(1, 1, 3), path=f"/Volumes/{volume}/image/f"
                )
                for volume in volumes
            ],
        )
        result_df = build_workspace_tables(spark, tables)
        assert_rows_equal(
            result_df.select("schema_name", "n_rows"),
            [(f"s{n}", 1) for n in range(n_schemas)],
        )
        plan_sizes.add(count_plan_nodes(result_df))
    assert len(plan_sizes) == 1
