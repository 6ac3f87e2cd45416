from decimal import Decimal

import pytest

from filewharf.plans.ingest_steps_sql import WITH_LATEST_DOWNLOADS
from filewharf.plans.workspace_tables import (
    build_workspace_tables,
    read_workspace_table,
)
from filewharf.plans.workspaces_sql import DOCUMENT_FOLDER_STATES
from filewharf.sources.output import Output
from tests.support.brute_force import (
    ORDER_HEADER,
    validate_orders,
    extract_order_fields,
    parse_pdf,
)
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.documents import build_jpeg, build_pdf
from tests.support.plans import written_plans
from tests.support.tables import (
    file_entry,
    make_listing_row,
    read_rows,
    make_request_row,
    make_response_row,
    make_volume_file_row,
)


def compute_reference_summary(path, content):
    """Return the expected target table name, row count and amount for a file."""
    kind = path.split("/")[-2]
    if kind == "csv":
        records, _ = validate_orders({"path": path, "content": content})
        amounts = [
            record[6] * record[7] for record in records if None not in record[6:8]
        ]
        return "order_lines", len(records), sum(amounts) if amounts else None
    if kind == "pdf":
        pages, error = parse_pdf(content)
        return (
            "pdf_documents",
            int(not error),
            None if error else extract_order_fields(pages)[-1],
        )
    return "images", int(content.endswith((b"\xff\xd9", b"\xaeB`\x82"))), None


def test_sample_workspaces_match_reference_implementation(spark, sample_tables):
    folders = set(
        run_sql(DOCUMENT_FOLDER_STATES, sample_tables)["folder_path"].to_pylist()
    )
    files = {
        file["path"]: (None, file["content"])
        for file in read_rows(sample_tables, "volume_files")
    }
    latest_downloads = run_sql(
        f"{WITH_LATEST_DOWNLOADS} SELECT dest_path, batch_id, content FROM winners",
        sample_tables,
    )
    files |= {path: version for path, *version in collect_rows(latest_downloads)}
    expected = [
        (
            path,
            *path.split("/")[2:4],
            batch_id,
            *compute_reference_summary(path, content),
        )
        for path, (batch_id, content) in files.items()
        if path.rpartition("/")[0] in folders
    ]
    columns = [
        "path",
        "catalog_name",
        "schema_name",
        "batch_id",
        "table_name",
        "n_rows",
        "amount",
    ]
    assert_rows_equal(
        build_workspace_tables(spark, sample_tables).select(columns), expected
    )


def test_tables_are_scoped_by_catalog_and_schema_and_rerun_is_idempotent(
    spark, make_tables, tmp_path
):
    volumes = [
        "shop/Sales/a",
        "shop/Sales/a",
        "shop/sales/b",
        "depot/sales/a",
        "shop/bad name/a",
    ]
    names = [volume.split("/") for volume in volumes]
    columns = ["workspace_id", "catalog_name", "schema_name", "volume_name", "workload"]
    volume_a = "/Volumes/shop/Sales/a"
    volume_b = "/Volumes/shop/sales/b"
    existing_files = {
        f"{volume_a}/csv/f": f"{ORDER_HEADER}\n1,1,,,9,9,".encode(),
        f"{volume_a}/pdf/deeper/f": build_pdf("Total: 1.00"),
        f"{volume_a}/pdf/{'n' * 300}": build_pdf("Total: 2.00"),
        f"{volume_b}/pdf/f": build_pdf("Total: 3.00"),
        f"{volume_b}/image/f": build_jpeg(1, 1, 3),
        f"{volume_b}/image/empty": b"",
    }
    tables = make_tables(
        workspaces=[
            dict(zip(columns, (n, *row, "documents"))) for n, row in enumerate(names)
        ],
        volume_files=[
            make_volume_file_row("", content, path=path)
            for path, content in existing_files.items()
        ],
        load_requests=[
            make_request_row(1, 7, "/a", volume_path=volume_a, kind="csv"),
            make_request_row(2, 7, "/a"),
        ],
        listing_responses=[make_listing_row(7, "/a", [file_entry("f")])],
        download_responses=[
            make_response_row(
                7, "f", f"{ORDER_HEADER}\n1,1,,,2,1.25,\n1,2,,,,4,\nbad".encode()
            )
        ],
    )
    for _ in range(2):
        assert_rows_equal(
            build_workspace_tables(spark, tables, tmp_path),
            [
                (
                    f"{volume_a}/csv/f",
                    "shop",
                    "Sales",
                    "order_lines",
                    7,
                    2,
                    Decimal("2.50"),
                ),
                (
                    f"{volume_a}/pdf/{'n' * 300}",
                    "shop",
                    "Sales",
                    "pdf_documents",
                    None,
                    1,
                    Decimal(2),
                ),
                (
                    f"{volume_b}/pdf/f",
                    "shop",
                    "sales",
                    "pdf_documents",
                    None,
                    1,
                    Decimal(3),
                ),
                (f"{volume_b}/image/f", "shop", "sales", "images", None, 1, None),
                (f"{volume_b}/image/empty", "shop", "sales", "images", None, 0, None),
            ],
        )
    assert [
        read_workspace_table(spark, name, "sales", "pdf_documents").count()
        for name in ("shop", "depot")
    ] == [2, 0]
    quarantine_tables = [
        "rejected_workspaces",
        "other_requests",
        "csv_rejects",
        "unusable_files",
    ]
    assert [
        Output(spark, tmp_path).table(name).read().count() for name in quarantine_tables
    ] == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "name, n_content_joins",
    [("f", 0), ("n" * 300, 1)],
    ids=["on disk", "only in the table"],
)
def test_duplicate_and_null_inputs_are_joined_once_and_yield_one_row_per_file(
    spark, make_tables, tmp_path, name, n_content_joins
):
    volume = "/Volumes/once/s/v"
    workspace = dict(
        workspace_id=1,
        catalog_name="once",
        schema_name="s",
        volume_name="v",
        workload="documents",
    )
    existing_files = {
        f"{volume}/csv/{name}": f"{ORDER_HEADER}\n1,1,,,2,3,\n1,2,,,1,4,".encode(),
        f"{volume}/pdf/{name}": b"",
    }
    request = make_request_row(1, 7, "/a", volume_path=volume, kind="image")
    tables = make_tables(
        workspaces=[
            workspace,
            workspace,
            {**workspace, "workspace_id": 2, "schema_name": None},
        ],
        volume_files=[
            make_volume_file_row("", content, path=path)
            for path, content in existing_files.items()
        ],
        load_requests=[
            request,
            request,
            {**request, "request_id": 2, "volume_path": None},
            {**request, "request_id": 3, "kind": None},
        ],
        listing_responses=[make_listing_row(7, "/a", [file_entry("f")])],
        download_responses=[make_response_row(7, "f", build_jpeg(1, 1, 3))],
    )
    with written_plans(spark) as plans:
        result_df = build_workspace_tables(spark, tables, tmp_path)

    assert_rows_equal(
        result_df.select("path", "n_rows", "amount"),
        [
            (f"{volume}/csv/{name}", 2, Decimal(10)),
            (f"{volume}/pdf/{name}", 0, None),
            (f"{volume}/image/f", 1, None),
        ],
    )
    output = Output(spark, tmp_path)
    assert_rows_equal(
        output.table("other_requests").read().select("request_id"), [(2,), (3,)]
    )
    assert_rows_equal(
        output.table("downloads").read().select("request_id"), [(1,), (1,)]
    )
    assert sum("Join [volume_path" in plan for plan in plans) == 1
    assert sum("Join [path" in plan for plan in plans) == n_content_joins
    assert (
        spark.read.parquet(
            *(path for path in result_df.inputFiles() if "/gathered-" in path)
        ).count()
        == 2
    )
