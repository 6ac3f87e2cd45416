from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

from filewharf.functions.values import INT, TEXT
from filewharf.operators.csv_files import (
    CsvLayout,
    accepted_records,
    quarantined_records,
)
from filewharf.plans.csv_tables import (
    csv_rejects,
    infer_csv_schemas,
    keyless_records_table,
    load_csv,
    merge_csv_rows,
)
from filewharf.plans.csv_upload import upload_csv_tables
from filewharf.sources.output import Output
from filewharf.streaming.csv_records import stream_load_csv
from tests.support import brute_force
from tests.support.brute_force import ORDER_HEADER, validate_orders, list_volume_files
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_volume_file_row

FEBRUARY_START = datetime(2025, 2, 1, tzinfo=timezone.utc)


def test_accepted_records_match_reference_parser(spark, tables):
    assert_rows_equal(
        load_csv(spark, tables),
        [
            row
            for file in list_volume_files(tables, "csv")
            for row in validate_orders(file)[0]
        ],
    )


def test_rejects_match_reference_parser(spark, tables):
    assert_rows_equal(
        csv_rejects(spark, tables),
        [
            row
            for file in list_volume_files(tables, "csv")
            for row in validate_orders(file)[1]
        ],
    )


def test_inferred_types_match_reference(spark, tables):
    files_by_header = defaultdict(list)
    for file in list_volume_files(tables, "csv"):
        header, records = brute_force.parse_csv(file["content"])
        if header and file["path"].lower().endswith(".csv"):
            files_by_header[header].append(
                [
                    fields
                    for fields, is_closed in records
                    if is_closed and len(fields) == header.count(",") + 1
                ]
            )

    expected = []
    parsers = {
        "bigint": brute_force.integer,
        "decimal": brute_force.money,
        "date": brute_force.day,
    }
    for header, files in files_by_header.items():
        for index, name in enumerate(header.split(",")):
            cells = [fields[index] for records in files for fields in records]
            values = [cell for cell in cells if cell]
            parse_counts = {
                dtype: sum(parse(value) is not None for value in values)
                for dtype, parse in parsers.items()
            }
            inferred_type = next(
                (
                    dtype
                    for dtype, n in parse_counts.items()
                    if values and n * 20 >= len(values) * 19
                ),
                "string",
            )
            expected.append(
                (
                    header,
                    index + 1,
                    name,
                    len(files),
                    len(values),
                    cells.count(""),
                    inferred_type,
                )
            )
    assert_rows_equal(infer_csv_schemas(spark, tables), expected)


def test_merge_keeps_latest_record_and_is_idempotent(spark, tables, tmp_path):
    expected = []
    for history in brute_force.build_order_line_history(tables).values():
        (first_at, _), (last_at, (path, _, *values)) = history[0], history[-1]
        expected.append(
            (
                *values,
                path,
                (
                    "kept"
                    if last_at < FEBRUARY_START
                    else "updated" if first_at < FEBRUARY_START else "inserted"
                ),
            )
        )
    assert_rows_equal(merge_csv_rows(spark, tables, tmp_path), expected)
    assert_rows_equal(merge_csv_rows(spark, tables, tmp_path), expected)

    accepted = [
        row
        for file in list_volume_files(tables, "csv")
        for row in validate_orders(file)[0]
    ]
    null_key_df = (
        keyless_records_table(Output(spark, tmp_path))
        .read()
        .select("path", "record_no")
    )
    assert_rows_equal(null_key_df, [row[:2] for row in accepted if None in row[2:4]])


def test_streaming_control_totals_match_reference(spark, tables):
    totals_by_day = defaultdict(lambda: [0, 0, 0, 0])
    for file in list_volume_files(tables, "csv"):
        if brute_force.parse_csv(file["content"])[0] == ORDER_HEADER:
            accepted, rejected = validate_orders(file)
            metrics = (
                1,
                len(accepted),
                len(rejected),
                sum((row[6] or 0) * (row[7] or 0) for row in accepted),
            )
            day = file["modified_at"].date()
            totals_by_day[day] = [
                total + value for total, value in zip(totals_by_day[day], metrics)
            ]
    assert_rows_equal(
        stream_load_csv(spark, tables),
        [(day, *metrics) for day, metrics in totals_by_day.items()],
    )


def test_quarantine_preserves_raw_text(spark, make_tables, tmp_path):
    # Two synthetic files: one in Windows-31J with a valid, an invalid and an unterminated record,
    # and one with a different header.
    text = f'{ORDER_HEADER}\r\n1,2,①,"東京\r\n表",3,4.5,2024-05-24\r\n\r\n1,x,,,,,\r\n1,"open\r\nto the end'
    files = [
        make_volume_file_row("csv/orders", text.encode("cp932")),
        make_volume_file_row("csv/other.csv", b"id,name\n1,a\n"),
    ]
    loaded_df = load_csv(spark, make_tables(volume_files=files), tmp_path)

    assert collect_rows(loaded_df.drop("path")) == [
        (1, 1, 2, "①", "東京\r\n表", 3, Decimal("4.50"), date(2024, 5, 24))
    ]
    assert_rows_equal(
        quarantined_records(Output(spark, tmp_path).table("order_records").read()),
        [
            (2, "value", "line_no", "x", "1,x,,,,,"),
            (3, "shape", None, None, '1,"open\r\nto the end'),
            (0, "header", None, None, "id,name"),
        ],
    )


def test_custom_layout_parses_long_fields_and_records_without_truncation(spark):
    note = 'a"\n,\r' * 100_000
    content = 'id,note\n1,"' + note.replace('"', '""') + '"\n' + '"",' * 100_000
    validated_df = CsvLayout({"id": INT, "note": TEXT}).check(
        spark.createDataFrame([(content.encode(),)], "content BINARY")
    )
    assert collect_rows(accepted_records(validated_df)) == [(1, 1, note)]
    assert collect_rows(
        quarantined_records(validated_df).select("record_no", "reason")
    ) == [(2, "shape")]


def test_undefined_windows_31j_bytes_decode_to_replacement_characters(
    spark, make_tables
):
    content = f"{ORDER_HEADER}\n1,1,品".encode("cp932") + b"\x80\xa0\xfd\xfe\xff,,,,"
    loaded_df = load_csv(
        spark, make_tables(volume_files=[make_volume_file_row("csv/a", content)])
    )
    assert_rows_equal(loaded_df.select("product"), [("品" + "\ufffd" * 5,)])


def test_uploaded_tables_contain_each_valid_record_exactly_once(
    spark, tables, tmp_path
):
    inferred_types = {
        (row.header, row.column_no): row.inferred_type
        for row in infer_csv_schemas(spark, tables).collect()
    }
    parsers = {
        "bigint": brute_force.integer,
        "decimal": brute_force.money,
        "date": brute_force.day,
        "string": str,
    }
    non_csv_signatures = (
        b"%pdf-",
        b"\x89png",
        b"\xff\xd8\xff",
        b"<!doctype html",
        b"<html",
    )
    expected, n_rejected = [], 0
    for file in list_volume_files(tables, "csv"):
        header, records = brute_force.parse_csv(file["content"])
        if (
            not header
            or not file["path"].lower().endswith(".csv")
            or file["content"].lower().startswith(non_csv_signatures)
        ):
            continue
        columns = [
            (column_no, name, inferred_types[header, column_no])
            for column_no, name in enumerate(header.split(","), 1)
        ]
        for record_no, (fields, is_closed) in enumerate(records, 1):
            values = [
                parsers[column[2]](text) if text else None
                for column, text in zip(columns, fields)
            ]
            if (
                not is_closed
                or len(fields) != len(columns)
                or values.count(None) != fields.count("")
            ):
                n_rejected += 1
                continue
            for column, value in zip(columns, values):
                typed_values = (
                    value if dtype == column[2] else None for dtype in parsers
                )
                expected.append((file["path"], record_no, *column, *typed_values))
    assert_rows_equal(upload_csv_tables(spark, tables, tmp_path), expected)
    assert (
        Output(spark, tmp_path)
        .table("records")
        .read()
        .filter("raw IS NOT NULL")
        .count()
        == n_rejected
    )


def test_upload_keeps_all_columns_of_irregular_headers_and_is_idempotent(
    spark, make_tables, tmp_path
):
    contents = [
        "a,a,,品,path\n1,x,,2.5,2024-02-29",
        "A,a,,品,path\nx,1,,,",
        "only a header",
        "<html>\nx",
    ]
    tables = make_tables(
        volume_files=[
            make_volume_file_row(f"csv/{n}.CSV", content.encode())
            for n, content in enumerate(contents)
        ]
    )
    for _ in range(2):
        cells_df = upload_csv_tables(
            spark, tables, tmp_path, schema="sheets", catalog="office"
        )
        assert cells_df.count() == 10
    assert len(spark.catalog.listTables("office__sheets")) == 3
    column_metadata_df = Output(spark, tmp_path).table("uploaded_columns").read()
    columns = (
        column_metadata_df.filter("header LIKE 'a,%'").orderBy("column_no").collect()
    )
    uploaded_df = spark.table(f"office__sheets.{columns[0].table_name}").select(
        [column.stored_name for column in columns]
    )
    assert_rows_equal(uploaded_df, [(1, "x", None, Decimal("2.5"), date(2024, 2, 29))])
