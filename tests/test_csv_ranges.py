"""Tests for CSV files split into byte ranges across tasks, using synthetic, deliberately malformed files."""

import random

import pytest
from pyspark.sql import functions as F

from filewharf.operators.csv_files import quarantined_records, split_records
from filewharf.operators.csv_ranges import read_parts
from filewharf.plans.csv_tables import csv_rejects, load_csv, load_csv_folders
from filewharf.sources.files import list_files
from filewharf.sources.output import Output
from tests.support.brute_force import (
    ORDER_HEADER,
    validate_orders,
    list_volume_files,
    parse_csv,
)
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("range_bytes", [1, 7, 40])
def test_splitting_at_any_byte_offset_matches_sequential_parse(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    tokens = [
        b'"',
        b'"',
        b'""',
        b",",
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b".",
        "é".encode(),
        "表".encode(),
    ]
    contents = [b"".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(150)]
    contents += [b"\xef\xbb\xbf" + content for content in contents[:20]]
    contents += [content + b"\x95\x5c" for content in contents[:20]] + [
        b'\x81"' + content for content in contents[:20]
    ]
    contents += [
        b"",
        b"a header and no line break" * 3,
        b'h\n"' + b"never closed\n" * 9,
        b"h\n\xef\xbb\xbfa\n" * 9,
    ]
    for file_no, content in enumerate(contents):
        (tmp_path / str(file_no)).write_bytes(content)

    records_df = split_records(
        read_parts(list_files(spark, tmp_path), tmp_path, "path", range_bytes)
    )
    actual = {}
    for row in records_df.orderBy("path", "record_no").collect():
        header, file_records = actual.setdefault(row.path, (row.raw, []))
        file_records += [(row.fields, row.is_closed)] if row.record_no else []
        assert (row.header, row.record_no) == (header, len(file_records))
    assert actual == {
        f"/{file_no}": parse_csv(content) for file_no, content in enumerate(contents)
    }


def test_table_files_split_into_ranges_match_reference_records_and_rejects(
    spark, awkward_tables
):
    expected_per_file = [
        validate_orders(file) for file in list_volume_files(awkward_tables, "csv")
    ]
    loaded_df = load_csv(spark, awkward_tables, range_bytes=100)
    assert dict(loaded_df.dtypes)["record_no"] == "int"
    assert_rows_equal(
        loaded_df, [row for accepted, _ in expected_per_file for row in accepted]
    )
    assert_rows_equal(
        csv_rejects(spark, awkward_tables, range_bytes=100),
        [row for _, rejected in expected_per_file for row in rejected],
    )


def test_large_file_on_storage_is_parsed_by_multiple_tasks(spark, tmp_path):
    def make_record(n):
        return f'{n},{"x" if n % 1000 == 0 else 1},品,"{n},1,looks,like,""a"",\r\nrecord\n",2,3.50,2024-05-24\r\n'

    file = {
        "path": "/Volumes/a/b/c/csv/big",
        "content": f"{ORDER_HEADER}\n{''.join(map(make_record, range(9_000)))}",
    }
    file["content"] = file["content"].encode("cp932")
    for path in (file["path"], "/Volumes/a/b/c/pdf/big", "/Volumes/other/b/c/csv/big"):
        (tmp_path / f"root{path}").parent.mkdir(parents=True)
        (tmp_path / f"root{path}").write_bytes(file["content"])

    loaded_df = load_csv_folders(
        spark, tmp_path / "root", tmp_path / "out", "/Volumes/a", range_bytes=20_000
    )
    accepted, rejected = validate_orders(file)
    assert_rows_equal(loaded_df, accepted)
    records_df = Output(spark, tmp_path / "out").table("order_records").read()
    assert_rows_equal(quarantined_records(records_df, "path").drop("raw"), rejected)
    task_counts_df = loaded_df.groupBy(F.input_file_name()).count()
    assert task_counts_df.agg(F.max("count")).first()[0] < len(accepted) / 2
