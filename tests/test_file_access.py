"""Tests for file listing, lazy content reads and cleanup after killed tasks."""

import os
import signal

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from filewharf.operators.pdfs import read_pdfs
from filewharf.plans.volumes import write_stored_files, take_stock
from filewharf.plans.volumes_sql import INVENTORY_BY_FOLDER
from filewharf.sources.files import list_files, put_files, read_files, scan_volumes
from filewharf.sources.filesystem import CHUNK_BYTES, STAGING_PREFIX
from filewharf.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    read_files_recursively,
)
from tests.support.documents import build_pdf
from tests.support.tables import BASE_TIME


def write_files(root, contents):
    for path, content in contents.items():
        (root / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (root / path[1:]).write_bytes(content)
        os.utime(root / path[1:], (0, BASE_TIME.timestamp()))


def test_scan_opens_only_files_whose_content_is_queried(spark, tmp_path, capsys):
    contents = {
        "/v/pdf/a.pdf": build_pdf("a"),
        "/v/pdf/b.pdf": b"bb",
        "/v/image/c.png": b"c" * 5_000,
    }
    write_files(
        tmp_path,
        {
            **contents,
            "/v/pdf/empty": b"",
            "/v/csv/d": b"d",
            f"/{STAGING_PREFIX}1/pdf/e": b"e",
        },
    )
    scanned_df = scan_volumes(spark, tmp_path, ["pdf", "image"])
    # Delete these files after listing so that any attempt to open them fails.
    for name in ("pdf/b.pdf", "image/c.png"):
        (tmp_path / "v" / name).unlink()

    assert_rows_equal(
        scanned_df.select("path", "length", "modified_at"),
        [(path, len(c), BASE_TIME) for path, c in contents.items()],
    )
    filtered_df = scanned_df.filter("length > 2 AND kind = 'pdf'")
    assert_rows_equal(filtered_df.select("content"), [(build_pdf("a"),)])
    assert_rows_equal(
        read_pdfs(scanned_df).filter("file_name = 'a.pdf'").select(F.get("pages", 0)),
        [("a",)],
    )
    read_pdfs(filtered_df).filter("error IS NULL").explain()
    assert capsys.readouterr().out.count("read_batches(") == 1
    with pytest.raises(Exception, match="FileNotFoundError"):
        scanned_df.select("content").collect()


def test_contents_exceeding_batch_size_stay_aligned_with_rows(spark, tmp_path):
    write_files(
        tmp_path,
        {f"/{n}": str(n).encode() * (n % 2 * 12_000_000 + 1) for n in range(8)},
    )
    files_df = read_files(list_files(spark, tmp_path).coalesce(1), tmp_path, "path")
    actual_df = files_df.selectExpr(
        "path", "octet_length(content) = length", "string(substr(content, -1))"
    )
    assert_rows_equal(actual_df, [(f"/{n}", True, str(n)) for n in range(8)])


def test_large_folder_listing_distributes_stat_calls_across_tasks(spark, tmp_path):
    contents = {f"/v/pdf/{n}": b"x" * (n % 7) for n in range(2_000)} | {
        "/v/pdf/deeper/a": b"a",
        "/v/csv/b": b"bb",
    }
    write_files(tmp_path, contents)
    # Dangling symlinks simulate files deleted between the listing and the stat call.
    for n in range(200):
        (tmp_path / f"v/pdf/gone{n}").symlink_to(tmp_path / "nothing")

    listing_df = list_files(spark, tmp_path, entries_per_task=100)
    assert_rows_equal(
        listing_df,
        [(path, len(content), BASE_TIME) for path, content in contents.items()],
    )
    # Each task writes its results to a separate file, so the file name identifies the task.
    assert (
        listing_df.select(F.input_file_name().alias("task"))
        .groupBy("task")
        .count()
        .filter("count > 500")
        .isEmpty()
    )
    assert (
        list_files(spark, tmp_path, entries_per_task=100, kinds=["pdf"]).count()
        == 2_000
    )


def test_storage_inventory_matches_source_table(spark, tables, tmp_path):
    write_stored_files(read_table(spark, tables, "volume_files"), tmp_path)
    assert_matches_sql(take_stock(spark, tmp_path), INVENTORY_BY_FOLDER, tables)
    assert take_stock(spark, tmp_path, below="/absent").isEmpty()


@pytest.mark.parametrize(
    "n_kills", [1, 2], ids=["the task is repeated", "the job fails"]
)
def test_task_killed_mid_write_leaves_no_corrupt_or_temporary_files(
    spark, tmp_path, n_kills
):
    root = tmp_path / "root"
    partial_sizes_file = tmp_path / "half-written"
    contents = {"/v/a": b"a", "/v/large": b"x" * (3 * CHUNK_BYTES), "/w/z": b"z"}
    write_files(root, {"/v/large": b"old"})

    def make_crashing_opener():
        class CrashingReader(pa.BufferReader):
            def read(self, size):
                if (
                    self.tell() == 2 * CHUNK_BYTES
                    and TaskContext.get().attemptNumber() < n_kills
                ):
                    partial_sizes_file.write_text(
                        str([path.stat().st_size for path in root.rglob("*.partial")])
                    )
                    os.kill(os.getpid(), signal.SIGKILL)
                return super().read(size)

        return CrashingReader

    files_df = spark.createDataFrame(
        pa.table({"path": list(contents), "content": list(contents.values())})
    ).coalesce(1)
    if n_kills == 1:
        assert_rows_equal(
            put_files(files_df, root, "path", "content", make_crashing_opener),
            [(path,) for path in contents],
        )
    else:
        with pytest.raises(
            Exception, match="exited unexpectedly|Connection reset|Broken pipe"
        ):
            put_files(files_df, root, "path", "content", make_crashing_opener)
    assert partial_sizes_file.read_text() == str([2 * CHUNK_BYTES] * n_kills)
    assert read_files_recursively(root) == (
        contents if n_kills == 1 else {"/v/a": b"a", "/v/large": b"old"}
    )
    assert not list(root.glob(".*"))
