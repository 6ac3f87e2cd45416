"""Tests for file I/O, output tables, catalog tables, and workspace and export directories."""

import json
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from filewharf.operators.splits import read_splits, assign_split, write_splits
from filewharf.plans.datasets import export_splits
from filewharf.plans.volumes import save_table
from filewharf.plans.workspaces import setup_document_volumes
from filewharf.session import materialize, scratch_space, get_shared_folder
from filewharf.sources import catalog
from filewharf.sources.files import list_files, read_files, write_files
from filewharf.sources.filesystem import (
    list_directory,
    exists,
    map_files,
    write_atomically,
)
from filewharf.sources.output import Output
from tests.support.compare import assert_rows_equal, read_files_recursively
from tests.support.tables import BASE_TIME


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key STRING, value INT").coalesce(1)


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_files_with_special_names_round_trip(spark, tmp_path, entries_per_task):
    names = [
        "/empty",
        "/.hidden",
        "/_b/c/d/e",
        "/_b/x.gz",
        "/a:b/c:d?e",
        "/[1]{2}*/%41 +",
        "/日本語/" + "n" * 255,
    ]
    contents = {name: name.encode()[6:] * 3 for name in names}
    written_df = write_files(
        spark.createDataFrame(list(contents.items()), "path STRING, content BINARY"),
        tmp_path,
        "path",
    )
    assert_rows_equal(written_df, [(name,) for name in names])
    assert read_files_recursively(tmp_path) == contents

    read_df = read_files(
        list_files(spark, tmp_path, entries_per_task), tmp_path, "path"
    )
    assert_rows_equal(
        read_df.drop("modified_at"),
        [(name, len(content), content) for name, content in contents.items()],
    )


def test_small_directory_tree_is_listed_in_parallel(spark, tmp_path):
    for i in range(2 * spark.sparkContext.defaultParallelism + 20):
        (tmp_path / f"Volumes/{i}/pdf").mkdir(parents=True)
        (tmp_path / f"Volumes/{i}/pdf/file").touch()
    assert (
        list_files(spark, tmp_path).select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_space():
        inner_files = materialize(outer_df).inputFiles()
        assert all(map(exists, inner_files))
    assert not any(map(exists, inner_files)) and outer_df.count() == 1


def test_file_helpers_support_unmounted_filesystem(tmp_path):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    names = [f"file{n}" for n in range(40)]
    filesystem.create_dir("a/b")

    def write_file(name):
        write_atomically(filesystem, f"a/{name}", [name.encode(), b"!"])
        return name

    assert list(map_files(filesystem, write_file, names)) == names
    expected = {("b", True, None), *((name, False, len(name) + 1) for name in names)}
    assert {entry[:3] for entry in list_directory(filesystem, "a")} == expected
    assert list(list_directory(filesystem, "absent")) == []
    assert read_files_recursively(tmp_path) == {
        f"/a/{name}": f"{name}!".encode() for name in names
    }


def test_interrupted_atomic_write_preserves_existing_file(tmp_path):
    def failing_chunks():
        yield b"new"
        assert (tmp_path / "file").read_bytes() == b"old"
        raise ConnectionResetError

    (tmp_path / "file").write_bytes(b"old")
    with pytest.raises(ConnectionResetError):
        write_atomically(fs.LocalFileSystem(), f"{tmp_path}/file", failing_chunks())
    assert read_files_recursively(tmp_path) == {"/file": b"old"}


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("/a/../../out", b"x")], "path STRING, content BINARY"
    )
    with pytest.raises(Exception, match="does not stay below the storage root"):
        write_files(files_df, tmp_path / "root", "path").collect()
    assert read_files_recursively(tmp_path) == {}


def test_table_appends_are_idempotent_and_recover_from_failed_write(spark, tmp_path):
    table = Output(spark, tmp_path).table("pairs", partition_by=["key"])
    assert not table.exists()
    table.write(make_key_value_df(spark, ("01", 1)), "first")
    assert_rows_equal(
        table.write(make_key_value_df(spark, ("01", 9)), "first"), [("01", 1)]
    )
    table.write(make_key_value_df(spark), "empty")
    with pytest.raises(Exception, match="lost"):
        table.write(
            make_key_value_df(spark, ("b", 2)).withColumn(
                "value", F.raise_error("lost").cast("int")
            ),
            "second",
        )
    assert_rows_equal(table.read(), [("01", 1)])

    table.write(make_key_value_df(spark, ("b", 2)), "second")
    table.write(table.read().withColumn("value", -F.col("value")))
    assert_rows_equal(table.read(), [("01", -1), ("b", -2)])


def test_replace_partition_leaves_other_partitions_unchanged(spark, tmp_path):
    table = f"{catalog.ensure_output_schema(Output(spark, tmp_path), None)}.pairs"
    catalog.save_table(
        make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)),
        table,
        partition_by="key",
    )
    files_before = read_files_recursively(tmp_path / "warehouse/pairs/key=a")
    for key in ("b", "c"):
        catalog.replace_partition(
            make_key_value_df(spark, ("a", 2), ("b", 2)), table, "key", key
        )
    assert_rows_equal(spark.table(table).select("key", "value"), [("a", 1), ("b", 2)])
    assert (
        files_before
        and read_files_recursively(tmp_path / "warehouse/pairs/key=a") == files_before
    )


def test_setup_is_idempotent_and_skips_rejected_workspaces(
    spark, make_tables, tmp_path
):
    names = [
        ("lab", "Papers", "inbox"),
        ("lab", "Papers", "inbox"),
        ("lab", "evil", "../up"),
        ("lab", "a`; DROP", "v"),
    ]
    columns = ["workspace_id", "catalog_name", "schema_name", "volume_name", "workload"]
    tables = make_tables(
        workspaces=[
            dict(zip(columns, (n, *row, "documents"))) for n, row in enumerate(names)
        ]
    )
    root = tmp_path / "team's root"
    setup_document_volumes(spark, tables, root=root)
    volume = root / "Volumes/lab/Papers/inbox"
    assert sorted(root.glob("Volumes/*/*/*/*")) == [
        volume / "csv",
        volume / "image",
        volume / "pdf",
    ]
    assert [schema.name for schema in spark.catalog.listDatabases("lab*")] == [
        "lab__papers"
    ]

    (volume / "pdf/draft").write_bytes(b"mine")
    spark.range(3).write.saveAsTable("lab__papers.numbers")
    setup_document_volumes(spark, tables, root=root)
    assert read_files_recursively(volume) == {"/pdf/draft": b"mine"}
    assert spark.table("lab__papers.numbers").count() == 3

    save_table(spark, tables, schema="Papers", catalog="lab")
    assert (root / "Tables/lab/Papers/files").is_dir()


def test_workspace_schema_names_do_not_collide(spark):
    names = ["a", "b", "a_", "_b", "a__b", "b__a", "_", "__", "spark_catalog"]
    assert (
        len(
            {
                catalog.workspace_schema(spark, catalog_name, schema_name)
                for catalog_name in names
                for schema_name in names
            }
        )
        == len(names) ** 2
    )


def test_export_overwrites_previous_export_and_keeps_empty_split_directory(
    spark, awkward_tables, make_tables, tmp_path
):
    export_splits(spark, awkward_tables, tmp_path)
    exported_df = export_splits(
        spark,
        make_tables(text_examples=[{"example_id": -1, "created_at": BASE_TIME}]),
        tmp_path,
    )
    assert_rows_equal(exported_df.select("example_id", "split"), [(-1, "train")])
    assert (tmp_path / "eval").is_dir()
    assert json.loads((tmp_path / "split_counts.json").read_text()) == {
        "train": 1,
        "eval": 0,
    }


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "eval").mkdir()
    (tmp_path / "eval/part-1 draft.jsonl").write_bytes(b"mine")
    with pytest.raises(FileExistsError, match="draft"):
        write_splits(spark.range(9).withColumn("split", assign_split("id")), tmp_path)
    assert read_files_recursively(tmp_path) == {"/eval/part-1 draft.jsonl": b"mine"}


@pytest.mark.parametrize("eval_fraction, split", [(0, "train"), (1, "eval")])
def test_assign_split_handles_boundary_fractions_and_null_keys(
    spark, tmp_path, eval_fraction, split
):
    df = make_key_value_df(spark, ("a", 1), ("", 2), (None, 3))
    write_splits(
        df.withColumn("split", assign_split("key", eval_fraction)), tmp_path, "parquet"
    )
    expected = [("a", 1, split), ("", 2, split), (None, 3, "train")]
    assert_rows_equal(read_splits(spark, tmp_path, df.schema, "parquet"), expected)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
