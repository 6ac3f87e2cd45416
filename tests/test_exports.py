"""Tests for train/eval exports: single-pass writes, atomic commits and fine-tuning workspace examples."""

import hashlib
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filewharf.operators import splits
from filewharf.operators.splits import read_splits, assign_split, write_splits
from filewharf.plans.finetuning import build_finetuning_datasets, read_examples
from filewharf.sources.output import Output
from tests.support.brute_force import list_volume_files, parse_pdf
from tests.support.compare import assert_rows_equal, read_files_recursively
from tests.support.documents import build_pdf
from tests.support.tables import read_rows, make_volume_file_row, make_workspace_row


def plain_split(key):
    return (
        "eval"
        if int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 10_000 < 2_000
        else "train"
    )


def make_split_df(spark, start, end):
    return spark.range(start, end, 1, 3).withColumn("split", assign_split("id"))


def read_exported_rows(volume):
    """Return the (id, split) pairs a training job would see by reading every file in both split folders."""
    return sorted(
        (json.loads(line)["id"], split)
        for split in splits.SPLITS
        for content in read_files_recursively(volume / split).values()
        for line in content.splitlines()
    )


def assert_exported(spark, volume, ids):
    expected = [(n, plain_split(n)) for n in ids]
    assert_rows_equal(read_splits(spark, volume, "id BIGINT"), expected)
    assert read_exported_rows(volume) == expected


def test_export_computes_rows_once_and_archives_replaced_files(spark, tmp_path):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    counts = write_splits(
        make_split_df(spark, 0, 50).mapInArrow(count_rows, "id BIGINT, split STRING"),
        tmp_path,
    )
    assert n_computed.value == 50
    assert counts == {
        split: [*map(plain_split, range(50))].count(split) for split in splits.SPLITS
    }

    first_export = sorted(
        content
        for split in splits.SPLITS
        for content in read_files_recursively(tmp_path / split).values()
    )
    write_splits(make_split_df(spark, 70, 72), tmp_path)
    assert_exported(spark, tmp_path, range(70, 72))
    assert (
        sorted(read_files_recursively(tmp_path / "_replaced").values()) == first_export
    )


def test_failed_write_leaves_previous_export_intact(spark, tmp_path):
    write_splits(make_split_df(spark, 0, 50), tmp_path)
    files_before = read_files_recursively(tmp_path)
    failing_df = (
        make_split_df(spark, 100, 150)
        .withColumn("id", F.expr("if(id < 149, id, raise_error('lost'))"))
        .coalesce(1)
    )
    with pytest.raises(Exception, match="lost"):
        write_splits(failing_df, tmp_path)
    assert read_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize("can_tidy", [True, False], ids=["an error", "a kill"])
def test_readers_see_previous_export_when_interrupted_before_commit(
    spark, tmp_path, monkeypatch, can_tidy
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_splits(make_split_df(spark, 0, 50), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        for func_name in (
            ["write_bytes"] if can_tidy else ["write_bytes", "_retire_unlisted"]
        ):
            patch.setattr(splits, func_name, raise_interrupt)
        write_splits(make_split_df(spark, 100, 150), tmp_path)
    assert_rows_equal(
        read_splits(spark, tmp_path, "id BIGINT").select("id"),
        [(n,) for n in range(50)],
    )
    assert len(read_exported_rows(tmp_path)) == (50 if can_tidy else 100)

    write_splits(make_split_df(spark, 200, 210), tmp_path)
    assert_exported(spark, tmp_path, range(200, 210))


def test_finetuning_examples_match_reference_for_every_volume(spark, sample_tables):
    volume_names = {
        (row["catalog_name"], row["schema_name"], row["volume_name"])
        for row in read_rows(sample_tables, "workspaces")
        if row["workload"] == "finetuning"
    }
    valid_volumes = [
        volume
        for volume in volume_names
        if all(re.fullmatch(r"(?a)[A-Za-z_]\w*", name or "") for name in volume)
    ]
    labels = {
        row["path"]: (row["doc_type"], row["total"])
        for row in read_rows(sample_tables, "pdf_labels")
    }
    expected = []
    for file in list_volume_files(sample_tables, "pdf"):
        (pages, error), label = parse_pdf(file["content"]), labels.get(
            file["path"], (None, None)
        )
        reason = (
            "unreadable"
            if error
            else "no_text" if not any(pages) else "unlabelled" * (label == (None, None))
        )
        row = (
            (reason, None, None, None)
            if reason
            else (plain_split("\n".join(pages)), "\n".join(pages), *label)
        )
        catalog_volumes = (
            volume
            for volume in valid_volumes
            if file["path"].startswith(f"/Volumes/{volume[0]}/")
        )
        expected += [
            ("/".join(["/Volumes", *volume]), file["path"], *row)
            for volume in catalog_volumes
        ]
    assert len({row[2] for row in expected}) == 5
    assert_rows_equal(build_finetuning_datasets(spark, sample_tables), expected)


def test_rerun_replaces_exported_examples_and_preserves_user_files(
    spark, make_tables, tmp_path
):
    volumes = ["tune/a/v", "tune/a/v", "tune/b/v", "Tune/a/v", "tune/bad name/v"]
    folder = "/Volumes/tune/docs/raw/pdf"
    root = tmp_path / "root"
    contents = {
        "one": build_pdf("text"),
        "copy": build_pdf("text"),
        "blank": build_pdf("", ""),
        "cut": b"%PDF-",
        "bare": build_pdf("other"),
    }
    user_files = {
        "/train/draft: 1.jsonl": b"not json",
        "/eval/part-00000.json": b'{"path": "mine"}',
    }
    for path, content in user_files.items():
        (root / f"Volumes/tune/a/v{path}").parent.mkdir(parents=True)
        (root / f"Volumes/tune/a/v{path}").write_bytes(content)

    def build_datasets(**labels):
        tables = make_tables(
            workspaces=[
                make_workspace_row(n, volume, "finetuning")
                for n, volume in enumerate(volumes)
            ],
            volume_files=[
                make_volume_file_row("", content, path=f"{folder}/{name}")
                for name, content in contents.items()
            ],
            pdf_labels=[
                {"path": f"{folder}/{name}", **label} for name, label in labels.items()
            ],
        )
        return build_finetuning_datasets(spark, tables, tmp_path / "out", root)

    def make_expected_rows(**outcomes):
        outcomes = {
            "blank": ("no_text",),
            "cut": ("unreadable",),
            "bare": ("unlabelled",),
            **outcomes,
        }
        rows = [
            (f"{folder}/{name}", *outcome, None, None, None)[:5]
            for name, outcome in outcomes.items()
        ]
        return [(f"/Volumes/tune/{schema}/v", *row) for schema in "ab" for row in rows]

    order_label = {"doc_type": "order"}
    example = (plain_split("text"), "text")
    first_run_df = build_datasets(
        one=order_label,
        copy={"total": Decimal("1.50")},
        blank=order_label,
        cut=order_label,
        bare={},
    )
    assert_rows_equal(
        first_run_df,
        make_expected_rows(
            one=(*example, "order"), copy=(*example, None, Decimal("1.50"))
        ),
    )
    assert_rows_equal(
        build_datasets(one={"doc_type": "quote"}),
        make_expected_rows(one=(*example, "quote"), copy=("unlabelled",)),
    )

    assert (
        read_files_recursively(root / "Volumes/tune/a/v").items() >= user_files.items()
    )
    assert_rows_equal(
        read_examples(spark, root, "/Volumes/tune/a/v").select("doc_type"), [("quote",)]
    )
    assert (
        read_examples(spark, root, "/Volumes/Tune/a/v").isEmpty()
        and (root / "Volumes/Tune/a/v/eval").is_dir()
    )
    output = Output(spark, tmp_path / "out")
    assert [
        output.table(name).read().count()
        for name in ("rejected_workspaces", "unused_sources")
    ] == [1, 8]


def test_read_splits_raises_on_truncated_or_missing_file(spark, tmp_path):
    write_splits(
        spark.range(10, numPartitions=1).selectExpr("id", "'train' AS split"), tmp_path
    )
    assert read_splits(spark, tmp_path, "id BIGINT").count() == 10

    # Truncate at a line boundary so the file is still valid JSON Lines.
    (file,) = (tmp_path / "train").iterdir()
    file.write_bytes(b"".join(file.read_bytes().splitlines(keepends=True)[:6]))
    with pytest.raises(OSError, match="exported with 90 bytes, but has 54"):
        read_splits(spark, tmp_path, "id BIGINT")
    file.unlink()
    with pytest.raises(OSError, match="has gone"):
        read_splits(spark, tmp_path, "id BIGINT")
