"""Small synthetic cases with hand-computed results, for jobs otherwise tested only against reference SQL."""

import hashlib
from datetime import date

from filewharf.plans import (
    datasets,
    ingest_steps,
    pdf_tables,
    transfers,
    volumes,
    workspaces,
)
from tests.support.compare import assert_rows_equal
from tests.support.documents import build_jpeg, build_pdf
from tests.support.tables import (
    BASE_TIME,
    VOLUME_PATH,
    at,
    make_dir_entry,
    file_entry,
    make_listing_row,
    make_request_row,
    make_response_row,
    make_volume_file_row,
    make_workspace_row,
)

# Keys and IDs with a known split, determined by the MD5 hash of "42:<key>".
EVAL_KEY = "b"
TRAIN_KEYS = ["B", " b"]
EVAL_ID = 22
TRAIN_ID = 1


def test_routes_files_by_request_kind_and_keeps_raw_names(spark, make_tables):
    entries = [
        make_dir_entry("/b"),
        *map(file_entry, ["a%20b.png?v=1", "folder/", "..", "é" * 128, "n" * 255]),
    ]
    tables = make_tables(
        load_requests=[make_request_row(1, 1, "a", kind="csv")],
        listing_responses=[make_listing_row(1, "/a", entries)],
    )
    names = {
        "a%20b.png?v=1": True,
        "": False,
        "..": False,
        "é" * 128: False,
        "n" * 255: True,
    }
    expected = [
        (pos, f"{VOLUME_PATH}/csv/{name}", is_valid)
        for pos, (name, is_valid) in enumerate(names.items(), 1)
    ]
    assert_rows_equal(
        ingest_steps.route_files(spark, tables).drop("request_id", "url"), expected
    )


def test_scan_filters_by_kind_and_extension_and_skips_hidden_files(spark, make_tables):
    included = ["pdf/a %41.png", "image/b.pdf", "csv/pdf/c.jpg"]
    excluded = [
        "pdf/d.PDF",
        "pdf/_e.pdf",
        "pdf/.f.pdf",
        "pdf/old/g.pdf",
        "csv/h.pdf",
        "pdf/../i.pdf",
    ]
    files = [
        *(make_volume_file_row(name, b"x") for name in included + excluded),
        make_volume_file_row("pdf/empty.pdf", b""),
    ]
    expected = [
        (
            f"{VOLUME_PATH}/{name}",
            *name.split("/")[-2:],
            1,
            hashlib.sha256(b"x").hexdigest(),
        )
        for name in included
    ]
    assert_rows_equal(
        volumes.scan_files(spark, make_tables(volume_files=files)), expected
    )


def test_format_audit_reports_first_problem_per_file(spark, make_tables):
    invalid_cases = {
        "pdf/a": (b"", "empty", "empty"),
        "csv/b": (b"<HtMl>", "html", "error_page"),
        "image/c": (b"%PDF-", "pdf", "unexpected_format"),
        "pdf/d": (build_pdf("x") + b" " * 1024, "pdf", "truncated"),
        "image/e": (build_jpeg(1, 1, 1)[:-1], "jpeg", "truncated"),
    }
    unflagged_files = [
        make_volume_file_row("pdf/f.png", build_pdf("x")),
        make_volume_file_row("csv/g", b" <html>"),
        make_volume_file_row("train/h", b""),
    ]
    tables = make_tables(
        volume_files=[
            *(
                make_volume_file_row(name, content)
                for name, (content, *_) in invalid_cases.items()
            ),
            *unflagged_files,
        ]
    )
    expected = [
        (f"{VOLUME_PATH}/{name}", *audit_result)
        for name, (_, *audit_result) in invalid_cases.items()
    ]
    assert_rows_equal(volumes.audit_file_formats(spark, tables).drop("kind"), expected)


def test_duplicates_report_earliest_path_and_usage_rolls_up_to_parent_folders(
    spark, make_tables
):
    files = {
        "/a/x": (b"abc", 1),
        "/a/b/z": (b"abc", 0),
        "/a/b/Z": (b"abc", 0),
        "/c/1": (b"", 2),
        "/2": (b"", 3),
    }
    tables = make_tables(
        volume_files=[
            make_volume_file_row("", data, at(days=n), path=path)
            for path, (data, n) in files.items()
        ]
    )
    assert_rows_equal(
        volumes.identical_files(spark, tables),
        [(hashlib.sha256(b"abc").hexdigest(), 3, 3, "/a/b/Z", 6)],
    )
    expected_usage = [
        ("/a", 1, 3, 9, 3, at(days=1)),
        ("/a/b", 2, 2, 6, 3, BASE_TIME),
        ("/c", 1, 1, 0, 0, at(days=2)),
    ]
    assert_rows_equal(volumes.volume_usage(spark, tables), expected_usage)


def test_field_extraction_uses_only_first_matching_label(spark, make_tables):
    cases = {
        "x注文: 007\tDate: 2024-02-29\r\nSubTotal: 12": (7, date(2024, 2, 29), 12),
        "Order: 1a Order: 2 Date: 2023-02-29 合計: 1.234 Total: 1": (None, None, None),
        "order: 1 Date:2024-01-01 Total:  3": (None, None, None),
        None: (None, None, None),
    }
    tables = make_tables(
        text_examples=[{"example_id": n, "body": body} for n, body in enumerate(cases)]
    )
    assert_rows_equal(
        pdf_tables.extract_fields(spark, tables),
        [(n, *fields) for n, fields in enumerate(cases.values())],
    )


def test_prior_failure_rate_covers_exactly_the_preceding_seven_days(spark, make_tables):
    def make_attempt(name, content, **offset):
        return make_response_row(
            1, name, content, started_at=at(**offset), repo_slug=None
        )

    rows = [
        make_attempt("a", None),
        make_attempt("a", None),
        make_attempt("b", b"", days=1, microseconds=-1),
    ]
    rows += [
        make_attempt("c", b"", days=7),
        make_attempt("d", None, days=8),
        make_attempt("e", b"", days=16),
    ]
    metrics_by_day = {
        9: (2, 1, 0.5, None),
        16: (1, 0, 0.0, 0.5),
        17: (1, 1, 1.0, 0.0),
        25: (1, 0, 0.0, None),
    }
    expected = [
        ("unknown", date(2025, 3, day), *metrics)
        for day, metrics in metrics_by_day.items()
    ]
    assert_rows_equal(
        transfers.repo_failure_trend(spark, make_tables(download_responses=rows)),
        expected,
    )


def test_split_keys_are_not_normalized_and_null_keys_go_to_train(spark, make_tables):
    keys = [EVAL_KEY, EVAL_KEY, *TRAIN_KEYS, None]
    turns = [(EVAL_ID, 0), (EVAL_ID, None), (TRAIN_ID, 0), (TRAIN_ID, 0)]
    tables = make_tables(
        documents=[{"doc_id": n, "text": key} for n, key in enumerate(keys)],
        text_examples=[
            *({"doc_key": key} for key in keys),
            {"doc_key": EVAL_KEY, "category": "order"},
        ],
        conversations=[
            {"conv_id": conv_id, "turn": turn, "text": ""} for conv_id, turn in turns
        ],
    )
    assert_rows_equal(
        datasets.split_train_eval(spark, tables),
        enumerate(["eval", "eval", "train", "train", "train"]),
    )
    assert_rows_equal(
        datasets.split_balance(spark, tables),
        [("unlabelled", 3, 2, 2, 1, 0.4), ("order", 0, 1, 0, 1, 1.0)],
    )
    exported_df = datasets.export_conversation_splits(spark, tables).select(
        "conv_id", "turn", "role", "text", "split"
    )
    assert_rows_equal(
        exported_df,
        [
            (*turn, None, "", "eval" if turn[0] == EVAL_ID else "train")
            for turn in turns
        ],
    )


def test_finetuning_folders_count_files_recursively(spark, make_tables):
    rows = [
        make_workspace_row(n, volume, "finetuning")
        for n, volume in enumerate(["main/docs/landing", "main/docs/1st"])
    ]
    files = [
        make_volume_file_row(name, b"")
        for name in ("train/a", "train/old/b", "Eval/c", "evaluation/d")
    ]
    tables = make_tables(
        workspaces=[*rows, make_workspace_row(2, "main/docs/landing")],
        volume_files=files,
    )
    prepared = [
        (0, "train", f"{VOLUME_PATH}/train", "filled", 2),
        (0, "eval", f"{VOLUME_PATH}/eval", "empty", 0),
    ]
    rejected = [(1, folder, None, "rejected", 0) for folder in ("train", "eval")]
    assert_rows_equal(
        workspaces.setup_finetuning_volumes(spark, tables), prepared + rejected
    )
