import re
from collections import Counter, defaultdict
from decimal import Decimal

from filewharf.functions.pdf_text import PdfError
from filewharf.operators.pdfs import PART_BYTES, read_pdfs
from filewharf.plans import pdf_tables
from filewharf.plans.ingest_steps_sql import IS_GOOD, WITH_LATEST_DOWNLOADS
from filewharf.sources.output import Output
from filewharf.streaming.pdf_pages import stream_pdf_pages
from tests.support.brute_force import (
    list_volume_files,
    extract_order_fields,
    build_order_line_history,
    build_page_rows,
    parse_pdf,
)
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.documents import build_pdf
from tests.support.tables import (
    file_entry,
    make_listing_row,
    read_rows,
    make_request_row,
    make_response_row,
    make_volume_file_row,
)


def parse_all_pdfs(tables):
    return {
        file["path"]: parse_pdf(file["content"])
        for file in list_volume_files(tables, "pdf")
    }


def test_pages_match_reference(spark, tables):
    expected = [
        (file["path"], *row)
        for file in list_volume_files(tables, "pdf")
        for row in build_page_rows(file["content"])
    ]
    assert_rows_equal(pdf_tables.extract_pdf_text(spark, tables), expected)
    assert_rows_equal(
        pdf_tables.extract_pdf_text(spark, tables, part_bytes=1_000), expected
    )


def test_rerun_is_idempotent_for_documents_pages_and_quarantine(
    spark, tables, tmp_path
):
    pdf_tables.extract_pdf_documents(spark, tables, tmp_path)
    documents_df = pdf_tables.extract_pdf_documents(spark, tables, tmp_path)

    def compute_page_stats(pages):
        return (
            (len(pages), pages.count(""), len("\n".join(pages)))
            if pages
            else (None, None, None)
        )

    parsed_pdfs = parse_all_pdfs(tables).items()
    output = Output(spark, tmp_path)
    assert_rows_equal(
        documents_df,
        [
            (path, error, *compute_page_stats(pages), *extract_order_fields(pages))
            for path, (pages, error) in parsed_pdfs
        ],
    )
    assert_rows_equal(
        output.table("unreadable_pdfs").read(),
        [(path, error) for path, (_, error) in parsed_pdfs if error],
    )
    expected_pages = [
        (path, *page)
        for path, (pages, _) in parsed_pdfs
        for page in enumerate(pages or [], 1)
    ]
    assert_rows_equal(output.table("pdf_pages").read(), expected_pages)


def test_line_items_match_reference(spark, tables):
    expected = []
    for path, (pages, _) in parse_all_pdfs(tables).items():
        lines = [
            (page_no, line)
            for page_no, page in enumerate(pages or [], 1)
            for line in page.split("\n")
        ]
        items = [
            (page_no, line.split(" "))
            for page_no, line in lines
            if re.fullmatch(r"\d+ [^ ]+ \d+ x \d+\.\d\d", line)
        ]
        for item_no, (page_no, (line_no, product, quantity, _, price)) in enumerate(
            items, 1
        ):
            order_no = extract_order_fields(pages)[0]
            expected.append(
                (
                    path,
                    item_no,
                    page_no,
                    order_no,
                    int(line_no),
                    product,
                    int(quantity),
                    Decimal(price),
                )
            )
    assert_rows_equal(pdf_tables.extract_pdf_line_items(spark, tables), expected)


def test_line_items_are_numbered_across_pages_and_require_full_line_match(
    spark, make_tables
):
    malformed_lines = "1 A 2 X 3.00\n1  A 2 x 3.00\n1 A 2 x 3.0\n1 A 2 x 3.00\r\n1234567890 A 2 x 3.00"
    content = build_pdf(
        f"1 品 2 x 3.00\n{malformed_lines}", "", "1 品 2 x 3.00\nOrder: 7"
    )
    items_df = pdf_tables.extract_pdf_line_items(
        spark, make_tables(volume_files=[make_volume_file_row("pdf/a", content)])
    )
    assert_rows_equal(
        items_df.drop("path"),
        [(1, 1, 7, 1, "品", 2, Decimal(3)), (2, 3, 7, 1, "品", 2, Decimal(3))],
    )


def test_extraction_scores_match_reference(spark, tables):
    parsed_pdfs = parse_all_pdfs(tables)
    counts_by_doc_type = defaultdict(Counter)
    for label in read_rows(tables, "pdf_labels"):
        if label["total"] is not None:
            pages, _ = parsed_pdfs.get(label["path"], (None, None))
            total = extract_order_fields(pages)[2]
            outcome = (
                "unreadable"
                if not pages
                else "missed" if total is None else total == label["total"]
            )
            counts_by_doc_type[label["doc_type"] or "unlabelled"][outcome] += 1
    expected = [
        (
            doc_type,
            counts.total(),
            counts["unreadable"],
            counts["missed"],
            counts[True],
            counts[False],
            counts[True] / counts.total(),
        )
        for doc_type, counts in counts_by_doc_type.items()
    ]
    assert_rows_equal(pdf_tables.score_pdf_extraction(spark, tables), expected)


def test_reconciliation_matches_reference(spark, tables):
    amounts_by_order = defaultdict(list)
    for (order_no, _), history in build_order_line_history(tables).items():
        quantity, price = history[-1][1][6:8]
        amounts_by_order[order_no].append(
            None if None in (quantity, price) else quantity * price
        )

    expected = []
    for path, (pages, _) in parse_all_pdfs(tables).items():
        order_no, _, total = extract_order_fields(pages)
        if None not in (order_no, total):
            line_amounts = amounts_by_order[order_no]
            csv_total = (
                sum(line_amounts) if line_amounts and None not in line_amounts else None
            )
            verdict = (
                "incomplete"
                if csv_total is None
                else "equal" if csv_total == total else "different"
            )
            expected.append(
                (
                    path,
                    order_no,
                    total,
                    len(line_amounts),
                    csv_total,
                    verdict if line_amounts else "no_lines",
                )
            )
    assert_rows_equal(pdf_tables.reconcile_pdf_with_csv(spark, tables), expected)


def test_extracts_only_latest_download_per_path(spark, tables):
    latest_downloads = run_sql(
        f"{WITH_LATEST_DOWNLOADS} SELECT dest_path, batch_id, url, content FROM winners WHERE kind = 'pdf'",
        tables,
    )
    parsed_pdfs = [
        (metadata, *parse_pdf(content))
        for *metadata, content in collect_rows(latest_downloads)
    ]
    expected = [
        (*metadata, error, pages and len(pages), *extract_order_fields(pages))
        for metadata, pages, error in parsed_pdfs
    ]
    assert_rows_equal(pdf_tables.ingest_and_extract_pdfs(spark, tables), expected)


def test_ingested_multipart_file_yields_one_document(spark, make_tables):
    large_pdf = build_pdf("注文: 7", *["x" * 1_000] * 600, "合計: 2.00")
    assert len(large_pdf) > 2 * PART_BYTES
    tables = make_tables(
        load_requests=[make_request_row(1, 1, "/a")],
        listing_responses=[
            make_listing_row(1, "/a", [file_entry("large"), file_entry("small")])
        ],
        download_responses=[
            make_response_row(1, "large", large_pdf),
            make_response_row(1, "small", build_pdf("Order: 8")),
        ],
    )
    documents_df = pdf_tables.ingest_and_extract_pdfs(spark, tables)
    assert_rows_equal(
        documents_df.select("n_pages", "order_no", "total"),
        [(602, 7, Decimal(2)), (1, 8, None)],
    )


def test_streamed_pages_match_latest_version_per_url(spark, tables):
    successful_downloads = run_sql(
        f"SELECT url, batch_id, content FROM download_responses WHERE {IS_GOOD} ORDER BY 2, attempt",
        tables,
    )
    latest_by_url = {
        url: (batch_id, content)
        for url, batch_id, content in collect_rows(successful_downloads)
        if content.startswith(b"%PDF-")
    }
    expected = [
        (url, page_no, batch_id, text, error)
        for url, (batch_id, content) in latest_by_url.items()
        for page_no, text, error in build_page_rows(content)
    ]
    assert_rows_equal(stream_pdf_pages(spark, tables), expected)


def test_read_pdfs_accepts_custom_extractor(spark):
    def stub_extractor(content):
        if b"locked" in content:
            raise PdfError("encrypted")
        return ["from elsewhere"]

    files_df = spark.createDataFrame(
        [(b"%PDF-%%EOF",), (b"%PDF-locked%%EOF",), (b"text",)], "content BINARY"
    )
    actual = [tuple(row) for row in read_pdfs(files_df, stub_extractor).collect()]
    assert actual == [
        (["from elsewhere"], None),
        (None, "encrypted"),
        (None, "not_pdf"),
    ]
