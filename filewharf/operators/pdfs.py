"""Parse PDF files into pages, documents and line items.

Python extracts each file's pages and their character codes, and Spark decodes the codes to text. A small
file stays in one row throughout, avoiding a shuffle. The pages of a large file are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from filewharf.functions.content import PDF_HEADER, is_truncated, starts_with
from filewharf.functions.pdf_fonts import decode_page_texts
from filewharf.functions.pdf_text import (
    CANVAS_SCHEMA,
    FONT_SCHEMA,
    LINE_SCHEMA,
    PdfError,
    shown_lines,
    split_file,
)
from filewharf.operators.common import (
    repartition_across_cores,
    make_file_udf,
    with_expensive_column,
)
from filewharf.operators.fields import ORDER_NO, with_fields

AMOUNT_PATTERN = r"[0-9]{1,16}\.[0-9]{2}"
# Approximate bytes of stored content streams per file part. If compressed, this much takes a second or two to parse.
PART_BYTES = 1 << 20

_LINE_ITEM_PATTERN = rf"\A[0-9]{{1,9}} [^ ]+ [0-9]{{1,9}} x {AMOUNT_PATTERN}\z"
_FONTS = f"fonts: array<{FONT_SCHEMA}>"
_LINES = f"lines: array<array<{LINE_SCHEMA}>>"
_BYTES_PER_CODE_RANGE = 48


def read_pdfs(
    files: DataFrame, extractor: Callable[[bytes], list[str]] | None = None
) -> DataFrame:
    """Replace ``content`` with ``pages`` (an array of page texts) or an ``error``, without a shuffle.

    SQL checks reject ``not_pdf`` and ``truncated`` files first. A custom ``extractor``, such as one backed by
    a full PDF library, receives the remaining files and should raise :class:`PdfError` for any it cannot read.
    """

    def parse_file(content: bytes) -> dict:
        pdf = split_file(content)
        widths = [font["width"] for font in pdf["fonts"]]
        return {
            "lines": shown_lines(pdf["pages"], pdf["forms"], widths),
            "fonts": pdf["fonts"],
        }

    keep_columns = files.drop("content").columns
    if extractor:
        parsed_df = _parse_pdfs(
            files, lambda content: {"pages": extractor(content)}, "pages: array<string>"
        )
        return parsed_df.select(
            *keep_columns, "_pdf.pages", F.col("_error").alias("error")
        )
    return _decode_pages(
        _parse_pdfs(files, parse_file, f"{_LINES}, {_FONTS}"),
        "_pdf.lines",
        "_pdf.fonts",
        keep_columns,
    )


def read_pdfs_adaptively(
    files: DataFrame, key: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Like ``read_pdfs``, but split files whose ``length`` exceeds ``part_bytes`` across tasks.

    ``key`` uniquely identifies a file. The size check does not read the content, so each file is opened
    once, and the plan shuffles pages only if there is a large file.
    """
    small_pdfs = read_pdfs(files.where(F.zeroifnull("length") <= part_bytes))
    large_files = files.where(F.col("length") > part_bytes)
    return (
        small_pdfs
        if large_files.isEmpty()
        else small_pdfs.union(_joined(read_parts(large_files, key, part_bytes), key))
    )


def read_parts(files: DataFrame, key: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Like ``read_pdfs``, but return one row per page range, indexed by a 0-based ``part_no`` within each file.

    Only content streams, forms and fonts are shuffled, never images. A file's forms and fonts are replicated
    to every part, so parts are at least as large as that shared data and the copies at most double the shuffle.
    """
    keep_columns = files.drop("content").columns
    parsed_df = _parse_pdfs(
        files,
        split_file,
        f"pages: array<{CANVAS_SCHEMA}>, forms: array<{CANVAS_SCHEMA}>, {_FONTS}",
    )
    pages, forms, fonts = (F.col("_pdf")[name] for name in ("pages", "forms", "fonts"))
    n_ranges = F.array_size(F.flatten(fonts["ranges"])).cast("bigint")
    shared_bytes = _total_stream_bytes(forms) + n_ranges * _BYTES_PER_CODE_RANGE
    n_parts = (
        F.floor(
            _total_stream_bytes(pages)
            / F.greatest(shared_bytes, F.lit(max(part_bytes, 1)))
        )
        + 1
    )
    parsed_df = parsed_df.withColumn(
        "_run", F.ceil(F.array_size(pages) / n_parts).cast("int")
    )
    start_pages = F.sequence(F.lit(1), F.array_size(pages), "_run")
    page_ranges = F.posexplode_outer(
        F.transform(start_pages, lambda start: F.slice(pages, start, F.col("_run")))
    )
    parts = parsed_df.select(
        *keep_columns,
        "_error",
        page_ranges.alias("part_no", "_pages"),
        forms.alias("_forms"),
        fonts.alias("_fonts"),
    )
    parts = repartition_across_cores(parts.fillna({"part_no": 0}), key, "part_no")

    result_type = DataType.fromDDL(f"struct<{_LINES}, error: string>")
    parse_part = _with_error_handling(
        lambda pages, forms, widths: {
            "lines": pages and shown_lines(pages, forms, widths)
        }
    )

    def parse_batch(pages: pa.Array, forms: pa.Array, widths: pa.Array) -> pa.Array:
        results = (
            parse_part(*(value.as_py() for value in part))
            for part in zip(pages, forms, widths)
        )
        return pa.concat_arrays(
            [pa.array([result], to_arrow_type(result_type)) for result in results]
        )

    lines_df = with_expensive_column(
        parts,
        "_shown",
        F.arrow_udf(parse_batch, result_type)("_pages", "_forms", "_fonts.width"),
    )
    lines_df = lines_df.withColumn("_error", F.coalesce("_error", "_shown.error"))
    return _decode_pages(lines_df, "_shown.lines", "_fonts", [*keep_columns, "part_no"])


def _joined(parts: DataFrame, key: str) -> DataFrame:
    """Merge parts into one row per file, with all pages in order or the error of the first failed part."""
    keep_columns = parts.drop("part_no", "pages", "error").columns
    files = parts.groupBy(F.col(key).alias("_key")).agg(
        F.first(F.struct(*keep_columns)).alias("_file"),
        F.sort_array(F.collect_list(F.struct("part_no", "pages"))).alias("_parts"),
        F.min_by("error", F.when(F.isnotnull("error"), F.col("part_no"))).alias(
            "error"
        ),
    )
    return files.select("_file.*", F.flatten("_parts.pages").alias("pages"), "error")


def _with_error_handling(func: Callable[..., dict]) -> Callable[..., dict]:
    def wrapper(*args) -> dict:
        try:
            return func(*args)
        except PdfError as error:
            return {"error": str(error)}

    return wrapper


def _parse_pdfs(
    files: DataFrame, parser: Callable[[bytes], dict], fields_ddl: str
) -> DataFrame:
    """Run ``parser`` on files that pass the header and truncation checks, adding ``_pdf`` and ``_error``."""
    parse_udf = make_file_udf(
        files.sparkSession,
        _with_error_handling(parser),
        f"struct<{fields_ddl}, error: string>",
    )
    is_pdf = starts_with("content", PDF_HEADER)
    is_incomplete = is_truncated("content", F.lit("pdf"))
    checked_df = files.withColumn(
        "_error", F.when(~is_pdf, "not_pdf").when(is_incomplete, "truncated")
    )
    parsed_df = with_expensive_column(
        checked_df, "_pdf", parse_udf(F.when(F.isnull("_error"), F.col("content")))
    )
    return parsed_df.withColumn("_error", F.coalesce("_error", "_pdf.error"))


def _decode_pages(
    df: DataFrame, lines_column: str, fonts_column: str, keep_columns: list[str]
) -> DataFrame:
    decoded_df = with_expensive_column(
        df, "_texts", decode_page_texts(lines_column, fonts_column)
    )
    return decoded_df.select(
        *keep_columns, F.col("_texts").alias("pages"), F.col("_error").alias("error")
    )


def _total_stream_bytes(canvases: Column) -> Column:
    streams = F.flatten(F.array_compact(canvases["streams"]))
    return F.aggregate(
        streams,
        F.lit(0).cast("bigint"),
        lambda acc, stream: acc + F.octet_length(stream["data"]),
    )


def document_text() -> Column:
    """Concatenate the pages of a parsed file into one string; null for a file with an error."""
    return F.array_join("pages", "\n")


def describe_documents(pdfs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per parsed file with its ``error``, or its page and character counts and typed fields."""
    documents = pdfs.withColumn("text", document_text()).select(
        *keep_columns,
        "error",
        "text",
        F.array_size("pages").alias("n_pages"),
        F.array_size(F.filter("pages", lambda page: page == "")).alias("n_blank_pages"),
        F.length("text").cast("bigint").alias("n_chars"),
    )
    return with_fields(documents, "text").drop("text")


def explode_pages(pdfs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per page, numbered from 1. A file with an error yields one row with ``page_no`` 0."""
    pages = pdfs.select(
        *keep_columns, "error", F.posexplode_outer("pages").alias("index", "text")
    )
    return pages.select(
        *keep_columns,
        F.zeroifnull(F.col("index") + 1).alias("page_no"),
        "text",
        "error",
    )


def extract_line_items(pdfs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per line of the form ``1 KL-1153 4 x 3.75``, numbered in reading order across pages."""

    def parse_page_items(page: Column, index: Column) -> Column:
        lines = F.filter(
            F.split(page, "\n"), lambda line: line.rlike(_LINE_ITEM_PATTERN)
        )
        page_no = (index + 1).alias("page_no")
        return F.transform(
            lines, lambda line: F.struct(page_no, F.split(line, " ").alias("words"))
        )

    orders = with_fields(pdfs, document_text(), [ORDER_NO])
    items = orders.select(
        *keep_columns,
        "order_no",
        F.posexplode(F.flatten(F.transform("pages", parse_page_items))).alias(
            "index", "item"
        ),
    )
    words = F.col("item.words")
    return items.select(
        *keep_columns,
        (F.col("index") + 1).alias("item_no"),
        "item.page_no",
        "order_no",
        words[0].cast("int").alias("line_no"),
        words[1].alias("product"),
        words[2].cast("int").alias("quantity"),
        words[4].cast("decimal(18,2)").alias("unit_price"),
    )
