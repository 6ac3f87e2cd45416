"""Split stored CSV files into parts for parallel parsing, numbering records as a sequential read would.

A quoted field may contain a line break, so a task cannot find record boundaries from its own byte
range alone. However, a line can only start in one of two states: inside quotes, or between records.
The first pass scans the lines of every byte range under both states and keeps summary statistics for
each. A prefix scan over a file's ranges then resolves the actual state, which gives the offset and
number of each range's first record. The second pass reads from one such offset to the next.

Only the statistics are shuffled. Files can be any size, but a single record must fit in a Spark value.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.operators.common import repartition_across_cores, with_expensive_column
from filewharf.operators.csv_files import (
    FIRST_LINE_PATTERN,
    RECORD_PATTERN,
    UTF8_BOM,
    WINDOWS_31J,
    decoded_text,
    with_header_and_body,
)
from filewharf.session import materialize
from filewharf.sources.files import make_file_reader_udf

RANGE_BYTES = 8 << 20

_SEEK_BYTES = 1 << 16


def read_parts(
    files: DataFrame,
    root: str,
    path_col: str,
    range_bytes: int = RANGE_BYTES,
    fallback_encoding: str = WINDOWS_31J,
) -> DataFrame:
    """Read the distinct ``files`` under ``root`` as the parts ``csv_files`` expects, keeping the input columns.

    ``files`` must have each file's path in ``path_col`` and its ``length``. A file is decoded as UTF-8 if
    it is valid throughout, otherwise as ``fallback_encoding``, whose multibyte characters must not contain
    a quote, comma or line break byte. A file of at most ``range_bytes`` is a single part and is read once.
    """
    is_large = F.col("length") > range_bytes
    whole_file_bounds = {
        "_start": F.lit(0),
        "_end": F.col("length"),
        "first_record_no": F.lit(0).cast("bigint"),
    }
    parts = files.filter(~is_large).withColumns(whole_file_bounds)
    large_file_parts = _compute_part_boundaries(
        _profile_ranges(files.filter(is_large), root, path_col, range_bytes), path_col
    )
    parts = repartition_across_cores(
        parts.unionByName(large_file_parts, allowMissingColumns=True),
        path_col,
        "_start",
    )

    read_part_udf = make_file_reader_udf(
        files.sparkSession, root, partial(_read_part, fallback_encoding)
    )
    text = read_part_udf(path_col, "_header_bytes", "_start", "_end", "_is_utf8").cast(
        "string"
    )
    parts = with_header_and_body(
        parts.withColumn("is_empty", F.col("length") == 0), text
    )
    return parts.select(*files.columns, "is_empty", "first_record_no", "header", "body")


def _profile_ranges(
    files: DataFrame, root: str, path_col: str, range_bytes: int
) -> DataFrame:
    """Profile the lines starting in each range: size, UTF-8 validity and record boundaries for both quote states."""
    offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")
    )
    ranges = repartition_across_cores(
        files.withColumn("_offset", F.explode(offsets)), path_col, "_offset"
    )
    read_lines_udf = make_file_reader_udf(files.sparkSession, root, _read_lines)
    ranges = with_expensive_column(
        ranges,
        "_lines",
        read_lines_udf(path_col, "_offset", F.col("_offset") + range_bytes),
    )

    # ISO-8859-1 has one character per byte, so string lengths equal byte offsets.
    ranges = with_expensive_column(ranges, "_text", F.decode("_lines", "ISO-8859-1"))
    header = F.when(
        F.col("_offset") == 0,
        F.regexp_extract("_text", rf"{FIRST_LINE_PATTERN}\r?\n?", 0),
    ).otherwise("")
    ranges = ranges.withColumn("_header_bytes", F.length(header))
    body = F.substr("_text", F.col("_header_bytes") + 1)
    return materialize(
        ranges.select(
            *files.columns,
            "_offset",
            "_header_bytes",
            F.octet_length("_lines").alias("_n_bytes"),
            F.is_valid_utf8(F.col("_lines").cast("string")).alias("_is_utf8"),
            _scan_record_boundaries(body, starts_quoted=False).alias("_if_plain"),
            _scan_record_boundaries(body, starts_quoted=True).alias("_if_quoted"),
        )
    )


def _scan_record_boundaries(lines: Column, starts_quoted: bool) -> Column:
    """Return the ``n_records`` starting in ``lines``, the bytes ``skipped`` before the first, and ``ends_quoted``."""

    def summarize(records: Column) -> Column:
        ends_quoted = F.element_at(records, -1) != "."
        n_records = F.size(records) - int(starts_quoted) - (~ends_quoted).cast("int")
        skipped = F.length(records[0]) - 1 if starts_quoted else F.lit(0)
        return F.struct(
            n_records.alias("n_records"),
            skipped.alias("skipped"),
            ends_quoted.alias("ends_quoted"),
        )

    # A leading quote reopens the field. The sentinel line parses as its own record unless a field is still open.
    padded_lines = F.concat(F.lit('"' if starts_quoted else ""), lines, F.lit("\n."))
    return F.transform(
        F.array(F.regexp_extract_all(padded_lines, F.lit(RECORD_PATTERN), 0)), summarize
    )[0]


def _compute_part_boundaries(ranges: DataFrame, path_col: str) -> DataFrame:
    """Return the ranges where a record or the file starts, with their part's byte offsets and first record number."""
    offset_window = Window.partitionBy(path_col).orderBy("_offset")
    running_window, preceding_window, file_window = (
        offset_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (0, -1, Window.unboundedFollowing)
    )
    # A range either resets the quote state to a fixed value, preserves it, or flips it. The current state
    # is therefore the value at the last reset, toggled once for every flip since.
    after_plain, after_quoted = (
        F.col(f"{scan_col}.ends_quoted").cast("int")
        for scan_col in ("_if_plain", "_if_quoted")
    )
    flips = (after_plain > after_quoted).cast("int")
    ranges = ranges.withColumn("_n_flips", F.sum(flips).over(running_window))
    last_reset = F.last(
        F.when(after_plain == after_quoted, after_plain + F.col("_n_flips")),
        ignorenulls=True,
    )
    starts_quoted = (
        F.zeroifnull(last_reset.over(preceding_window)) + F.col("_n_flips") - flips
    ) % 2 == 1
    ranges = ranges.withColumn(
        "_true",
        F.when(starts_quoted, F.col("_if_quoted")).otherwise(F.col("_if_plain")),
    )

    ranges_with_offsets = ranges.withColumns(
        {
            "_start": F.zeroifnull(F.sum("_n_bytes").over(preceding_window))
            + F.col("_true.skipped"),
            "first_record_no": F.zeroifnull(
                F.sum("_true.n_records").over(preceding_window) + 1
            ),
            "_header_bytes": F.max("_header_bytes").over(preceding_window),
            "_is_utf8": F.bool_and("_is_utf8").over(file_window),
        }
    )
    parts = ranges_with_offsets.filter("_offset = 0 OR _true.n_records > 0")
    return parts.withColumn(
        "_end", F.coalesce(F.lead("_start").over(offset_window), "length")
    )


def _find_line_start(source: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    if offset == 0:
        return 0
    for position in range(offset - 1, limit, _SEEK_BYTES):
        if (
            newline_index := source.read_at(
                min(_SEEK_BYTES, limit - position), position
            ).find(b"\n")
        ) >= 0:
            return position + newline_index + 1
    return limit


def _read_lines(source: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that start within a byte range."""
    end = min(end, source.size())
    line_start = _find_line_start(source, start, end)
    return (
        source.read_at(
            _find_line_start(source, end, source.size()) - line_start, line_start
        )
        if line_start < end
        else b""
    )


def _read_part(
    encoding: str,
    source: pa.NativeFile,
    header_bytes: int | None,
    start: int,
    end: int,
    is_utf8: bool | None,
) -> bytes:
    """Read a part as UTF-8, prefixed with its file's header. ``is_utf8`` is None for unvalidated single-part files."""
    content = (
        source.read_at(header_bytes, 0) if header_bytes else b""
    ) + source.read_at(end - start, start)
    content = content.removeprefix(UTF8_BOM)
    with suppress(UnicodeDecodeError):
        if is_utf8 is not False:
            content.decode()
            return content
    return decoded_text(content, encoding).encode()
