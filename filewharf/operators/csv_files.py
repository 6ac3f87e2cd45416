"""Parse CSV files stored in DataFrame rows into numbered, typed records.

Spark's CSV source uses one encoding for all files, does not number records and repairs malformed input,
so it cannot account for every record. This module splits records with regular expressions in the JVM,
in the same stage as the scan. Python is only used to decode files that are not UTF-8.

The unit of work is a part: a ``body`` of complete records, plus its file's ``header`` line and
``is_empty`` flag, and ``first_record_no``, which is 0 for the first part of a file. A file stored in a
row is a single part; ``csv_ranges`` splits files of any size into multiple parts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filewharf.functions.content import starts_with
from filewharf.functions.values import BIGINT, DATE, INT, MONEY, TEXT, ValueType
from filewharf.operators.common import make_file_udf, with_expensive_column

UTF8_BOM = b"\xef\xbb\xbf"
WINDOWS_31J = "cp932"
# The characters Python's codec produces for bytes 80, A0 and FD to FF, which are undefined in Windows-31J.
_CP932_UNDEFINED_CHARS = re.compile("[\x80\uf8f0-\uf8f3]")

# RFC 4180, except that a quote only opens a field at its very start, and an unclosed one runs to
# the end of the file. All quantifiers are possessive to avoid backtracking and stack use on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
FIRST_LINE_PATTERN = r"\A(?:[^\r\n]++|\r(?!\n))*+"


def decode_files(files: DataFrame, fallback_encoding: str = WINDOWS_31J) -> DataFrame:
    """Decode each file's ``content`` and replace it with the columns of a single part."""
    decode_udf = make_file_udf(
        files.sparkSession,
        lambda content: decoded_text(content, fallback_encoding),
        "string",
    )
    n_bom_bytes = F.when(starts_with("content", UTF8_BOM), len(UTF8_BOM)).otherwise(0)
    without_bom = (
        files.withColumns(
            {"is_empty": F.octet_length("content") == 0, "first_record_no": F.lit(0)}
        )
        .withColumn("content", F.substr("content", n_bom_bytes + 1))
        .withColumn("_utf8", F.try_validate_utf8(F.col("content").cast("string")))
    )
    non_utf8_content = F.when(F.isnull("_utf8"), F.col("content"))
    return with_header_and_body(
        without_bom, F.coalesce("_utf8", decode_udf(non_utf8_content))
    ).drop("content", "_utf8")


def decoded_text(content: bytes, encoding: str) -> str:
    """Decode ``content``, replacing bytes that are undefined in ``encoding`` with U+FFFD."""
    text = content.decode(encoding, "replace")
    return (
        _CP932_UNDEFINED_CHARS.sub("\ufffd", text) if encoding == WINDOWS_31J else text
    )


def with_header_and_body(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``header``, the first line of ``text`` regardless of quoting, and ``body``, the remainder."""
    return (
        with_expensive_column(rows, "_text", text)
        .withColumn("header", F.regexp_extract("_text", FIRST_LINE_PATTERN, 0))
        .withColumn("body", F.substr("_text", F.length("header") + 1))
        .drop("_text")
    )


def split_records(parts: DataFrame) -> DataFrame:
    """Explode each part into one row per record, with ``record_no``, ``raw`` text, ``fields`` and ``is_closed``.

    The header is emitted as record 0, so every file has at least one row. Empty lines are skipped.
    """
    header = F.array_repeat("header", (F.col("first_record_no") == 0).cast("int"))
    records = F.concat(header, F.regexp_extract_all("body", F.lit(RECORD_PATTERN), 0))
    numbered = parts.select(
        *parts.drop("body").columns, F.posexplode(records).alias("record_no", "raw")
    )
    numbered = numbered.withColumn(
        "record_no", F.col("first_record_no") + F.col("record_no")
    )

    raw = F.col("raw")
    has_quote = F.col("raw").contains('"')
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), raw), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = F.when(has_quote, F.transform(quoted_fields, _unquote)).otherwise(
        F.split(raw, ",")
    )
    has_unclosed_quote = has_quote & raw.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
    )
    return with_expensive_column(
        numbered.withColumn("is_closed", ~has_unclosed_quote), "fields", fields
    )


def profile_columns(parts: DataFrame, types: Mapping[str, ValueType]) -> DataFrame:
    """Compute ``n_files``, ``n_values``, ``n_empty`` and per-type ``n_{name}`` counts by ``header`` and column ``index``.

    Records are only counted if their quotes are closed and their field count matches the comma-split header.
    """
    decoded = parts.select("header", "body", "first_record_no").filter("header != ''")
    decoded = decoded.withColumns(
        {"layout": F.sha2("header", 256), "n_columns": F.size(F.split("header", ","))}
    )
    # Each header line becomes one null cell per column, so files are counted in the same pass.
    # Only the first cell carries the header text, so per-cell cost does not grow with the column count.
    is_header = F.col("record_no") == 0
    text = F.col("text")
    cells = (
        split_records(decoded)
        .filter(
            is_header | (F.col("is_closed") & (F.size("fields") == F.col("n_columns")))
        )
        .withColumn(
            "fields",
            F.when(is_header, F.array_repeat(F.lit(None), "n_columns")).otherwise(
                F.col("fields")
            ),
        )
        .select(
            "layout",
            F.when(is_header, F.col("raw")).alias("line"),
            F.posexplode("fields").alias("index", "text"),
        )
        .withColumn("line", F.when(F.col("index") == 0, F.col("line")))
    )
    counts = {
        "n_files": F.count_if(text.isNull()),
        "n_values": F.count_if(text != ""),
        "n_empty": F.count_if(text == ""),
        **{
            f"n_{name}": F.count(value_type.parse(text))
            for name, value_type in types.items()
        },
    }
    return (
        cells.groupBy("layout", "index", "line")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("header", F.max("line").over(Window.partitionBy("layout")))
        .groupBy("layout", "header", "index")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .drop("layout")
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema of a CSV file (ordered header columns and their types) and its non-UTF-8 fallback encoding."""

    columns: Mapping[str, ValueType]
    fallback_encoding: str = WINDOWS_31J

    def check(self, files: DataFrame, *keep_cols: str) -> DataFrame:
        """Decode the files stored in the ``content`` column and validate them with :meth:`check_parts`."""
        return self.check_parts(
            decode_files(files.select(*keep_cols, "content"), self.fallback_encoding),
            *keep_cols,
        )

    def check_parts(self, parts: DataFrame, *keep_cols: str) -> DataFrame:
        """Validate every file and record in one pass. Each row's ``status`` is one of:

        - ``taken``: a file with the expected header;
        - ``refused``: a file that is empty or has an unexpected header (``reason`` is ``empty`` or ``header``);
        - ``accepted``: a valid record of a ``taken`` file, with its typed values; empty fields are null;
        - ``rejected``: a record that is malformed or has an unparseable value (``reason`` is ``shape`` or ``value``).

        Refused files keep their first line in ``raw``, and rejected records their text. An unparseable
        value is reported in ``column_name`` and ``bad_value``.
        """
        records = self._with_misfit(self._with_values(self._records(parts)))
        is_header = F.col("record_no") == 0
        is_valid = F.isnull("reason")
        reason = (
            F.when(is_header, F.col("refusal"))
            .when(F.isnull("values"), "shape")
            .when(F.isnotnull("misfit"), "value")
        )
        status = (
            F.when(is_header & is_valid, "taken")
            .when(is_header, "refused")
            .when(is_valid, "accepted")
            .otherwise("rejected")
        )
        return records.withColumn("reason", reason).select(
            *keep_cols,
            "record_no",
            *(
                F.when(is_valid, F.col("values")[name]).alias(name)
                for name in self.columns
            ),
            "reason",
            F.get(F.lit(list(self.columns)), "misfit").alias("column_name"),
            F.get("fields", "misfit").alias("bad_value"),
            F.when(~is_valid, F.col("raw")).alias("raw"),
            status.alias("status"),
        )

    def _records(self, parts: DataFrame) -> DataFrame:
        """Split the parts into records. A file with a file-level error (``refusal``) yields only its header."""
        file_error = F.when(F.col("is_empty"), "empty").when(
            F.col("header") != ",".join(self.columns), "header"
        )
        body = F.when(F.isnull("refusal"), F.col("body")).otherwise("")
        return split_records(
            parts.withColumn("refusal", file_error).withColumn("body", body)
        )

    def _with_values(self, records: DataFrame) -> DataFrame:
        """Add the typed ``values`` of each data record with closed quotes and the expected field count."""
        is_well_formed = (
            (F.col("record_no") > 0)
            & F.col("is_closed")
            & (F.size("fields") == len(self.columns))
        )
        values = (
            value_type.parse(F.get("fields", index)).alias(name)
            for index, (name, value_type) in enumerate(self.columns.items())
        )
        return with_expensive_column(
            records, "values", F.when(is_well_formed, F.struct(*values))
        )

    def _with_misfit(self, records: DataFrame) -> DataFrame:
        """Add ``misfit``, the index of the first non-empty field that failed to parse."""
        invalid_indices = (
            F.when(
                F.col("values")[name].isNull() & (F.get("fields", index) != ""), index
            )
            for index, name in enumerate(self.columns)
        )
        # A separate plan step also keeps the codegen methods small enough for the JVM to compile.
        return with_expensive_column(
            records,
            "misfit",
            F.when(F.isnotnull("values"), F.coalesce(*invalid_indices)),
        )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the accepted, typed records from the output of :meth:`CsvLayout.check`."""
    return validated_df.filter("status = 'accepted'").drop(
        "status", "reason", "column_name", "bad_value", "raw"
    )


def quarantined_records(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the refused files and rejected records from the output of :meth:`CsvLayout.check`."""
    invalid_df = validated_df.filter("status IN ('refused', 'rejected')")
    return invalid_df.select(
        *keep_cols, "record_no", "reason", "column_name", "bad_value", "raw"
    )


ORDER_LINES = CsvLayout(
    {
        "order_no": BIGINT,
        "line_no": INT,
        "product": TEXT,
        "note": TEXT,
        "quantity": INT,
        "unit_price": MONEY,
        "order_date": DATE,
    }
)
