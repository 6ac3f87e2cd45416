"""Decode the character codes of PDF pages to text in Spark SQL.

Map lookups in Spark are linear scans, so each font is converted to a lookup array indexed by code. The
array is built once for all pages in a row, from the codes they use, so the per-character cost does not
depend on the number of entries in the font.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "\ufffd"
# The codes at which WinAnsi differs from Latin-1.
_WIN_ANSI_EXTRAS = bytes(range(0x80, 0xA0))


def decode_page_texts(pages_col: str, fonts_col: str) -> Column:
    """Decode the text of each page in ``pages_col``, whose lines reference ``fonts_col`` by index.

    Unmapped codes become U+FFFD. If ranges overlap, the last one takes precedence.
    """
    used_codes = f"sort_array(array_distinct(flatten(filter(flatten({pages_col}), line -> line.font = font_no).codes)))"
    font_lookup = _let_expr(
        "range_nos",
        _range_index_expr("font.ranges"),
        _lookup_array_expr(used_codes, "{}", _decode_code_expr("font.ranges", "item")),
    )
    mapped_text = (
        "array_join(transform(line.codes, code -> texts[line.font][code]), '')"
    )
    line_text = f"if(line.font IS NULL, {_decode_win_ansi_expr('line.win_ansi')}, {mapped_text})"
    page_texts = rf"transform({pages_col}, page -> array_join(transform(page, line -> {line_text}), '\n'))"
    return F.expr(
        _let_expr(
            "texts",
            f"transform({fonts_col}, (font, font_no) -> {font_lookup})",
            page_texts,
        )
    )


def _let_expr(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated once, even when referenced in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _lookup_array_expr(sorted_items: str, code_template: str, value: str) -> str:
    """Build an array that maps each code to the ``value`` of the first ``item`` with an equal or higher code."""
    n_codes = f"{code_template.format('item')} - coalesce({code_template.format('get(items, n - 1)')}, -1)"
    return _let_expr(
        "items",
        sorted_items,
        f"flatten(transform(items, (item, n) -> array_repeat({value}, int({n_codes}))))",
    )


def _range_index_expr(ranges: str) -> str:
    """Map each code to the last range containing it, indexed from the end. Unmapped codes get a higher range."""
    # Each key packs the code into its high 32 bits and the range index into its low 32 bits, so keys sort by both.
    radix = 1 << 32
    keys = f"sequence(range.low * {radix} + place + 1, range.high * {radix} + place + 1, {radix})"
    sorted_keys = (
        f"sort_array(flatten(transform(reverse({ranges}), (range, place) -> {keys})))"
    )
    return _lookup_array_expr(sorted_keys, f"{{}} DIV {radix}", f"int(item % {radix})")


def _decode_code_expr(ranges: str, code: str) -> str:
    """Decode a code to its range's text, incrementing the last character by the code's offset in the range."""
    last_char = "right(range.text, 1)"
    code_point = f"ascii({last_char}) + {code} - range.low"
    text = f"""CASE
        WHEN {code} = range.low THEN range.text
        WHEN {code} > range.low AND {last_char} NOT IN ('', '{_REPLACEMENT_CHAR}')
            AND ({code_point} < {0xD800} OR {code_point} >= {0xE000} AND {code_point} <= {0x10FFFF})
        THEN format_string('%s%c', left(range.text, length(range.text) - 1), {code_point})
        ELSE '{_REPLACEMENT_CHAR}' END"""
    return _let_expr(
        "range", f"try_element_at({ranges}, -get(range_nos, {code}))", text
    )


def _decode_win_ansi_expr(encoded: str) -> str:
    latin1_chars = _WIN_ANSI_EXTRAS.decode("latin-1")
    win_ansi_chars = _WIN_ANSI_EXTRAS.decode("cp1252", "replace")
    translated = f"translate(decode({encoded}, 'ISO-8859-1'), '{latin1_chars}', '{win_ansi_chars}')"
    return f"if(string({encoded}) RLIKE '[^ -~]', {translated}, string({encoded}))"
