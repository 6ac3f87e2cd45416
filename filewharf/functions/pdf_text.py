"""Split a simple PDF file into page and font rows, and extract each page's character codes.

Supports classic xref tables, uncompressed or Flate streams, and fonts that use WinAnsi or a ToUnicode
CMap. Anything else is reported as an error rather than guessed at. A page depends only on its file's
forms and fonts, so Spark can process it in any task. ``pdf_fonts`` decodes the codes to text.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

from filewharf.functions.content import decompress_chunks
from filewharf.functions.pdf_syntax import PdfError, IndirectRef, parse_statements

# A page or form XObject: its raw content streams, and the font and form indexes for the resource names they use.
CANVAS_SCHEMA = """struct<
    streams: array<struct<data: binary, is_packed: boolean>>,
    names: struct<fonts: map<string, int>, forms: map<string, int>>,
    error: string>"""
# A ToUnicode CMap: the code width in bytes, and code ranges with the text of each range's first code.
FONT_SCHEMA = (
    "struct<width: int, ranges: array<struct<low: int, high: int, text: string>>>"
)
# The output of one text-showing operator: WinAnsi bytes, or character codes for a font with a CMap.
LINE_SCHEMA = "struct<win_ansi: binary, font: int, codes: array<int>>"

_CHUNK_BYTES = 1 << 16
_XREF_LINE = re.compile(rb"(\d+) +(\d+)(?: +([nf]))?")
_TEXT_SHOWING_OPERATORS = {"Tj", "TJ", "'", '"'}
# There are only 65,536 codes, so a CMap with over 16 times that many definitions is treated as corrupt.
_MAX_DEFINITIONS = 1 << 20
_SMALL_CMAP_BYTES = 4 << 10
_CORRUPTION_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
    OverflowError,
    RecursionError,
    struct.error,
    zlib.error,
)


@contextmanager
def _wrap_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise PdfError("unreadable") from error


@_wrap_corruption_errors()
def split_file(content: bytes) -> dict:
    """Split a PDF into ``pages`` (in page-tree order), ``forms`` and ``fonts``. Pages stay compressed; images are dropped."""
    if re.search(rb"/Encrypt\b", content.rpartition(b"trailer")[2]):
        raise PdfError("encrypted")
    reader = _PdfReader(content)
    if not (
        pages := [
            {"streams": reader.streams(page), "names": names}
            for page, names in reader.pages()
        ]
    ):
        raise PdfError("unreadable")
    return {"pages": pages, "forms": reader.forms, "fonts": reader.fonts}


@_wrap_corruption_errors()
def shown_lines(
    pages: list[dict], forms: list[dict], font_widths: list[int]
) -> list[list[tuple]]:
    """For each page, return one ``LINE_SCHEMA`` tuple per text-showing operator, including those in forms it draws."""
    form_cache: dict[tuple, list[tuple]] = {}

    def build_line(encoded: bytes, font: int | None) -> tuple:
        if font is None:
            return encoded, None, None
        return (
            None,
            font,
            (
                struct.unpack(f">{len(encoded) // 2}H", encoded)
                if font_widths[font] == 2
                else tuple(encoded)
            ),
        )

    def iter_lines(canvas: dict, names: dict, font: int | None) -> Iterator[tuple]:
        if canvas.get("error"):
            raise PdfError(canvas["error"])
        font_indexes = dict(names["fonts"])
        form_indexes = dict(names["forms"])
        font_stack = []
        chunks = chain.from_iterable(
            chain(_pieces(**stream), [b"\n"]) for stream in canvas["streams"]
        )
        for operator, operands, _ in parse_statements(b"", more=chunks):
            if operator == "Tf":
                font = font_indexes[operands[0]]
            elif operator in _TEXT_SHOWING_OPERATORS:
                text_parts = operands[-1] if operator == "TJ" else operands[-1:]
                yield build_line(
                    b"".join(part for part in text_parts if isinstance(part, bytes)),
                    font,
                )
            elif operator == "q":
                font_stack.append(font)
            elif operator == "Q" and font_stack:
                font = font_stack.pop()
            elif operator == "Do" and operands[0] in form_indexes:
                form = forms[form_indexes[operands[0]]]
                form_names = form.get("names") or names
                if (cache_key := (id(form), id(form_names), font)) not in form_cache:
                    form_cache[cache_key] = list(iter_lines(form, form_names, font))
                yield from form_cache[cache_key]

    return [list(iter_lines(page, page["names"], None)) for page in pages]


class _PdfReader:
    """Locates a PDF's objects through its xref tables and parses them lazily."""

    def __init__(self, content: bytes):
        self.content = content
        self.trailer = {}
        self.offsets = {}
        self.objects = {}
        self.fonts = []
        self.font_nos = {}
        self.forms = []
        self.form_nos = {}
        self.names = {}
        xref_offset = int(content.rpartition(b"startxref")[2].split()[0])
        seen = set()
        while xref_offset is not None:
            if xref_offset in seen or not content.startswith(b"xref", xref_offset):
                raise PdfError("unreadable")
            seen.add(xref_offset)
            end = content.index(b"trailer", xref_offset)
            object_number = 0
            for first_field, _, entry_type in _XREF_LINE.findall(
                content, xref_offset, end
            ):
                if entry_type == b"n":
                    self.offsets.setdefault(object_number, int(first_field))
                object_number = object_number + 1 if entry_type else int(first_field)
            _, (trailer,), _ = next(parse_statements(content, end + len(b"trailer")))
            self.trailer = trailer | self.trailer
            xref_offset = trailer.get("Prev")

    def pages(self) -> list[tuple[dict, dict]]:
        """Return each page with its resource names. Fonts are validated here so font errors precede corruption errors."""
        pages, seen = [], set()
        stack = [(self.get(self.trailer["Root"])["Pages"], {})]
        while stack:
            ref, inherited_resources = stack.pop()
            if ref in seen:
                raise PdfError("unreadable")
            seen.add(ref)
            node = self.get(ref)
            resources = self.get(node.setdefault("Resources", inherited_resources))
            if node["Type"] == "Page":
                pages.append((node, self._names(resources)))
            else:
                stack += [
                    (child, resources) for child in reversed(self.get(node["Kids"]))
                ]
        return pages

    def streams(self, page: dict) -> list[dict]:
        contents = page.get("Contents", [])
        return list(
            map(
                self._stream,
                (
                    self.get(contents)
                    if isinstance(self.get(contents), list)
                    else [contents]
                ),
            )
        )

    def get(self, value):
        return self._object(value)[1][0] if isinstance(value, IndirectRef) else value

    def _object(self, ref: IndirectRef) -> tuple:
        if ref not in self.objects:
            statements = parse_statements(self.content, self.offsets[ref.number])
            keyword, header, _ = next(statements)
            if (keyword, header[0]) != ("obj", ref.number):
                raise PdfError("unreadable")
            self.objects[ref] = next(statements)
        return self.objects[ref]

    def _stream(self, ref: IndirectRef) -> dict:
        _, (header,), start = self._object(ref)
        start += 2 if self.content.startswith(b"\r\n", start) else 1
        end = start + self.get(header["Length"])
        stream_filter = self.get(header.get("Filter"))
        end_keyword, _, _ = next(parse_statements(self.content, end))
        if end_keyword != "endstream" or stream_filter not in (
            None,
            "FlateDecode",
            ["FlateDecode"],
        ):
            raise PdfError("unreadable")
        return {"data": self.content[start:end], "is_packed": bool(stream_filter)}

    def _names(self, resources: dict) -> dict:
        if id(resources) not in self.names:
            fonts = {
                name: self._font_no(self.get(font))
                for name, font in self.get(resources.get("Font", {})).items()
            }
            xobjects = {
                name: self._form_no(ref)
                for name, ref in self.get(resources.get("XObject", {})).items()
            }
            forms = {
                name: index for name, index in xobjects.items() if self.forms[index]
            }
            self.names[id(resources)] = {"fonts": fonts, "forms": forms}
        return self.names[id(resources)]

    def _font_no(self, font: dict) -> int | None:
        width = 2 if font.get("Subtype") == "Type0" else 1
        if "ToUnicode" not in font:
            if width == 2:
                raise PdfError("unsupported_font")
            return None
        if (key := (font["ToUnicode"], width)) not in self.font_nos:
            self.fonts.append(
                {
                    "width": width,
                    "ranges": _get_cmap_ranges(
                        width, **self._stream(font["ToUnicode"])
                    ),
                }
            )
            self.font_nos[key] = len(self.fonts) - 1
        return self.font_nos[key]

    def _form_no(self, ref: IndirectRef) -> int:
        """Return an XObject's index in ``forms``. Images get an empty row; form errors are deferred until it is drawn."""
        if ref not in self.form_nos:
            self.form_nos[ref] = len(self.forms)
            self.forms.append(form := {})
            try:
                with _wrap_corruption_errors():
                    if (header := self.get(ref)).get("Subtype") == "Form":
                        form["streams"] = [self._stream(ref)]
                        form["names"] = (
                            self._names(self.get(header["Resources"]))
                            if "Resources" in header
                            else None
                        )
            except PdfError as error:
                form["error"] = str(error)
        return self.form_nos[ref]


def _pieces(data: bytes, is_packed: bool) -> Iterator[bytes]:
    return decompress_chunks(data, _CHUNK_BYTES) if is_packed else iter([data])


def _get_cmap_ranges(
    width: int, data: bytes, is_packed: bool
) -> list[tuple[int, int, str]]:
    """Return a CMap's ranges. Files often share CMaps, so each worker caches many small ones and a few large ones."""
    return (_small_maps if len(data) <= _SMALL_CMAP_BYTES else _large_maps)(
        width, data, is_packed
    )


def _parse_cmap(width: int, data: bytes, is_packed: bool) -> list[tuple[int, int, str]]:
    ranges, n_defined = [], 0
    for keyword, operands, _ in parse_statements(b"", more=_pieces(data, is_packed)):
        if stride := {"endbfchar": 2, "endbfrange": 3}.get(keyword):
            for low, high, target in zip(
                operands[::stride],
                operands[stride - 2 :: stride],
                operands[stride - 1 :: stride],
            ):
                codes = range(
                    int.from_bytes(low, "big"),
                    min(int.from_bytes(high, "big") + 1, 256**width),
                )
                if (n_defined := n_defined + len(codes)) > _MAX_DEFINITIONS:
                    raise PdfError("unreadable")
                if isinstance(target, list):
                    ranges += [
                        (code, code, target[offset])
                        for offset, code in enumerate(codes)
                    ]
                elif codes:
                    ranges.append((codes[0], codes[-1], target))
    return [
        (low, high, target.decode("utf-16-be", "replace"))
        for low, high, target in ranges
    ]


_small_maps = lru_cache(maxsize=256)(_parse_cmap)
_large_maps = lru_cache(maxsize=8)(_parse_cmap)
