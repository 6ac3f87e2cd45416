"""Tokenizer and parser for PDF objects and content streams, reading input in bounded-size chunks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Streams are decompressed and read in chunks. A token within _LOOKAHEAD bytes of a chunk's end may span chunks.
_CHUNK_BYTES = 1 << 16
_LOOKAHEAD = 64

# Skips whitespace, comments and the common text-positioning operators before each token.
_TOKEN = re.compile(
    rb"""[\s\0]* (?: (?: %[^\r\n]*(?![^\r\n]) | T\* | [-\d.]+\ [-\d.]+\ Td\b ) [\s\0]* )*
    (?: /(?P<name>[^\s\0()<>\[\]/%]*) | (?P<open><<|\[) | (?P<close>>>|\]) | <(?P<hex>[0-9A-Fa-f\s]*)>
    | \((?P<plain>[^()\\\r]*)\) | (?P<literal>\() | (?P<pointer>\d+)\s+\d+\s+R\b
    | (?P<number>[-+]?(?:\d+\.?\d*|\.\d+)) | (?P<keyword>[^\s\0()<>\[\]/%]+) | (?P<end>\Z) )""",
    re.VERBOSE,
)
_UNFINISHED_HEX = re.compile(rb"(?:<[0-9A-Fa-f\s]*|>)\Z")
_PARENTHESIS = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)|\r\n?", re.DOTALL)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
# Compressed inline image data has no declared length, so look for an EI marker followed by plain-text operators.
_END_OF_IMAGE = re.compile(rb"[\s>]EI(?=\Z|\s(?:[\s -~]{9}|[\s -~]*\Z))")
_SAMPLES_PER_PIXEL = {"RGB": 3, "DeviceRGB": 3, "CMYK": 4, "DeviceCMYK": 4}


class PdfError(Exception):
    """Raised when text cannot be extracted from a file. The argument is the reason reported in error rows."""


class IndirectRef(NamedTuple):
    number: int


class _Scanner:
    """Reads tokens from ``data`` and then from the chunks in ``more``, buffering only unconsumed input."""

    def __init__(self, data: bytes, position: int, more: Iterable[bytes]):
        self.data = data
        self.position = position
        self.more = more and iter(more)

    def token(self) -> tuple[str, bytes]:
        while True:
            match = _TOKEN.match(self.data, self.position)
            if not (match or _UNFINISHED_HEX.search(self.data, self.position)):
                raise PdfError("unreadable")
            kind, text, end = (
                (match.lastgroup, match[match.lastgroup], match.end())
                if match
                else (None, None, None)
            )
            if kind == "literal":
                text, end = _parse_literal_string(self.data, end)
            if not self.more or (
                end is not None and end + _LOOKAHEAD <= len(self.data)
            ):
                break
            rest = self.data[self.position :]
            if kind == "end":
                # Of the skipped input, only an unterminated comment needs to carry over to the next chunk.
                rest = (
                    b"%"
                    if b"%" in rest[max(rest.rfind(b"\n"), rest.rfind(b"\r")) + 1 :]
                    else b""
                )
            self._refill(rest)
        if end is None:
            raise PdfError("unreadable")
        self.position = end
        return kind, text

    def skip_image(self, n_bytes: int) -> None:
        """Skip at least ``n_bytes`` of inline image data, up to and including the EI marker."""
        self.position += n_bytes
        while True:
            match = _END_OF_IMAGE.search(self.data, self.position)
            if not self.more or (match and match.end() + _LOOKAHEAD <= len(self.data)):
                break
            bytes_to_skip = max(self.position - len(self.data), 0)
            self._refill(
                self.data[max(self.position, len(self.data) - 2 * _LOOKAHEAD) :]
            )
            self.position = bytes_to_skip
        self.position = match.end()

    def _refill(self, rest: bytes) -> None:
        """Refill the buffer to at least twice the unconsumed input, so that long tokens are read in linear time."""
        chunks = [rest]
        bytes_needed = max(len(rest), _CHUNK_BYTES)
        for chunk in self.more:
            chunks.append(chunk)
            if (bytes_needed := bytes_needed - len(chunk)) <= 0:
                break
        else:
            self.more = None
        self.data, self.position = b"".join(chunks), 0


def parse_statements(
    data: bytes, position: int = 0, more: Iterable[bytes] = ()
) -> Iterator[tuple[str, list, int]]:
    """Yield ``(keyword, operands, end position)`` for each statement, with an empty keyword at end of input."""
    scanner = _Scanner(data, position, more)
    stack = [[]]
    while True:
        kind, text = scanner.token()
        if kind == "name" or (
            kind == "keyword" and text in (b"true", b"false", b"null")
        ):
            stack[-1].append(text.decode("latin-1"))
        elif kind == "number":
            stack[-1].append(float(text) if b"." in text else int(text))
        elif kind == "pointer":
            stack[-1].append(IndirectRef(int(text)))
        elif kind in ("plain", "literal"):
            stack[-1].append(text)
        elif kind == "hex":
            digits = "".join(text.decode().split())
            stack[-1].append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif kind == "open":
            stack.append([])
        elif kind == "close":
            items = stack.pop()
            stack[-1].append(
                items
                if text == b"]"
                else dict(zip(items[::2], items[1::2], strict=True))
            )
        else:
            (operands,) = stack
            yield text.decode("latin-1"), operands, scanner.position
            if kind == "end":
                return
            if text == b"ID":
                scanner.skip_image(
                    _min_inline_image_bytes(dict(zip(operands[::2], operands[1::2])))
                )
            stack = [[]]


def _min_inline_image_bytes(header: dict) -> int:
    """Return a lower bound on an inline image's data size from its header, which may use abbreviated or full keys."""

    def get_entry(short_key: str, long_key: str, default):
        return header.get(short_key, header.get(long_key, default))

    bits_per_pixel = get_entry("BPC", "BitsPerComponent", 1) * _SAMPLES_PER_PIXEL.get(
        str(get_entry("CS", "ColorSpace", "")), 1
    )
    size = get_entry("H", "Height", 0) * (
        (get_entry("W", "Width", 0) * bits_per_pixel + 7) // 8
    )
    return 0 if get_entry("F", "Filter", None) else max(size, 0)


def _parse_literal_string(data: bytes, start: int) -> tuple[bytes, int | None]:
    """Parse the literal string opened just before ``start``. Return its value and end offset (None if unterminated)."""
    depth = 1
    for match in _PARENTHESIS.finditer(data, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if not depth:
            return _ESCAPE.sub(_unescape, data[start : match.start()]), match.end()
    return b"", None


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups()
    if octal:
        return bytes([int(octal, 8) % 256])
    return _ESCAPE_SEQUENCES.get(character, character) if character else b"\n"
