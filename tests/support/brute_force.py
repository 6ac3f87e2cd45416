"""Simple, unoptimized reference parsers for the file formats. They share no code with the library."""

import re
import zlib
from datetime import date
from decimal import Decimal

from tests.support.tables import read_rows

ORDER_HEADER = "order_no,line_no,product,note,quantity,unit_price,order_date"


def list_volume_files(tables_dir, folder):
    return [
        file
        for file in read_rows(tables_dir, "volume_files")
        if file["path"].split("/")[-2:-1] == [folder]
    ]


def integer(text, bits=64):
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def money(text):
    return (
        Decimal(text)
        if re.fullmatch(r"-?[0-9]+(\.[0-9][0-9]?)?", text)
        and abs(Decimal(text)) < 10**16
        else None
    )


def day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def parse_csv(content):
    """Parse CSV character by character, returning the header and a (fields, quotes_closed) pair per record."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    try:
        text = content.decode()
    except UnicodeDecodeError:
        text = content.decode("cp932", "replace").translate(
            dict.fromkeys([0x80, *range(0xF8F0, 0xF8F4)], 0xFFFD)
        )
    header, body, *_ = [*re.split("\r?\n", text, maxsplit=1), ""]
    records = []
    fields = [""]
    state = "start"
    is_blank = True
    for position, character in enumerate(body):
        if state == "quoted":
            state = "after quote" if character == '"' else state
            fields[-1] += character.strip('"')
        elif body.startswith("\r\n", position):
            continue
        elif character == "\n":
            records += [] if is_blank else [(fields, True)]
            fields, state, is_blank = [""], "start", True
            continue
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        else:
            fields[-1] += character
            state = "plain"
        is_blank = False
    return header, records + ([] if is_blank else [(fields, state != "quoted")])


def validate_orders(file):
    """Validate an order CSV file and return its accepted and rejected rows."""
    header, records = parse_csv(file["content"])
    if header != ORDER_HEADER:
        return [], [
            (file["path"], 0, "header" if file["content"] else "empty", None, None)
        ]
    parsers = [
        integer,
        lambda text: integer(text, 32),
        str,
        str,
        lambda text: integer(text, 32),
        money,
        day,
    ]
    accepted, rejected = [], []
    for record_no, (fields, quotes_closed) in enumerate(records, 1):
        values = [parse(text) if text else None for parse, text in zip(parsers, fields)]
        invalid_fields = [
            (name, text)
            for name, text, value in zip(header.split(","), fields, values)
            if text and value is None
        ]
        if not quotes_closed or len(fields) != 7:
            rejected.append((file["path"], record_no, "shape", None, None))
        elif invalid_fields:
            rejected.append((file["path"], record_no, "value", *invalid_fields[0]))
        else:
            accepted.append((file["path"], record_no, *values))
    return accepted, rejected


def build_order_line_history(tables_dir):
    """Map each (order_no, line_no) key to its accepted records as (modified_at, record) pairs, oldest first."""
    history = {}
    for file in sorted(
        list_volume_files(tables_dir, "csv"),
        key=lambda file: (file["modified_at"], file["path"]),
    ):
        for record in validate_orders(file)[0]:
            if None not in record[2:4]:
                history.setdefault(record[2:4], []).append(
                    (file["modified_at"], record)
                )
    return history


def parse_pdf(content):
    """Parse a PDF with regexes and return (pages, error). Only supports PDFs from the sample tables and tests."""
    for error, has_error in {
        "not_pdf": not content.startswith(b"%PDF-"),
        "truncated": b"%%EOF" not in content[-1024:],
        "encrypted": b"/Encrypt" in content,
        "unsupported_font": b"/Type0" in content and b"/ToUnicode" not in content,
    }.items():
        if has_error:
            return None, error
    objects = dict(
        re.findall(r"(?s)(\d+) 0 obj\n(.*?)\nendobj", content.decode("latin-1"))
    )

    def read_stream(parent, key):
        body = objects[re.search(rf"/{key} (\d+)", parent)[1]]
        data = body.partition("stream\n")[2].removesuffix("\nendstream")
        return (
            zlib.decompress(data.encode("latin-1")).decode("latin-1")
            if "/FlateDecode" in body
            else data
        )

    def collect_pages(object_id):
        kids = re.search(r"/Kids \[(.*?)\]", objects[object_id])
        return (
            [
                page
                for kid in re.findall(r"(\d+) 0 R", kids[1])
                for page in collect_pages(kid)
            ]
            if kids
            else [objects[object_id]]
        )

    unicode_map = {}
    for font in [body for body in objects.values() if "/ToUnicode" in body]:
        for line in re.findall(r"(?m)^<.*>$", read_stream(font, "ToUnicode")):
            *codes, target = (int(digits, 16) for digits in re.findall(r"\w+", line))
            unicode_map.update(
                {
                    code: chr(target + code - codes[0])
                    for code in range(codes[0], codes[-1] + 1)
                }
            )

    def decode_text(line):
        raw = b""
        for literal, digits in re.findall(r"\(((?:\\.|[^\\)])*)\)|<(\w*)>", line):
            unescaped = re.sub(
                r"\\(\d{3}|.)",
                lambda match: chr(int(match[1], 8)) if match[1].isdigit() else match[1],
                literal,
            )
            raw += unescaped.encode("latin-1") + bytes.fromhex(digits)
        codes = (high * 256 + low for high, low in zip(raw[::2], raw[1::2]))
        return (
            "".join(map(unicode_map.get, codes))
            if unicode_map
            else raw.decode("cp1252")
        )

    root = re.search(r"/Pages (\d+) 0 R", objects["1"])[1]
    return [
        "\n".join(
            map(
                decode_text,
                re.findall(r".*[)>\]] T[jJ]", read_stream(page, "Contents")),
            )
        )
        for page in collect_pages(root)
    ], None


def build_page_rows(content):
    pages, error = parse_pdf(content)
    return (
        [(0, None, error)]
        if error
        else [(page_no, text, None) for page_no, text in enumerate(pages, 1)]
    )


def extract_order_fields(pages):
    """Extract the order number, date and total from a document's pages."""
    text = "\n".join(pages or [])

    def find_value(*labels):
        label_spans = sorted(
            (text.find(f"{label}: "), len(label) + 2)
            for label in labels
            if f"{label}: " in text
        )
        return (
            re.split("[ \t\r\n]", text[sum(label_spans[0]) :])[0] if label_spans else ""
        )

    order_no = find_value("Order", "注文")
    total = find_value("Total", "合計")
    return (
        integer(order_no) if len(order_no) <= 18 and "-" not in order_no else None,
        day(find_value("Date", "日付")),
        money(total) if "-" not in total else None,
    )
