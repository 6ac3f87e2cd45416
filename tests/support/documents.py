"""Build small PDF, PNG and JPEG test files with known content."""

import struct
import zlib

WIN_ANSI_FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def build_pdf_stream(data, compress=False):
    data, filter_entry = (
        (zlib.compress(data), b" /Filter /FlateDecode") if compress else (data, b"")
    )
    return b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
        len(data),
        filter_entry,
        data,
    )


def build_pdf_from_objects(objects, trailer=b""):
    """Build a PDF from objects numbered from 1. The first object must be the catalog."""
    content = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_no, body in enumerate(objects, 1):
        xref_table += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_no, body)
    trailer_template = (
        b"trailer\n<< /Size %d /Root 1 0 R %s>>\nstartxref\n%d\n%%%%EOF\n"
    )
    return (
        content
        + xref_table
        + trailer_template % (len(objects) + 1, trailer, len(content))
    )


def build_pdf_from_streams(
    streams, font=WIN_ANSI_FONT, cmap=b"", compress=False, trailer=b""
):
    """Build a PDF with one page per content stream.

    Pages are stored in reverse order, in subtrees of the page tree, and inherit their font.
    """
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        None,
        font,
        build_pdf_stream(cmap, compress),
    ]
    kids = []
    for data in reversed(streams):
        object_no = len(objects) + 1
        objects.append(build_pdf_stream(data, compress))
        objects.append(
            b"<< /Type /Page /MediaBox [0 0 595.5 842] /Contents %d 0 R >>" % object_no
        )
        objects.append(b"<< /Type /Pages /Kids [%d 0 R] >>" % (object_no + 1))
        kids.insert(0, b"%d 0 R" % (object_no + 2))
    objects[1] = (
        b"<< /Type /Pages /Kids [%s] /Resources << /Font << /F1 3 0 R >> >> >>"
        % b" ".join(kids)
    )
    return build_pdf_from_objects(objects, trailer)


def build_pdf(*pages, compress=False):
    """Build a PDF with the given page texts, using a composite font that supports any character."""
    codes = {
        character: code for code, character in enumerate(sorted(set("".join(pages))), 1)
    }
    mappings = "\n".join(
        f"<{code:04X}> <{character.encode('utf-16-be').hex()}>"
        for character, code in codes.items()
    )

    def encode_line(line):
        return f"<{''.join(f'{codes[character]:04x}' for character in line)}> Tj T*\n"

    streams = [
        (
            f"BT /F1 10 Tf {''.join(map(encode_line, page.split(chr(10))))} ET"
            if page
            else ""
        )
        for page in pages
    ]
    font = b"<< /Type /Font /Subtype /Type0 /Encoding /Identity-H /ToUnicode 4 0 R >>"
    cmap = f"begincmap {len(codes)} beginbfchar\n{mappings}\nendbfchar endcmap"
    return build_pdf_from_streams(
        [stream.encode() for stream in streams], font, cmap.encode(), compress
    )


def build_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def build_png(samples, colour_type, filters=(0,), palette=None, depth=8, interlace=0):
    """Build a PNG from a (height, width, channels) array, cycling through ``filters`` row by row."""
    height, width, n_channels = samples.shape
    data, prev_row = b"", bytes(width * n_channels)
    for row_no in range(height):
        row, filter_type = samples[row_no].tobytes(), filters[row_no % len(filters)]
        neighbours = zip(
            bytes(n_channels) + row, prev_row, bytes(n_channels) + prev_row
        )
        data += bytes(
            [
                filter_type,
                *(
                    (value - _predict(filter_type, *adjacent)) % 256
                    for value, adjacent in zip(row, neighbours)
                ),
            ]
        )
        prev_row = row
    compressed = zlib.compress(data)
    chunks = [
        build_png_chunk(
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, interlace),
        ),
        build_png_chunk(b"PLTE", palette.tobytes()) if palette is not None else b"",
        build_png_chunk(b"IDAT", compressed[:5]),
        build_png_chunk(b"IDAT", compressed[5:]),
        build_png_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def build_jpeg(width, height, n_components, comment=b""):
    """Build a baseline JPEG with header segments only and no image data."""
    frame = (
        struct.pack(">BHHB", 8, height, width, n_components)
        + b"\x01\x11\x00" * n_components
    )
    segments = (
        b"\xff" + marker + struct.pack(">H", len(data) + 2) + data
        for marker, data in [(b"\xfe", comment), (b"\xc0", frame)]
    )
    return b"\xff\xd8" + b"".join(segments) + b"\xff\xd9"


def _predict(filter_type, left, up, upper_left):
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return {1: left, 2: up, 3: (left + up) // 2, 4: paeth}.get(filter_type, 0)
