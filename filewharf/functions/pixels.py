"""What SQL cannot read from one image file: a PNG's pixels."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from filewharf.functions.content import PNG_SIGNATURE, decompress_chunks

# PNG colour types.
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
_SAMPLES_PER_PIXEL = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}
# PNG row filters.
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
_BAND_BYTES = 8 << 20
# One step along the diagonals costs about as much as this many bytes in a plain loop.
_BYTES_PER_STEP = 100


def png_colour_stats(content: bytes) -> dict | None:
    """A PNG's pixel count, mean colour and blankness; none unless it is 8-bit, non-interlaced and intact."""
    n_pixels = 0
    sums = np.zeros(3, np.int64)
    first = None
    is_blank = True
    try:
        for pixels in _iter_rgb_bands(content):
            first = pixels[0] if first is None else first
            is_blank = is_blank and bool((pixels == first).all())
            n_pixels += len(pixels)
            sums += pixels.sum(axis=0, dtype=np.int64)
    except (ValueError, LookupError, struct.error, zlib.error):
        return None
    if not n_pixels:
        return None
    red, green, blue = sums / n_pixels
    return {
        "n_pixels": n_pixels,
        "mean_red": red,
        "mean_green": green,
        "mean_blue": blue,
        "is_blank": is_blank,
    }


def _iter_rgb_bands(content: bytes) -> Iterator[np.ndarray]:
    """The pixels in bands of rows, so that memory does not depend on the image's height. Grey has one column."""
    chunks: dict[bytes, list[bytes]] = {}
    position = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, name = struct.unpack_from(">I4s", content, position)
        chunks.setdefault(name, []).append(
            content[position + 8 : position + 8 + length]
        )
        position += length + 12
    width, height, depth, colour, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"][0]
    )
    if depth != 8 or interlaced:
        raise ValueError("Only 8-bit, non-interlaced images are decoded")
    step = _SAMPLES_PER_PIXEL[colour]
    palette = (
        np.frombuffer(chunks[b"PLTE"][0], np.uint8).reshape(-1, 3)
        if colour == PALETTE
        else None
    )

    above = np.zeros((width, step), np.uint8)
    row_bytes = 1 + width * step
    for band in _rechunk(
        decompress_chunks(b"".join(chunks[b"IDAT"])),
        row_bytes * (_BAND_BYTES // row_bytes + 1),
    ):
        lines = np.frombuffer(band, np.uint8).reshape(-1, row_bytes)
        if (height := height - len(lines)) < 0:
            break
        rows = _unfilter_band(
            lines[:, 0], lines[:, 1:].reshape(len(lines), width, step), above
        )
        above, pixels = rows[-1], rows.reshape(-1, step)
        yield (
            palette[pixels[:, 0]]
            if colour == PALETTE
            else pixels[:, : 1 if step < 3 else 3]
        )
    if height:
        raise ValueError("The pixel data does not end with the last row")


def _rechunk(pieces: Iterator[bytes], size: int) -> Iterator[bytearray]:
    waiting = bytearray()
    for piece in pieces:
        waiting += piece
        while len(waiting) >= size:
            yield waiting[:size]
            del waiting[:size]
    if waiting:
        yield waiting


def _unfilter_band(
    methods: np.ndarray, filtered: np.ndarray, above: np.ndarray
) -> np.ndarray:
    if methods.max() > _PAETH:
        raise ValueError("Unknown row filter")
    height, width, step = filtered.shape
    if np.count_nonzero(methods >= _AVERAGE) * width * step < _BYTES_PER_STEP * (
        height + width
    ):
        return np.array(
            [
                above := _unfilter_row(method, row, above)
                for method, row in zip(methods.tolist(), filtered)
            ]
        )

    # A pixel depends on those left of and above it, so the pixels of one rising diagonal can be decoded at once.
    framed = np.zeros((height + 1, width + 1, step), np.int16)
    framed[0, 1:], framed[1:, 1:] = above, filtered
    flat = framed.reshape(-1, step)
    for diagonal in range(2, height + width + 1):
        top = max(1, diagonal - width)
        bottom = min(height, diagonal - 1)
        start, stop = top * width + diagonal, bottom * width + diagonal + 1
        own, left, up, corner = (
            flat[start - back : stop - back : width]
            for back in (0, 1, width + 1, width + 2)
        )
        to_left = abs(up - corner)
        to_up = abs(left - corner)
        to_corner = abs(left + up - 2 * corner)
        nearest = np.where(
            to_left <= np.minimum(to_up, to_corner),
            left,
            np.where(to_up <= to_corner, up, corner),
        )
        own[:] = (
            own
            + np.choose(
                methods[top - 1 : bottom, None], [0, left, up, left + up >> 1, nearest]
            )
            & 0xFF
        )
    return framed[1:, 1:].astype(np.uint8)


def _unfilter_row(method: int, row: np.ndarray, above: np.ndarray) -> np.ndarray:
    if method == _NONE:
        return row
    if method == _SUB:
        return row.cumsum(axis=0, dtype=np.uint8)
    if method == _UP:
        return row + above
    # The other two predict each byte from the decoded one on its left, which no operation on one row can do.
    step = row.shape[1]
    ups, decoded = above.tobytes(), bytearray(step)
    for value, up, corner in zip(row.tobytes(), ups, bytes(step) + ups):
        left = decoded[-step]
        if method == _AVERAGE:
            prediction = (left + up) >> 1
        else:
            to_left = abs(up - corner)
            to_up = abs(left - corner)
            to_corner = abs(left + up - 2 * corner)
            prediction = (
                left
                if to_left <= to_up and to_left <= to_corner
                else up if to_up <= to_corner else corner
            )
        decoded.append((value + prediction) & 0xFF)
    return np.frombuffer(decoded, np.uint8, offset=step).reshape(row.shape)
