"""Extract headers and pixel statistics from images. Formats are detected by content, never by file name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filewharf.functions.content import detect_file_format, is_truncated, read_uint_be
from filewharf.functions.pixels import GREY, GREY_ALPHA, RGBA, png_colour_stats
from filewharf.operators.common import make_file_udf, with_expensive_column

# JPEG markers: start-of-frame (SOF) markers, standalone markers with no payload, and padding before a marker.
_FRAME_MARKERS = [
    marker for marker in range(0xFFC0, 0xFFD0) if marker not in (0xFFC4, 0xFFC8, 0xFFCC)
]
_STANDALONE_MARKERS = [0xFF01, *range(0xFFD0, 0xFFD9)]
_PADDING_MARKER = 0xFFFF


def describe_images(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each file's ``format`` and ``is_valid``, plus ``width``, ``height`` and ``n_channels`` if it is valid.

    A valid image is a PNG or JPEG with positive dimensions and its format's end marker. Runs entirely in the JVM.
    """
    detected_format = detect_file_format("content")
    images = files.withColumn(
        "format", F.when(detected_format.isin("png", "jpeg"), detected_format)
    )
    header = F.when(F.col("format") == "png", _parse_png_header()).when(
        F.col("format") == "jpeg", _parse_jpeg_header()
    )
    images = with_expensive_column(images, "header", header)

    has_dimensions = (F.zeroifnull("header.width") > 0) & (
        F.zeroifnull("header.height") > 0
    )
    images = images.withColumn(
        "is_valid", has_dimensions & ~is_truncated("content", F.col("format"))
    )
    images = images.withColumn("header", F.when(F.col("is_valid"), F.col("header")))
    return images.select(*keep_cols, "format", "is_valid", "header.*")


def pixel_stats(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute ``n_pixels``, the mean of each colour channel and ``is_blank`` for each complete, decodable PNG."""
    colour_stats_udf = make_file_udf(
        files.sparkSession,
        png_colour_stats,
        "struct<n_pixels: bigint, mean_red: double, mean_green: double, mean_blue: double, is_blank: boolean>",
    )
    pngs = files.filter(
        (detect_file_format("content") == "png")
        & ~is_truncated("content", F.lit("png"))
    )
    decoded = with_expensive_column(
        pngs.filter(_parse_png_header().isNotNull()),
        "stats",
        colour_stats_udf(F.col("content")),
    )
    return decoded.filter("stats IS NOT NULL").select(*keep_cols, "stats.*")


def _parse_png_header() -> Column:
    """Parse the IHDR chunk, which is at a fixed offset."""
    colour_type = read_uint_be("content", 25, 1)
    header = F.struct(
        read_uint_be("content", 16, 4).alias("width"),
        read_uint_be("content", 20, 4).alias("height"),
        F.when(colour_type.isin(GREY, GREY_ALPHA), 1)
        .when(colour_type == RGBA, 4)
        .otherwise(3)
        .alias("n_channels"),
    )
    return F.when(F.substring("content", 13, 4) == F.lit(b"IHDR"), header)


def _parse_jpeg_header() -> Column:
    """Parse the frame header by scanning segments in order, since a byte search could match a thumbnail's frame."""

    def parse_header(content: Column) -> Column:
        # F.aggregate cannot exit early. Two nested folds allow one step per byte with only O(sqrt(n)) no-op iterations.
        iterations = F.array_repeat(
            F.lit(0), F.ceil(F.sqrt(F.octet_length(content))).cast("int")
        )

        def iterate(
            step: Callable, initial_state: Column, finish: Callable | None = None
        ) -> Column:
            return F.aggregate(
                iterations,
                initial_state,
                lambda state, _: F.when(state["goes_on"], step(state)).otherwise(state),
                finish,
            )

        skip_segments = partial(
            iterate, lambda state: _skip_segment(content, state["at"])
        )
        return iterate(
            skip_segments,
            _scan_state(F.lit(0), True),
            lambda state: _parse_frame_header(content, state["at"]),
        )

    # Every reference to a binary column copies its bytes; binding it to a lambda argument avoids that.
    return F.transform(F.array("content"), parse_header)[0]


def _scan_state(offset: Column, should_continue: bool) -> Column:
    return F.struct(offset.alias("at"), F.lit(should_continue).alias("goes_on"))


def _skip_segment(content: Column, offset: Column) -> Column:
    """Advance the scan by one segment, stopping at a frame marker or at any bytes that are not a marker."""
    marker = read_uint_be(content, offset, 2)
    length = read_uint_be(content, offset + 2, 2)
    stride = (
        F.when(marker == _PADDING_MARKER, 1)
        .when(marker.isin(_STANDALONE_MARKERS), 2)
        .otherwise(2 + length)
    )
    is_skippable = (marker >= 0xFF00) & ~marker.isin(_FRAME_MARKERS)
    return F.when(is_skippable, _scan_state(offset + stride, True)).otherwise(
        _scan_state(offset, False)
    )


def _parse_frame_header(content: Column, offset: Column) -> Column:
    n_components = read_uint_be(content, offset + 9, 1)
    header = F.struct(
        read_uint_be(content, offset + 7, 2).alias("width"),
        read_uint_be(content, offset + 5, 2).alias("height"),
        F.when(n_components == 1, 1).otherwise(3).alias("n_channels"),
    )
    return F.when(
        read_uint_be(content, offset, 2).isin(_FRAME_MARKERS)
        & n_components.isNotNull(),
        header,
    )
