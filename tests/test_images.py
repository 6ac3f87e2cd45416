"""Tests for the image jobs. All images built here, including the corrupt ones, are synthetic."""

import random
import struct

import numpy as np
import pytest

from filewharf.functions.pixels import png_colour_stats
from filewharf.plans.images import image_pixel_stats, load_images
from tests.support.brute_force import list_volume_files
from tests.support.compare import assert_rows_equal
from tests.support.documents import build_jpeg, build_png, build_png_chunk
from tests.support.tables import VOLUME_PATH, make_volume_file_row

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
SAMPLES_PER_PIXEL = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}


def blank(colour_type, height=2, width=3):
    return np.zeros((height, width, SAMPLES_PER_PIXEL[colour_type]), np.uint8)


def test_parses_headers_and_flags_invalid_images(spark, make_tables):
    valid_png = build_png(blank(RGB), RGB)
    invalid_fields = (False, None, None, None)
    cases = [
        (valid_png, ("png", True, 3, 2, 3)),
        (build_png(blank(GREY), GREY), ("png", True, 3, 2, 1)),
        (build_png(blank(GREY_ALPHA), GREY_ALPHA), ("png", True, 3, 2, 1)),
        (build_png(blank(PALETTE), PALETTE), ("png", True, 3, 2, 3)),
        (build_png(blank(RGBA), RGBA), ("png", True, 3, 2, 4)),
        (build_png(blank(RGB, width=0), RGB), ("png", *invalid_fields)),
        (valid_png[:16] + b"\xff" + valid_png[17:], ("png", *invalid_fields)),
        (valid_png[:8] + build_png_chunk(b"IEND", b""), ("png", *invalid_fields)),
        (valid_png[:-1], ("png", *invalid_fields)),
        (valid_png + b"\n", ("png", *invalid_fields)),
        (build_jpeg(40_000, 2, 1), ("jpeg", True, 40_000, 2, 1)),
        (build_jpeg(5, 4, 3, comment=build_jpeg(1, 1, 1)), ("jpeg", True, 5, 4, 3)),
        (build_jpeg(5, 0, 3), ("jpeg", *invalid_fields)),
        (build_jpeg(5, 4, 3)[:-2], ("jpeg", *invalid_fields)),
        (b"\xff\xd8\xff\xd9", ("jpeg", *invalid_fields)),
        (b"%PDF-", (None, *invalid_fields)),
        (b"", (None, *invalid_fields)),
    ]
    files = [
        make_volume_file_row(f"image/.{n}.png", content)
        for n, (content, _) in enumerate(cases)
    ]
    images_df = load_images(
        spark,
        make_tables(
            volume_files=[*files, make_volume_file_row("image/old/a.png", valid_png)]
        ),
    )
    assert_rows_equal(
        images_df,
        [(file["path"], *expected) for file, (_, expected) in zip(files, cases)],
    )


def test_pixel_stats_match_source_pixels_for_every_colour_type_and_filter(
    spark, make_tables
):
    rng = np.random.default_rng(1)
    palette = rng.integers(256, size=(256, 3), dtype=np.uint8)
    files, expected = [], []
    for colour_type, samples_per_pixel in SAMPLES_PER_PIXEL.items():
        for filters in [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)]:
            for height, width in [(1, 1), (7, 1), (9, 11), (130, 90)]:
                samples = rng.integers(
                    256, size=(height, width, samples_per_pixel), dtype=np.uint8
                )
                channels = [0, 0, 0] if samples_per_pixel < 3 else [0, 1, 2]
                rgb = (
                    palette[samples[..., 0]]
                    if colour_type == PALETTE
                    else samples[..., channels]
                )
                files.append(
                    make_volume_file_row(
                        f"image/{len(files)}",
                        build_png(samples, colour_type, filters, palette),
                    )
                )
                expected.append(
                    (
                        files[-1]["path"],
                        height * width,
                        *rgb.mean(axis=(0, 1)).tolist(),
                        height == 1,
                    )
                )
    assert_rows_equal(
        image_pixel_stats(spark, make_tables(volume_files=files)), expected
    )


@pytest.mark.parametrize("height, width", [(1, 1), (40, 1), (1, 40), (33, 17)])
def test_diagonal_decoding_is_correct_across_band_boundaries(
    monkeypatch, height, width
):
    monkeypatch.setattr("filewharf.functions.pixels._BAND_BYTES", 150)
    monkeypatch.setattr("filewharf.functions.pixels._BYTES_PER_STEP", 0)
    samples = np.random.default_rng(2).integers(
        256, size=(height, width, 3), dtype=np.uint8
    )
    stats = png_colour_stats(build_png(samples, RGB, filters=(4, 3, 2, 1, 0, 4, 4)))
    assert [
        stats[f"mean_{colour}"] for colour in ("red", "green", "blue")
    ] == samples.mean(axis=(0, 1)).tolist()


def test_blank_check_ignores_alpha_and_palette_indices_and_undecodable_images_are_dropped(
    spark, make_tables
):
    varied_alpha = blank(RGBA)
    varied_index = blank(PALETTE)
    varied_alpha[0, 0, 3] = varied_index[0, 0, 0] = 1
    contents = {
        "alpha": build_png(varied_alpha, RGBA),
        "palette": build_png(
            varied_index, PALETTE, palette=np.full((2, 3), 9, np.uint8)
        ),
        "short palette": build_png(
            varied_index, PALETTE, palette=np.zeros((1, 3), np.uint8)
        ),
        "deep": build_png(blank(RGB), RGB, depth=16),
        "interlaced": build_png(blank(RGB), RGB, interlace=1),
        "unknown filter": build_png(blank(RGB), RGB, filters=(7,)),
        "bad deflate": build_png(blank(RGB), RGB).replace(b"x\x9c", b"xx"),
        "no width": build_png(blank(RGB, width=0), RGB),
        "cut": build_png(blank(RGB), RGB)[:-1],
    }
    tables = make_tables(
        volume_files=[
            make_volume_file_row(f"image/{name}", content)
            for name, content in contents.items()
        ]
    )
    expected = [
        (f"{VOLUME_PATH}/image/alpha", 6, 0.0, 0.0, 0.0, True),
        (f"{VOLUME_PATH}/image/palette", 6, 9.0, 9.0, 9.0, True),
    ]
    assert_rows_equal(image_pixel_stats(spark, tables), expected)


def test_sample_images_match_jvm_decoder(spark, sample_tables, tmp_path):
    files = list_volume_files(sample_tables, "image")
    for index, file in enumerate(files):
        (tmp_path / str(index)).write_bytes(file["content"])
    images = (
        spark.read.format("image")
        .load(str(tmp_path))
        .select("image.*")
        .filter("width > 0")
        .collect()
    )
    complete_images = {
        file["path"]: (file["content"], image)
        for image in images
        if (file := files[int(image.origin.rpartition("/")[2])])["content"].endswith(
            (b"\xff\xd9", b"\xaeB`\x82")
        )
    }
    valid_df = (
        load_images(spark, sample_tables)
        .filter("is_valid")
        .select("path", "width", "height")
    )
    assert_rows_equal(
        valid_df,
        [
            (path, image.width, image.height)
            for path, (_, image) in complete_images.items()
        ],
    )

    expected = []
    for path, (content, image) in complete_images.items():
        if content.startswith(b"\x89PNG"):
            samples = np.frombuffer(image.data, np.uint8).reshape(-1, image.nChannels)
            rgb = samples[:, [2, 1, 0] if image.nChannels > 1 else [0, 0, 0]]
            expected.append(
                (
                    path,
                    len(rgb),
                    *rgb.mean(axis=0).tolist(),
                    bool((rgb == rgb[0]).all()),
                )
            )
    assert_rows_equal(image_pixel_stats(spark, sample_tables), expected)


def parse_reference_jpeg_size(content):
    offset = 0
    while content[offset : offset + 1] == b"\xff" and offset + 10 <= len(content):
        marker, length, _, height, width, n_components = struct.unpack_from(
            ">BHBHHB", content, offset + 1
        )
        if marker >> 4 == 0xC and marker not in (0xC4, 0xC8, 0xCC):
            return (
                (width, height, 1 if n_components == 1 else 3)
                if width and height
                else None
            )
        offset += (
            1
            if marker == 0xFF
            else 2 if marker == 1 or 0xD0 <= marker <= 0xD8 else 2 + length
        )


def test_jpeg_parsing_has_no_segment_limit_and_matches_reference(spark, make_tables):
    frames = [
        build_jpeg(7, 9, 1)[6:-2],
        build_jpeg(300, 2, 4)[6:-2].replace(b"\xc0", b"\xc2"),
        b"\xff\xc0\x00",
    ]
    other_segments = [
        b"\xff",
        b"\xff\xd0",
        b"\xff\x01",
        b"\xff\xc4\x00\x03a",
        b"\xff\xe1\x00\x00",
        b"\xff\xe1\xff\xff",
        b"a",
    ]
    thumbnail = b"\xff\xe1\x00\x0f" + frames[0]
    rng = random.Random(4)
    bodies = [
        b"".join(
            rng.choices([*frames, *other_segments, thumbnail], k=rng.randrange(1, 8))
        )
        for _ in range(400)
    ]
    bodies += [
        padding + frames[0]
        for padding in (b"\xff" * 70_000, b"\xff\xfe\x00\x02" * 9_000, thumbnail * 3)
    ]
    files = [
        make_volume_file_row(f"image/{n}", b"\xff\xd8\xff" + body + b"\xff\xd9")
        for n, body in enumerate(bodies)
    ]
    actual_df = load_images(spark, make_tables(volume_files=files)).select(
        "path", "width", "height", "n_channels"
    )
    assert_rows_equal(
        actual_df,
        [
            (file["path"], *(parse_reference_jpeg_size(file["content"]) or [None] * 3))
            for file in files
        ],
    )
