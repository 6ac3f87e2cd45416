"""Metadata and pixel statistics for the files in the volumes' image folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filewharf.operators.common import repartition_small_scan
from filewharf.operators.images import describe_images, pixel_stats
from filewharf.sources.tables import read_stored_files


def load_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the stored images with format, size, channel count and a validity flag."""
    return describe_images(read_stored_files(spark, tables_dir, "image"), "path")


def image_pixel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the stored PNGs to flag blank images and compute each image's mean colour. Alpha is ignored."""
    return pixel_stats(
        repartition_small_scan(read_stored_files(spark, tables_dir, "image"), "path"),
        "path",
    )
