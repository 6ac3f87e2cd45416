"""Assign, write and read deterministic train/eval splits.

An export is written in one pass to a hidden staging folder, so a failed write leaves volumes unchanged. Its
files are then moved into ``train`` and ``eval``, and the volume's ``_export.json`` manifest is replaced to list
them, which commits both splits for readers in a single step. Finally, files from earlier exports are
moved to the volume's ``_replaced`` folder, where they stay until a retention policy expires them.
Concurrent exports to the same volume are not supported.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filewharf.sources.filesystem import (
    list_entry_names,
    exists,
    list_file_lengths,
    map_files,
    open_filesystem,
    qualify_path,
    read_bytes,
    staging_folder,
    write_bytes,
)
from filewharf.sources.many import for_each_row

SPLITS = ("train", "eval")

# By default, the JSON source drops null fields, truncates timestamp microseconds and rejects very long strings.
FORMAT_OPTIONS = {
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "maxStringLen": str(2**31 - 1),
    },
    "parquet": {},
}

_NUM_BUCKETS = 10_000
_MANIFEST_FILE = "_export.json"
_EXPORT_FILE_PATTERN = re.compile(r"export-[0-9a-f]{32}-part-.*")


def assign_split(
    key: Column | str, eval_fraction: float = 0.2, seed: int = 42
) -> Column:
    """Assign ``train`` or ``eval`` from a seeded hash of the key's string value; null keys go to ``train``.

    Equal keys get the same split, and assignments are stable when rows are reordered or added.
    """
    if not 0 <= eval_fraction <= 1:
        raise ValueError(f"eval_fraction must lie between 0 and 1, not {eval_fraction}")
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")
    bucket = (
        F.conv(
            F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key_str)), 1, 8), 16, 10
        ).cast("bigint")
        % _NUM_BUCKETS
    )
    return F.when(bucket < round(eval_fraction * _NUM_BUCKETS), "eval").otherwise(
        "train"
    )


def write_splits(
    rows: DataFrame, volume: str, file_format: str = "json"
) -> dict[str, int]:
    """Write the rows to ``{volume}/train`` and ``{volume}/eval`` by ``split``, and return the count per split.

    Replaces any earlier export. Fails before writing if either folder contains a non-export file,
    because a trainer that loads the whole folder would mix it into the examples.
    """
    volume = qualify_path(rows.sparkSession, volume)
    for split in SPLITS:
        unexpected_files = [
            name
            for name in list_entry_names(f"{volume}/{split}")
            if not _EXPORT_FILE_PATTERN.fullmatch(name)
        ]
        if unexpected_files:
            raise FileExistsError(
                f"{volume}/{split} holds {unexpected_files[0]!r}, which no earlier export wrote"
            )

    counts = Observation()
    observed_df = rows.observe(
        counts,
        *(F.count(F.when(F.col("split") == split, 1)).alias(split) for split in SPLITS),
    )
    with staging_folder(volume) as staging_dir:
        observed_df.write.save(
            staging_dir, file_format, partitionBy="split", **FORMAT_OPTIONS[file_format]
        )
        _publish(staging_dir, volume)
    return counts.get


def write_volume_splits(
    rows: DataFrame, volumes: DataFrame, root: str, file_format: str = "json"
) -> None:
    """Replace the export of each distinct ``volume_path`` in ``volumes``, under ``root``, with its matching ``rows``.

    All volumes are written in one pass, and a large volume is split across tasks. A volume without rows gets
    an empty export. Non-export files are left in place, and :func:`read_splits` ignores them.
    """
    root = qualify_path(rows.sparkSession, root)
    rebalanced_df = rows.withColumn("volume_path", F.sha2("volume_path", 256)).hint(
        "rebalance", "volume_path", "split"
    )
    with staging_folder(root) as staging_dir:
        rebalanced_df.write.save(
            staging_dir,
            file_format,
            partitionBy=["volume_path", "split"],
            **FORMAT_OPTIONS[file_format],
        )

        def publish_volume(volume: Row) -> None:
            digest = hashlib.sha256(volume.volume_path.encode()).hexdigest()
            _publish(f"{staging_dir}/volume_path={digest}", root + volume.volume_path)

        for_each_row(volumes.select("volume_path").distinct(), publish_volume)


def read_splits(
    spark: SparkSession,
    volume: str,
    schema: StructType | str,
    file_format: str = "json",
) -> DataFrame:
    """Read a volume's last committed export, adding each row's folder as ``split``. Fails on missing or corrupt files.

    Without a manifest, as when a stream wrote the folders, all files in them are read.
    """
    volume = qualify_path(spark, volume)
    paths = {split: [f"{volume}/{split}"] for split in SPLITS}
    if exists(f"{volume}/{_MANIFEST_FILE}"):
        manifest = json.loads(read_bytes(f"{volume}/{_MANIFEST_FILE}"))
        paths = {
            split: _validate_exported_files(f"{volume}/{split}", manifest[split])
            for split in SPLITS
        }
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **FORMAT_OPTIONS[file_format])
    )
    train_df, eval_df = (
        reader.load(paths[split]).withColumn("split", F.lit(split)) for split in SPLITS
    )
    return train_df.unionByName(eval_df)


def _validate_exported_files(
    folder: str, expected_lengths: dict[str, int]
) -> list[str]:
    """Check file lengths, since JSON Lines truncated at a line boundary still parse, and return the file paths."""
    actual_lengths = list_file_lengths(folder)
    for name, length in expected_lengths.items():
        if actual_lengths.get(name) != length:
            raise OSError(
                f"{folder}/{name} was exported with {length} bytes, but has {actual_lengths.get(name, 'gone')}"
            )
    return [f"{folder}/{name}" for name in expected_lengths]


def _publish(staging_dir: str, volume: str) -> None:
    prefix = f"export-{uuid.uuid4().hex}-"
    staged_files = {
        split: _list_data_files(f"{staging_dir}/split={split}") for split in SPLITS
    }
    try:
        for split in SPLITS:
            _move_files(
                staged_files[split],
                f"{staging_dir}/split={split}",
                f"{volume}/{split}",
                prefix,
            )
        manifest = {
            split: {
                prefix + name: length for name, length in staged_files[split].items()
            }
            for split in SPLITS
        }
        write_bytes(
            f"{volume}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1).encode()
        )
    finally:
        _retire_unlisted(volume)


def _retire_unlisted(volume: str) -> None:
    """Move export files that are not in the manifest (superseded or left by failed runs) to ``_replaced``."""
    manifest = (
        json.loads(read_bytes(f"{volume}/{_MANIFEST_FILE}"))
        if exists(f"{volume}/{_MANIFEST_FILE}")
        else {}
    )
    for split in SPLITS:
        export_files = set(
            filter(
                _EXPORT_FILE_PATTERN.fullmatch, list_entry_names(f"{volume}/{split}")
            )
        )
        if stale_files := export_files.difference(manifest.get(split, ())):
            _move_files(
                stale_files, f"{volume}/{split}", f"{volume}/_replaced", f"{split}-"
            )


def _list_data_files(folder: str) -> dict[str, int]:
    return {
        name: length
        for name, length in sorted(list_file_lengths(folder).items())
        if name.startswith("part-")
    }


def _move_files(names: Iterable[str], source: str, target: str, prefix: str) -> None:
    (filesystem, source), (_, target) = open_filesystem(source), open_filesystem(target)
    filesystem.create_dir(target)
    list(
        map_files(
            filesystem,
            lambda name: filesystem.move(
                f"{source}/{name}", f"{target}/{prefix}{name}"
            ),
            names,
        )
    )
