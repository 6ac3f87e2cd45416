"""Append new examples to the train and eval splits as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.operators.splits import FORMAT_OPTIONS, SPLITS, read_splits, assign_split
from filewharf.sources.output import Output
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay


def split_writer(
    examples: DataFrame, key_col: str, split: str, output: Output
) -> DataStreamWriter:
    """Build a writer that appends the examples in ``split`` to its directory as JSON Lines.

    Split assignment depends only on the key, so the query is stateless and examples are never reassigned.
    The file sink's metadata log prevents duplicates after a restart.
    """
    writer = (
        examples.filter(assign_split(key_col) == split)
        .writeStream.format("json")
        .options(**FORMAT_OPTIONS["json"])
    )
    return writer.options(
        path=output.path(split), checkpointLocation=output.path(f"progress/{split}")
    )


def stream_export_splits(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the labelled texts into splits, then read back each example and return it with its body length."""
    output = Output(spark, out_dir)
    replay = Replay(output, tables_dir, n_portions, bytes_per_batch)
    examples = replay.stream("text_examples")
    replay.run(*(split_writer(examples, "doc_key", split, output) for split in SPLITS))
    exported = read_splits(spark, output.uri, examples.schema)
    return exported.select(
        "example_id",
        "split",
        "doc_key",
        F.length("body").cast("bigint").alias("n_chars"),
    )
