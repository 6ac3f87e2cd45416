"""Incrementally update the volumes as load requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.operators.downloads import split_failures
from filewharf.operators.loader import Loader
from filewharf.plans.ingest import STORED_FILE_COLUMNS
from filewharf.sources.host import Host, RecordedHost
from filewharf.sources.output import Output
from filewharf.streaming.replay import BYTES_PER_BATCH, Replay


def ingest_writer(requests: DataFrame, host: Host, loader: Loader) -> DataStreamWriter:
    """Build a writer that loads each micro-batch of requests.

    The loader's ``receipts`` table is the only state. It prevents a late request from an older run
    from overwriting a newer file, so late requests never need to be dropped.
    """

    def load_batch(batch_df: DataFrame, batch_no: int) -> None:
        loader.load(batch_df, host.narrowed_to(batch_df), f"batch{batch_no}")

    return requests.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", loader.output.path("progress")
    )


def stream_ingest_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    n_portions: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the load requests and return each stored file with the successful download count for its path."""
    loader = Loader(Output(spark, out_dir), root)
    replay = Replay(loader.output, tables_dir, n_portions, bytes_per_batch)
    replay.run(
        ingest_writer(
            replay.stream("load_requests"),
            RecordedHost.from_tables(spark, tables_dir),
            loader,
        )
    )

    succeeded, _ = split_failures(loader.downloads.read())
    save_counts = succeeded.groupBy("dest_path").agg(F.count("*").alias("n_saves"))
    return (
        loader.receipts.read()
        .select(STORED_FILE_COLUMNS)
        .join(save_counts, "dest_path")
    )
