"""Replay the input tables as streaming sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filewharf.sources.output import Output
from filewharf.sources.tables import SCHEMAS, read_table

BYTES_PER_BATCH = 8 << 30
SINGLE_FILE_CHUNKS = 3

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "load_requests": "requested_at",
    "listing_responses": "received_at",
    "download_responses": "logged_at",
    "volume_files": "modified_at",
    "text_examples": "created_at",
}


def read_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in ``path`` in size-limited micro-batches, using the schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Start the writers from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class Replay:
    """Exposes the tables in ``tables_dir`` as streams and runs writers over them.

    A directory table is read in place, and each run processes the files added since the previous one.
    A single-file table cannot be read incrementally, so its transformed rows are backfilled to a landing
    directory in three equal arrival-time intervals, with a query restart after each. Setting
    ``n_portions`` forces a backfill in that many chunks regardless of the table's layout.
    """

    def __init__(
        self,
        output: Output,
        tables_dir: str,
        n_portions: int = 0,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ):
        self.output = output
        self.tables_dir = tables_dir
        self.n_portions = n_portions
        self.bytes_per_batch = bytes_per_batch
        self._backfills: list[_Backfill] = []

    def stream(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return ``table`` as a stream with ``transform`` applied. The transform must operate row by row."""
        spark = self.output.spark
        rows = read_table(self.output.spark, self.tables_dir, table)
        is_single_file = [uri.rpartition("/")[2] for uri in rows.inputFiles()] == [
            f"{table}.parquet"
        ]
        if not (self.n_portions or is_single_file):
            return transform(
                read_stream(
                    spark,
                    f"{self.tables_dir}/{table}.parquet",
                    table,
                    self.bytes_per_batch,
                )
            )
        self._backfills.append(
            _Backfill(
                self.output,
                table,
                rows,
                transform,
                self.n_portions or SINGLE_FILE_CHUNKS,
            )
        )
        reader = spark.readStream.schema(transform(rows).schema).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        return reader.parquet(f"{self._backfills[-1].landing.uri}/version=*/portion=*")

    def run(self, *writers: DataStreamWriter) -> None:
        for chunk_index in range(
            max((backfill.n_portions for backfill in self._backfills), default=1)
        ):
            for backfill in self._backfills:
                backfill.land(chunk_index)
            run_available_now(*writers)


class _Backfill:
    def __init__(
        self,
        output: Output,
        table: str,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        n_portions: int,
    ):
        self.rows = rows
        self.narrow = transform
        self.n_portions = n_portions
        self.arrival = F.col(ARRIVAL_TIME_COLUMNS[table])
        self.landing = output.table(f"landing/{table}")

        arrival_micros = F.unix_micros(self.arrival)
        start, end, n_rows = (
            rows.agg(F.min(arrival_micros), F.max(arrival_micros) + 1, F.count("*"))
            .fillna(0)
            .first()
        )
        self.cuts = [
            start + (end - start) * i // n_portions for i in range(n_portions + 1)
        ]
        self.label = f"of{n_portions}-{n_rows}rows"
        if not all(
            chunk_name.endswith(self.label) for chunk_name in self.landing.portions()
        ):
            raise ValueError(
                f"{output.uri} holds a backfill of {table} with other rows or portions"
            )

    def land(self, chunk_index: int) -> None:
        """Write one chunk to the landing table, unless a previous run already wrote it."""
        start, end = (
            F.timestamp_micros(F.lit(bound))
            for bound in self.cuts[chunk_index : chunk_index + 2]
        )
        chunk_df = self.rows.filter((self.arrival >= start) & (self.arrival < end))
        self.landing.write(self.narrow(chunk_df), f"{chunk_index + 1}{self.label}")
