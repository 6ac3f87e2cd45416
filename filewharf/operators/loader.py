"""Load the requested files into volumes and record the results in audit tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filewharf.functions.paths import normalize_path
from filewharf.operators.common import (
    repartition_across_cores,
    force_shuffle_join,
    split_by_range,
)
from filewharf.operators.downloads import (
    FETCH_LOG_COLUMNS,
    PRECEDENCE_COLUMNS,
    latest_by_path,
    route_files,
)
from filewharf.operators.listings import bad_listings
from filewharf.session import new_scratch_folder, materialize, scratch_space
from filewharf.sources.files import read_files
from filewharf.sources.host import Host
from filewharf.sources.output import Output
from filewharf.sources.state import KeyedTable

_RECEIPT_SCHEMA = """
    dest_path STRING, batch_id BIGINT, pos INT, url STRING, length BIGINT, sha256 STRING, blob_sha STRING,
    action STRING, run_no INT, displaced_by STRING, revision BIGINT"""

# Minimum requests per wave. A wave also has at least one request per ``WAVE_GROWTH_FACTOR`` finished requests.
REQUESTS_PER_WAVE = 20_000
WAVE_GROWTH_FACTOR = 8


def storage_root(output: Output, root: str | None = None) -> str:
    """Return the root path of the volumes: ``root`` if given, otherwise a folder in the job's output."""
    return root or output.path("storage")


class Loader:
    """Keeps the volumes under ``root`` up to date and maintains these tables in ``output``:

    - ``receipts``: one row per stored file, committed only after the file is written. A load reads
      only the buckets of the files that it fetched, and appends only the receipts that change;
    - ``downloads``: every download, partitioned into ``ok`` and ``failed``;
    - ``bad_listings``: the requests that could not be listed, with the host's response.

    A file is never overwritten by a download of lower precedence than its receipt, so loads are
    idempotent and requests can be loaded in any order or grouping. Reloading a request restores
    its files if they are missing or modified, and otherwise leaves them unchanged.

    Paths such as ``/v/a`` and ``/v//a`` resolve to the same file. Only the latest download among them
    is written; the receipts of the others record that download's path in ``displaced_by``.
    """

    def __init__(
        self, output: Output, root: str | None = None, decode_names: bool = False
    ):
        self.output = output
        self.decode_names = decode_names
        self.root = storage_root(output, root)
        self.receipts = KeyedTable(
            output,
            "receipts",
            _RECEIPT_SCHEMA,
            ["dest_path"],
            [*PRECEDENCE_COLUMNS, "revision"],
            route=[normalize_path("dest_path")],
        )
        self.downloads = output.table("downloads", partition_by=["status"])
        self.bad_listings = output.table("bad_listings")

    @scratch_space()
    def load(
        self,
        requests: DataFrame,
        host: Host,
        portion: str | None = None,
        run_no: int | None = None,
    ) -> None:
        """Load ``requests``. The log tables are overwritten, or appended to if a ``portion`` name is given."""
        listings = host.list_folders(requests)
        self.bad_listings.write(bad_listings(listings), portion)
        self.load_manifest(
            route_files(listings, self.decode_names), host, portion, run_no
        )

    @scratch_space()
    def load_manifest(
        self,
        manifest: DataFrame,
        host: Host,
        portion: str | None = None,
        run_no: int | None = None,
    ) -> None:
        """Run the steps of :meth:`load` after listing: fetch the manifest and store the latest download per path."""
        download_log = self.downloads.write(
            host.fetch(manifest).select(*FETCH_LOG_COLUMNS, "blob_sha"), portion
        )
        latest_downloads = latest_by_path(download_log).withColumn(
            "run_no", F.lit(run_no).cast("int")
        )
        changes = materialize(self._new_receipts(latest_downloads))
        host.deliver(changes.filter("displaced_by IS NULL"), self.root)
        self.receipts.upsert(changes.filter("action != 'repeated'"))

    @scratch_space()
    def resume(
        self,
        requests: DataFrame,
        host: Host,
        requests_per_wave: int = REQUESTS_PER_WAVE,
    ) -> int:
        """Load the ``requests`` that no previous run has finished, and return their count.

        Requests are loaded in waves, latest batches first so that few files are written twice. A wave's
        requests are marked finished after its receipts are committed, so an interruption loses at most one wave.
        A wave with more files than there are receipt buckets reads every bucket. Wave size therefore grows with
        the number of finished requests, which keeps the total receipts read proportional to the load.
        """
        finished = self.output.table("finished_requests")
        runs = self.output.table("runs")
        if finished.exists():
            requests = requests.join(
                force_shuffle_join(finished.read()), "request_id", "left_anti"
            )
        # Each wave scans its batch_id range several times, so materialize the pending requests sorted by batch_id.
        pending = materialize(requests.sortWithinPartitions("batch_id"))
        run_no = len(runs.portions()) + 1
        run_summary = pending.agg(
            F.lit(run_no).alias("run_no"), F.count("*").alias("n_pending")
        )
        n_pending = runs.write(run_summary, f"run{run_no}").first().n_pending
        # The finished count only increases the wave size, so skip it if all pending requests fit in one wave.
        n_finished = (
            finished.read().count()
            if n_pending > requests_per_wave and finished.exists()
            else 0
        )

        # Even with no requests, the first run creates the tables that downstream readers expect.
        if n_pending or not self.receipts.exists():
            for wave_no, wave in enumerate(
                _split_into_waves(pending, n_pending, n_finished, requests_per_wave)
            ):
                portion = f"run{run_no}-wave{wave_no}"
                self.load(wave, host.narrowed_to(wave), portion, run_no)
                finished.write(wave.select("request_id"), portion)
        return n_pending

    def adopt(self, files: DataFrame) -> None:
        """Bootstrap the receipts from existing files, given their ``dest_path`` and content metadata."""
        missing_col_types = {
            "batch_id": "bigint",
            "pos": "int",
            "url": "string",
            "run_no": "int",
            "displaced_by": "string",
        }
        null_cols = {
            name: F.lit(None).cast(sql_type)
            for name, sql_type in missing_col_types.items()
        }
        self.receipts.upsert(
            files.withColumns(
                {**null_cols, "action": F.lit("kept"), "revision": F.lit(0)}
            )
        )

    def with_contents(self, receipts: DataFrame, host: Host) -> DataFrame:
        """Add each receipt's ``content``, read from its stored file or, if displaced, fetched from ``host``."""

        def read_contents(files: DataFrame, root: str) -> DataFrame:
            return read_files(
                repartition_across_cores(files, "dest_path"), root, "_file"
            ).drop("_file")

        stored = read_contents(
            receipts.filter("displaced_by IS NULL").withColumn(
                "_file", normalize_path("dest_path")
            ),
            self.root,
        )
        displaced = receipts.filter("displaced_by IS NOT NULL").withColumn(
            "_file", normalize_path("sha256")
        )
        if displaced.isEmpty():
            return stored
        staging_dir = new_scratch_folder(self.output.spark, "displaced")
        host.deliver(displaced.withColumn("dest_path", F.col("_file")), staging_dir)
        return stored.unionByName(read_contents(displaced, staging_dir))

    def _new_receipts(self, latest_downloads: DataFrame) -> DataFrame:
        """Return the downloads that are not outdated, with their ``action``, plus the existing receipts they displace."""
        latest_downloads = (
            materialize(latest_downloads)
            if self.receipts.exists()
            else latest_downloads
        )
        combined = latest_downloads.unionByName(
            self.receipts.lookup(latest_downloads), allowMissingColumns=True
        )
        combined = combined.withColumn("file", normalize_path("dest_path"))

        # Bootstrapped receipts have null precedence columns, which sort first, so any download supersedes them.
        precedence = F.struct(*PRECEDENCE_COLUMNS)
        is_incoming = F.isnull("action")
        file_window = Window.partitionBy("file")
        existing_receipt = F.when(
            ~is_incoming, F.struct(precedence.alias("precedence"), "sha256")
        )
        combined = combined.withColumn(
            "holder",
            F.max(F.struct(*PRECEDENCE_COLUMNS, "dest_path")).over(file_window)[
                "dest_path"
            ],
        )
        combined = combined.withColumn(
            "revision", F.zeroifnull(F.max("revision").over(file_window)) + 1
        )
        combined = combined.withColumn(
            "stored",
            F.max(existing_receipt).over(Window.partitionBy("file", "dest_path")),
        )
        change_type = (
            F.when(F.isnull("stored"), "added")
            .when(precedence < F.col("stored.precedence"), "outdated")
            .when(F.col("sha256") != F.col("stored.sha256"), "replaced")
            .when(precedence > F.col("stored.precedence"), "unchanged")
            .otherwise("repeated")
        )
        is_superseded = F.max(change_type.isin("replaced", "unchanged")).over(
            Window.partitionBy("file", "dest_path")
        )
        displaced_by = F.nullif("holder", "dest_path")
        needs_displacement_update = ~F.col("is_renewed") & ~displaced_by.eqNullSafe(
            F.col("displaced_by")
        )
        return (
            combined.withColumn("is_renewed", is_superseded)
            .filter(
                F.when(is_incoming, change_type != "outdated").otherwise(
                    needs_displacement_update
                )
            )
            .withColumns(
                {
                    "action": F.coalesce("action", change_type),
                    "displaced_by": displaced_by,
                }
            )
            .select(self.receipts.schema.names)
        )


def compute_wave_sizes(n_pending: int, n_finished: int, min_size: int) -> list[int]:
    """Return the number of pending requests in each wave. A remainder under half a wave is merged into the last."""
    sizes = []
    while n_pending:
        size = max(min_size, n_finished // WAVE_GROWTH_FACTOR, 1)
        sizes.append(size if 2 * n_pending >= 3 * size else n_pending)
        n_pending = n_pending - sizes[-1]
        n_finished = n_finished + sizes[-1]
    return sizes


def _split_into_waves(
    pending: DataFrame, n_pending: int, n_finished: int, min_size: int
) -> Iterator[DataFrame]:
    """Yield ``batch_id`` ranges sized roughly by ``compute_wave_sizes``, splitting oversized ones by ``request_id``."""
    sizes = compute_wave_sizes(n_pending, n_finished, min_size)
    for batch_range in split_by_range(pending, "batch_id", sizes):
        n_requests = batch_range.count() if len(sizes) > 1 else n_pending
        yield from split_by_range(
            batch_range,
            "request_id",
            compute_wave_sizes(n_requests, n_finished, min_size),
        )
        n_finished += n_requests
