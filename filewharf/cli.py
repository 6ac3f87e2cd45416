"""Run a job from the command line. Each of the job's keyword arguments is exposed as an option."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from filewharf.plans import (
    csv_tables,
    csv_upload,
    datasets,
    finetuning,
    images,
    ingest,
    ingest_steps,
    learning,
    load_audits,
    pdf_tables,
    remote_folders,
    transfers,
    volumes,
    workspace_tables,
    workspaces,
)
from filewharf.session import build_session
from filewharf.streaming import (
    bursts,
    csv_records,
    examples,
    hourly,
    loads,
    overdue,
    pdf_pages,
)

JOBS = [
    workspaces.setup_document_volumes,
    workspaces.setup_finetuning_volumes,
    workspace_tables.build_workspace_tables,
    finetuning.build_finetuning_datasets,
    ingest.ingest_files,
    ingest.ingest_new_requests,
    ingest.ingest_changed_files,
    ingest.upsert_volume_files,
    ingest.resume_stopped_ingest,
    ingest.ingest_report,
    ingest_steps.list_sources,
    ingest_steps.parse_listing,
    ingest_steps.filter_downloadable,
    ingest_steps.derive_file_name,
    ingest_steps.route_files,
    ingest_steps.fetch_files,
    ingest_steps.split_failures,
    ingest_steps.latest_by_path,
    ingest_steps.retry_failed_fetches,
    load_audits.plan_changed_files,
    load_audits.verify_downloads,
    load_audits.name_collisions,
    load_audits.failed_file_backlog,
    load_audits.file_version_history,
    load_audits.unlisted_files,
    remote_folders.listing_changes,
    remote_folders.crawl_subfolders,
    remote_folders.folder_tree_sizes,
    volumes.write_files,
    volumes.scan_files,
    volumes.save_table,
    volumes.audit_file_formats,
    volumes.identical_files,
    volumes.volume_usage,
    volumes.reconcile_save_log,
    transfers.run_transfer_summary,
    transfers.repo_failure_trend,
    transfers.approx_distinct_downloads,
    transfers.approx_transfer_percentiles,
    transfers.approx_hot_urls,
    csv_tables.load_csv,
    csv_tables.csv_rejects,
    csv_tables.infer_csv_schemas,
    csv_tables.merge_csv_rows,
    csv_upload.upload_csv_tables,
    pdf_tables.extract_pdf_text,
    pdf_tables.extract_fields,
    pdf_tables.extract_pdf_line_items,
    pdf_tables.extract_pdf_documents,
    pdf_tables.ingest_and_extract_pdfs,
    pdf_tables.score_pdf_extraction,
    pdf_tables.reconcile_pdf_with_csv,
    images.load_images,
    images.image_pixel_stats,
    datasets.split_train_eval,
    datasets.export_splits,
    datasets.export_conversation_splits,
    datasets.split_balance,
    learning.train_text_classifier,
    learning.classify_pdfs,
    learning.learn_total_extraction,
    loads.stream_ingest_files,
    pdf_pages.stream_pdf_pages,
    csv_records.stream_load_csv,
    examples.stream_export_splits,
    hourly.stream_hourly_downloads,
    bursts.stream_failure_bursts,
    overdue.stream_overdue_downloads,
]
# All jobs, plus the commands that require a live host or files in storage.
COMMANDS = [
    *JOBS,
    ingest.ingest_from_live_host,
    ingest.load_folder,
    volumes.take_stock,
    csv_tables.load_csv_folders,
]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_OPTION_TYPES = {type(None): str, str: str, int: int, float: float, datetime: instant}
_OPTION_HELP = {
    "tables_dir": "the folder of the input tables",
    "out_dir": "the folder for the job's tables and progress; default: a new one below spark.checkpoint.dir",
    "root": "the folder that holds the volumes; where optional, the default is storage, in the output folder",
    "api_url": "the address of the host's API, to which /repos/{owner}/{repo}/contents is added",
    "schema": "the schema for the job's named table; default: one that belongs to the output folder",
    "catalog": "the catalog of a workspace; the schema is then the one that setup prepared for it",
}


def build_parser(jobs: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filewharf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows, as Parquet; without it some are shown",
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty and parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(option, required=True, help=_OPTION_HELP.get(name))
        elif default is parameter.empty:
            subparser.add_argument(name, help=_OPTION_HELP.get(name))
        elif default is False:
            subparser.add_argument(option, action="store_true")
        elif type(default) in _OPTION_TYPES:
            help_text = _OPTION_HELP.get(name, "default: %(default)s")
            subparser.add_argument(
                option,
                type=_OPTION_TYPES[type(default)],
                default=default,
                help=help_text,
            )


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = COMMANDS
) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    result_dir = arguments.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("filewharf").setLevel(logging.INFO)
    result_df = job(build_session(), **arguments)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
