"""Compare every job that has a SQL equivalent against DuckDB, on both the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filewharf.plans import (
    datasets,
    datasets_sql,
    ingest,
    ingest_sql,
    ingest_steps,
    ingest_steps_sql,
    load_audits,
    load_audits_sql,
    pdf_tables,
    pdf_tables_sql,
    remote_folders,
    remote_folders_sql,
    transfers,
    transfers_sql,
    volumes,
    volumes_sql,
    workspaces,
    workspaces_sql,
)
from filewharf.streaming import (
    bursts,
    bursts_sql,
    examples,
    examples_sql,
    hourly,
    hourly_sql,
    loads,
    loads_sql,
    overdue,
    overdue_sql,
)
from tests.support.compare import assert_matches_sql

EXPECTED_SQL = {
    workspaces.setup_document_volumes: workspaces_sql.DOCUMENT_FOLDER_STATES,
    workspaces.setup_finetuning_volumes: workspaces_sql.FINETUNING_FOLDER_STATES,
    ingest.ingest_files: ingest_sql.STORED_FILES,
    ingest.ingest_changed_files: ingest_sql.CHANGED_FILE_DOWNLOADS,
    ingest.upsert_volume_files: ingest_sql.FILES_AFTER_UPSERT,
    ingest.resume_stopped_ingest: ingest_sql.FILES_AFTER_RESTART,
    ingest.ingest_report: ingest_sql.LOAD_TOTALS_BY_KIND,
    ingest_steps.list_sources: ingest_steps_sql.LISTING_OUTCOMES,
    ingest_steps.parse_listing: ingest_steps_sql.LISTING_ENTRIES,
    ingest_steps.filter_downloadable: ingest_steps_sql.DOWNLOADABLE_ENTRIES,
    ingest_steps.derive_file_name: ingest_steps_sql.FILE_NAMES,
    ingest_steps.route_files: ingest_steps_sql.ROUTED_FILES,
    ingest_steps.fetch_files: ingest_steps_sql.FETCH_RESULTS,
    ingest_steps.split_failures: ingest_steps_sql.FAILED_DOWNLOADS,
    ingest_steps.latest_by_path: ingest_steps_sql.LATEST_DOWNLOADS,
    ingest_steps.retry_failed_fetches: ingest_steps_sql.RETRY_OUTCOMES,
    load_audits.plan_changed_files: load_audits_sql.INCREMENTAL_PLAN,
    load_audits.verify_downloads: load_audits_sql.DOWNLOAD_VALIDATION_RESULTS,
    load_audits.name_collisions: load_audits_sql.COLLIDING_PATHS,
    load_audits.failed_file_backlog: load_audits_sql.FAILING_PATHS,
    load_audits.file_version_history: load_audits_sql.FILE_VERSIONS,
    load_audits.unlisted_files: load_audits_sql.UNLISTED_FILES,
    remote_folders.listing_changes: remote_folders_sql.LISTING_CHANGES,
    remote_folders.crawl_subfolders: remote_folders_sql.FILES_BELOW_REQUESTS,
    remote_folders.folder_tree_sizes: remote_folders_sql.FOLDER_TREE_SIZES,
    volumes.write_files: volumes_sql.WRITE_RECEIPTS,
    volumes.scan_files: volumes_sql.SCANNED_FILES,
    volumes.save_table: volumes_sql.CATALOGUED_FILES,
    volumes.audit_file_formats: volumes_sql.FORMAT_PROBLEMS,
    volumes.identical_files: volumes_sql.DUPLICATE_FILES,
    volumes.volume_usage: volumes_sql.FOLDER_USAGE,
    volumes.reconcile_save_log: volumes_sql.SAVE_LOG_STATES,
    transfers.run_transfer_summary: transfers_sql.RUN_SUMMARIES,
    transfers.repo_failure_trend: transfers_sql.DAILY_FAILURE_RATES,
    datasets.split_train_eval: datasets_sql.DOCUMENT_SPLITS,
    datasets.export_splits: datasets_sql.EXPORTED_EXAMPLES,
    datasets.export_conversation_splits: datasets_sql.EXPORTED_CONVERSATIONS,
    datasets.split_balance: datasets_sql.SPLIT_BALANCE,
    pdf_tables.extract_fields: pdf_tables_sql.EXAMPLE_FIELDS,
    loads.stream_ingest_files: loads_sql.STORED_FILES_WITH_SAVE_COUNTS,
    examples.stream_export_splits: examples_sql.EXPORTED_EXAMPLE_SIZES,
    hourly.stream_hourly_downloads: hourly_sql.HOURLY_DOWNLOADS,
    bursts.stream_failure_bursts: bursts_sql.FAILURE_BURSTS,
    overdue.stream_overdue_downloads: overdue_sql.OVERDUE_DOWNLOADS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases in a thread pool, since a single job on such small tables leaves most cores idle."""

    def run_comparison(job, tables_dir):
        assert_matches_sql(job(spark, tables_dir), EXPECTED_SQL[job], tables_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["dataset"]): executor.submit(
            run_comparison, case["job"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("dataset", ["sample_tables", "awkward_tables"])
def test_result_matches_sql(comparisons, job, dataset):
    comparisons[job, dataset].result()
