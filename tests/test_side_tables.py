"""Tests that the side tables written by each job are consistent with its main result."""

import pytest

from filewharf.plans import ingest_steps, load_audits
from filewharf.plans.ingest import ingest_report
from filewharf.plans.ingest_steps_sql import WITH_ENTRIES, WITH_LATEST_DOWNLOADS
from filewharf.plans.remote_folders import crawl_subfolders
from filewharf.sources.output import Output
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.tables import (
    make_dir_entry,
    folder_url,
    make_listing_row,
    make_request_row,
)


@pytest.mark.parametrize(
    "job, table, condition",
    [
        (ingest_steps.list_sources, "bad_listings", "outcome != 'ok'"),
        (
            ingest_steps.retry_failed_fetches,
            "still_failing",
            "outcome IN ('permanent', 'gave_up')",
        ),
        (load_audits.plan_changed_files, "manifest", "action IN ('new', 'refresh')"),
        (load_audits.verify_downloads, "corrupt_downloads", "verdict LIKE 'wrong%'"),
    ],
)
def test_flagged_rows_are_written_to_side_table(
    spark, awkward_tables, tmp_path, job, table, condition
):
    result_df = job(spark, awkward_tables, tmp_path)
    side_table_df = Output(spark, tmp_path).table(table).read()
    common_columns = [
        name for name in side_table_df.columns if name in result_df.columns
    ]
    assert not side_table_df.isEmpty()
    assert_rows_equal(
        side_table_df.select(common_columns),
        collect_rows(result_df.filter(condition).select(common_columns)),
    )


def test_fetch_partitions_downloads_by_status_and_stores_no_files(
    spark, awkward_tables, tmp_path
):
    ingest_steps.fetch_files(spark, awkward_tables, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["downloads"]
    assert sorted(path.name for path in tmp_path.glob("downloads/*/*/status=*")) == [
        "status=failed",
        "status=ok",
    ]


def test_parse_listing_quarantines_non_array_bodies(spark, awkward_tables, tmp_path):
    ingest_steps.parse_listing(spark, awkward_tables, tmp_path)
    quarantined_df = (
        Output(spark, tmp_path)
        .table("bad_listings")
        .read()
        .select("batch_id", "listing_url", "body")
    )
    expected_sql = "SELECT batch_id, listing_url, body FROM listings WHERE body_type IS DISTINCT FROM 'ARRAY'"
    assert_matches_sql(quarantined_df, f"{WITH_ENTRIES} {expected_sql}", awkward_tables)


def test_ingest_report_logs_every_successful_download(spark, awkward_tables, tmp_path):
    ingest_report(spark, awkward_tables, tmp_path)
    downloads_df = Output(spark, tmp_path).table("downloads").read()
    downloads_df = downloads_df.filter("status = 'ok'").select(
        "request_id", "pos", "dest_path"
    )
    assert_matches_sql(
        downloads_df,
        f"{WITH_LATEST_DOWNLOADS} SELECT request_id, pos, dest_path FROM successes",
        awkward_tables,
    )


def test_crawl_quarantines_folders_without_readable_listing(
    spark, make_tables, tmp_path
):
    listings = [
        make_listing_row(
            1, "/a", [make_dir_entry("/broken"), make_dir_entry("/absent")]
        ),
        make_listing_row(1, "/broken", "["),
    ]
    crawl_subfolders(
        spark,
        make_tables(
            load_requests=[make_request_row(1, 1, "/a")], listing_responses=listings
        ),
        tmp_path,
    )
    quarantined_df = (
        Output(spark, tmp_path)
        .table("unreadable_folders")
        .read()
        .select("listing_url", "depth")
    )
    assert_rows_equal(
        quarantined_df, [(folder_url("/broken"), 1), (folder_url("/absent"), 1)]
    )
