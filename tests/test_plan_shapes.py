"""Tests for physical plan properties that matter at scale but would go unnoticed on small tables."""

import re

import pytest

from filewharf.plans import (
    csv_tables,
    images,
    ingest_steps,
    pdf_tables,
    transfers,
    volumes,
)
from filewharf.session import materialize
from filewharf.sources.host import RecordedHost
from tests.support.settings import changed_settings


@pytest.fixture
def plan_of(spark, sample_tables, capsys, monkeypatch):
    """Return a function that lists a job's physical plan nodes as if on large tables (many splits, no auto-broadcast).

    The list includes the nodes of the step that materializes the parsed listings.
    """

    def explain_and_materialize(df):
        df.explain("formatted")
        with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
            return materialize(df)

    monkeypatch.setattr(
        "filewharf.operators.listings.materialize", explain_and_materialize
    )

    def get_plan_nodes(job):
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "2k",
        }
        with changed_settings(spark, large_table_conf):
            job(spark, sample_tables).explain("formatted")
        return re.findall(
            r"(?ms)^\(\d+\) (\w+)(.*?)(?=^\(\d+\) |\Z)", capsys.readouterr().out
        )

    return get_plan_nodes


def get_node_details(plan, node_name):
    return [details for name, details in plan if name == node_name]


@pytest.mark.parametrize(
    "job",
    [
        volumes.volume_usage,
        volumes.reconcile_save_log,
        ingest_steps.derive_file_name,
        transfers.approx_hot_urls,
    ],
)
def test_metadata_only_jobs_prune_content_column(plan_of, job):
    scans = get_node_details(plan_of(job), "Scan")
    assert scans and not any("content" in scan for scan in scans)


@pytest.mark.parametrize(
    "job",
    [
        ingest_steps.latest_by_path,
        volumes.identical_files,
        transfers.repo_failure_trend,
        transfers.approx_distinct_downloads,
        csv_tables.infer_csv_schemas,
        pdf_tables.reconcile_pdf_with_csv,
    ],
)
def test_content_column_is_dropped_before_any_shuffle(plan_of, job):
    shuffles = get_node_details(plan_of(job), "Exchange")
    assert shuffles and not any(
        "content#" in shuffle or "SinglePartition" in shuffle for shuffle in shuffles
    )


@pytest.mark.parametrize(
    "job",
    [
        pdf_tables.extract_pdf_text,
        pdf_tables.extract_pdf_line_items,
        csv_tables.csv_rejects,
        images.image_pixel_stats,
    ],
)
def test_file_parsing_uses_one_python_udf_pass_and_no_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        len(get_node_details(plan, "ArrowEvalPython")),
        get_node_details(plan, "Exchange"),
    ) == (1, [])


def test_image_headers_are_parsed_in_scan_stage_without_python_udf(plan_of):
    node_names = {name for name, _ in plan_of(images.load_images)}
    assert "Scan" in node_names and not any(
        keyword in name
        for name in node_names
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_fetch_parses_each_listing_once_and_skips_unused_checksums(plan_of):
    plan_text = str(plan_of(ingest_steps.split_failures))
    assert plan_text.count("parseJson") == 1
    assert "EqualTo(attempt,1)" in plan_text
    assert "sha2(" not in plan_text and "sha1(" not in plan_text


def test_listings_parsed_by_jvm_need_no_python_udf(plan_of):
    assert not any(
        "Python" in name or "Arrow" in name
        for name, _ in plan_of(ingest_steps.split_failures)
    )


def test_listing_bodies_are_shuffled_at_most_once(plan_of):
    assert (
        sum(
            "body#" in shuffle
            for shuffle in get_node_details(
                plan_of(ingest_steps.split_failures), "Exchange"
            )
        )
        <= 1
    )


def test_only_latest_download_content_is_shuffled_regardless_of_file_count(
    plan_of, monkeypatch, capsys
):
    monkeypatch.setattr("filewharf.sources.host.FILES_PER_DELIVERY", 100)
    monkeypatch.setattr("filewharf.sources.host.MAX_RESHUFFLED_BYTES", 0)

    def get_first_download_batch(spark, tables):
        with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
            latest_df = materialize(ingest_steps.latest_by_path(spark, tables))
            capsys.readouterr()
            return next(RecordedHost.from_tables(spark, tables).deliveries(latest_df))

    plan = plan_of(get_first_download_batch)
    assert (
        sum("content#" in shuffle for shuffle in get_node_details(plan, "Exchange"))
        == 1
    )
    assert any(
        "LeftSemi" in join for join in get_node_details(plan, "BroadcastHashJoin")
    )
    assert not any("Aggregate" in name for name, _ in plan)
