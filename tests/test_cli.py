from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest

from filewharf import cli


def test_keyword_arguments_become_options():
    arguments = cli.build_parser().parse_args(
        ["merge_csv_rows", "in", "--out-dir", "out", "--arrived-since", "2025-03-01"]
    )
    assert (arguments.tables_dir, arguments.out_dir) == ("in", "out")
    assert arguments.arrived_since == datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_a_folder_is_named_by_four_arguments_and_its_host_is_required():
    command = ["load_folder", "/v/pdf", "team", "data", "/a", "--root", "storage"]
    arguments = cli.build_parser().parse_args(
        [*command, "--api-url", "https://api.git.example"]
    )
    assert (arguments.destination, arguments.owner, arguments.repo, arguments.path) == (
        "/v/pdf",
        "team",
        "data",
        "/a",
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command)


def test_the_help_names_every_job():
    assert all(job.__name__ in cli.build_parser().format_help() for job in cli.COMMANDS)


def test_a_job_runs_and_saves_its_result(spark, awkward_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "split_train_eval",
            awkward_tables,
            "--eval-fraction",
            "1",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).filter("split = 'eval'").count()
        > 70
    )


def test_empty_tables_give_empty_results_and_jobs_can_share_a_session(
    spark, make_tables
):
    tables = make_tables()

    def run(job):
        options = {"n_portions": 1} if job.__name__.startswith("stream_") else {}
        return job.__name__, job(spark, tables, **options).collect()

    with ThreadPoolExecutor(4) as threads:
        assert dict(threads.map(run, cli.JOBS)) == {
            job.__name__: [] for job in cli.JOBS
        }
