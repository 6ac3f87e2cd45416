from filewharf import cli
from filewharf.llm.__main__ import JOBS
from tests.support.tables import read_rows


def test_corpus_job_runs_from_cli(spark, sample_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["format_chats", sample_tables, "--result", f"{tmp_path}/chats"], JOBS)
    conv_ids = {turn["conv_id"] for turn in read_rows(sample_tables, "conversations")}
    assert spark.read.parquet(f"{tmp_path}/chats").count() == len(conv_ids)
