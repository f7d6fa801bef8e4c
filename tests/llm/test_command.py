"""Test the CLI for running corpus jobs."""

from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import __main__ as command


def test_cli_runs_job_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda _name: spark)
    corpus.table(
        spark, [(1, corpus.generate_prose(1, 80)), (2, "short")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    command.main(["rule_verdicts", str(tmp_path), f"{tmp_path}/verdicts"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/verdicts").select("doc_id", "kept"),
        [(1, True), (2, False)],
    )
