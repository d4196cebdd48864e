"""Tests for the corpus job CLI."""

import pytest

from quoteloom.llm import cli, queries
from tests.llm.corpus import documents
from tests.support import collect_tuples


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    documents(spark, [(1, "one two"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    options = ["--data", str(tmp_path), "--output", str(tmp_path / "encoded")]
    cli.main(["byte_bpe_round_trip", *options])
    with pytest.raises(SystemExit):
        cli.run_job(queries.exact_copies, options)
    assert "exists already" in capsys.readouterr().err
    assert sorted(
        collect_tuples(spark.read.parquet(options[-1]).select("doc_id", "n_tokens"))
    ) == [(1, 2), (2, 0)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)
