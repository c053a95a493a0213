"""Tests for the corpus operator CLI."""

import pytest

from tests.llm.support import create_df
from tests.support.results import to_sorted_tuples
from wayfold.llm import cli


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path, output, capsys):
    create_df(spark, [(1, "a b"), (2, "a\tb"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["--input", str(tmp_path), "--output", output]
    cli.main(["find-copies", *args], spark)
    with pytest.raises(SystemExit):
        cli.main(["find-near-copies", *args], spark)
    assert "exists already" in capsys.readouterr().err
    assert to_sorted_tuples(spark.read.parquet(output), "doc_id", "keep_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
