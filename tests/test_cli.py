"""The command line runs a job over a folder of review tables."""

from starlens.__main__ import main

from .conftest import data_root


def test_show_output(spark, capsys):
    assert main(["show", "rating_distribution", "--data", f"{data_root()}/sf0.001"]) == 0
    out = capsys.readouterr().out
    assert "star_rating" in out and "percentage" in out


def test_trust_job(spark, capsys):
    assert main(["trust-job", "--data", f"{data_root()}/sf0.001", "--namespace", "cli_test"]) == 0
    out = capsys.readouterr().out
    assert "master_trust_score" in out and "raw_rows" in out
