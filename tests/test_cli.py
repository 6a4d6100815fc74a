"""The command line: reports print, and a failing rule fails the run."""

from __future__ import annotations

from mrrkit.__main__ import main


def test_report_command(spark, data_root, capsys):
    assert main(["report", f"{data_root}/sf0.001", "total_mrr", "--rows", "3"]) == 0
    assert "total_mrr" in capsys.readouterr().out


def test_build_and_test_fails_on_repeated_ids(spark, data_root, capsys):
    # the exports repeat a few customer and subscription ids, so the unique rules fail
    assert main(["build-and-test", f"{data_root}/sf0.001"]) == 1
    assert "unique:client_id" in capsys.readouterr().err
