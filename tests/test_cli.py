"""Tests for the command-line interface."""

import pytest

from tests.support import collect_tuples
from tollbell import cli
from tollbell.plans.catalog import get_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_help(capsys):
    parser = cli.build_parser(get_jobs())
    for name in get_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_parses_typed_options_and_saves_result(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "threshold_backtest",
            messy_dir,
            "--thresholds",
            "[1, 9.5]",
            "--save",
            output_path,
        ]
    )
    assert set(collect_tuples(spark.read.parquet(output_path), "threshold")) == {
        (1.0,),
        (9.5,),
    }


def test_prints_first_rows(messy_dir, capsys):
    cli.main(["failure_samples", messy_dir, "--start", "2025-03-01", "--n", "3"])
    assert capsys.readouterr().out.count("|fail ") == 3
