"""Tests for the command-line interface."""

import inspect

import pytest

from moodtape import cli
from moodtape.queries import datasets


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_required_argument_has_an_option(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    _, *parameters = inspect.signature(cli.JOBS[name]).parameters.values()
    required = [p.name for p in parameters if p.default is inspect.Parameter.empty]
    assert all(f"--{name.replace('_', '-')} " in help_text for name in required)


def test_job_runs_and_prints_result(awkward_dir, tmp_path, capsys):
    fills_path = datasets.path(awkward_dir, "fills")
    assert (
        cli.main(
            [
                "validate",
                "--fills",
                fills_path,
                "--output",
                str(tmp_path),
                "--show",
                "2",
            ]
        )
        == 0
    )
    assert "has_missing" in capsys.readouterr().out
    passed_path = str(tmp_path / "checked_fills" / "status=passed")
    assert (
        cli.main(
            [
                "stream-quality",
                "--feed",
                passed_path,
                "--output",
                str(tmp_path / "live"),
            ]
        )
        == 0
    )
    assert (tmp_path / "live" / "quality_by_day").exists()


def test_known_error_prints_one_line_message(tmp_path, capsys):
    assert (
        cli.main(["dashboard", "--reports", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert capsys.readouterr().err.startswith("moodtape: Run the model job first.")
