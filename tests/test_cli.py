"""The command line runs a named job over a data folder."""

from __future__ import annotations

import pytest

from marketlens import cli


def test_runs_a_job(spark, sf0001, capsys):
    assert cli.main(["top_movers", sf0001, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "rank" in out and "pct_change" in out


def test_every_listed_job_exists():
    for name, job in cli.jobs().items():
        assert callable(job), name
        assert job.__name__ == name


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
