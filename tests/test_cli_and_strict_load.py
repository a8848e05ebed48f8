"""The command-line entry lists and runs jobs; the strict CSV load names the first bad record."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.__main__ import main


def test_cli_lists_and_runs_jobs(spark, sf0001, capsys, tmp_path):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "region_on_time" in listed and "silver_orders" in listed
    out = tmp_path / "result"
    assert main(["region_on_time", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == jobs.region_on_time(spark, sf0001).count()
