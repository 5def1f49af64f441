"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from tambo.__main__ import jobs, main

from .conftest import data


def test_run_to_parquet(spark, tmp_path):
    out = tmp_path / "series"
    assert main(["monthly_series", data("sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
