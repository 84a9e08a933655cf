"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from marketlens.__main__ import job_names, main
from support import data_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"fct_orders", "build_all_marts", "source_quality_report"} <= set(listed)


def test_runs_a_job_to_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "kpi")
    assert main(["run", "monthly_kpi_summary", "--source", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
