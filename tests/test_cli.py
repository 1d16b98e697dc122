"""The command line lists jobs and writes a job's result."""

import os

from orderlens.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "monthly_revenue" in out and out == job_names()


def test_writes_a_result(spark, data_dir, scratch):
    target = os.path.join(scratch, "peak")
    assert main(["peak_month", os.path.join(data_dir, "sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).columns == ["month", "revenue"]
