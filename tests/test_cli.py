"""The command-line runner finds a job by name and writes its result."""

import tempfile

import pytest

from kibble.__main__ import find_job, main


def test_runs_a_job_to_parquet(spark, small):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/top"
    assert main(["top_products_by_orders", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
