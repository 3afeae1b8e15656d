"""The command line runs jobs and lints plans."""

import uuid

from reckon.__main__ import main


def test_job_and_lint(spark, smoke_dir):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/cli-{uuid.uuid4().hex}"
    assert main(["job", "locations.count_check", "--tables", smoke_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["lint-plan", "--tables", smoke_dir]) == 0
