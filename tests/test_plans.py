"""Test plans: validation, runs, resumed runs, histories and roll-ups."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from reckon.jobs import plan as plan_jobs
from reckon.plans import history
from reckon.sources.writers import VersionedTable


def work(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-{uuid.uuid4().hex}"


def test_plan_on_smoke_tables(spark, smoke_dir):
    out = plan_jobs.run_plan(spark, smoke_dir, "B2", work(spark))
    rows = out.collect()
    assert len(rows) == 35
    assert len({(r.test_case_id, r.column_name) for r in rows}) == 35
    ratios = [r for r in rows if r.target_rows == 0]
    assert all(r.fail_ratio is None for r in ratios)


def test_resume_keeps_rows_and_completes(spark, smoke_dir):
    full = plan_jobs.run_plan(spark, smoke_dir, "B3", work(spark))
    partial = full.filter(F.col("test_case_id").isin("TC_0001", "TC_0003"))
    partial = partial.withColumn("failed_count", F.col("failed_count") + 1000)
    resumed = plan_jobs.resume_plan(spark, smoke_dir, "B3", partial, work(spark))
    got = {(r.test_case_id, r.column_name): r.failed_count for r in resumed.collect()}
    want = {(r.test_case_id, r.column_name): r.failed_count for r in full.collect()}
    assert set(got) == set(want)
    kept = {k for k in got if k[0] in ("TC_0001", "TC_0003")}
    assert all(got[k] == want[k] + 1000 for k in kept)
    assert all(got[k] == want[k] for k in set(got) - kept)
    again = plan_jobs.resume_plan(spark, smoke_dir, "B3", resumed, work(spark))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, resumed.collect()))


def test_history_merge_is_an_upsert(spark):
    schema = "test_case_id string, column_name string, batch_id string, failed_count bigint"
    old = spark.createDataFrame([("A", "x", "1", 1), ("B", "x", "1", 2)], schema)
    new = spark.createDataFrame([("B", "x", "2", 5), ("C", "y", "2", 0)], schema)
    root = work(spark)
    history.merge_result_history(spark, root, old)
    merged = history.merge_result_history(spark, root, new)
    assert sorted(map(tuple, merged.collect())) == [("A", "x", "1", 1), ("B", "x", "2", 5), ("C", "y", "2", 0)]
    again = history.merge_result_history(spark, root, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_a_change_to_an_old_version_is_refused(spark):
    folder = work(spark)
    one, two = VersionedTable(spark, folder), VersionedTable(spark, folder)
    assert one.read() is None and two.read() is None
    one.replace(spark.range(1))
    with pytest.raises(RuntimeError, match="newer version"):
        two.replace(spark.range(2))
    assert two.read().count() == 1
    two.replace(spark.range(2))
    two.replace(spark.range(3))
    assert VersionedTable(spark, folder).read().count() == 3
