"""Streaming checks: the final result equals the batch check, across restarts."""

import uuid

from pyspark.sql import functions as F

from reckon.operators import checks, evidence
from reckon.streaming import checks as streaming


def folders(spark):
    base = f"{spark.conf.get('spark.checkpoint.dir')}/stream-test-{uuid.uuid4().hex}"
    return f"{base}/landing", f"{base}/checkpoint", f"{base}/output", base


def land(df, path, parts):
    df.repartition(parts).write.mode("append").parquet(path)


def test_count_and_duplicates_survive_restart(spark, smoke_dir):
    target = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    source = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    first, second = target.randomSplit([0.5, 0.5], seed=7)
    landing, cp, out, base = folders(spark)
    land(first, landing, 3)
    stream = streaming.read_target_stream(spark, landing, target.schema, files_per_batch=1)
    streaming.stream_count_check(spark, source, stream, "recordnumber", "s", "t", cp, out).collect()
    land(second, landing, 3)
    stream = streaming.read_target_stream(spark, landing, target.schema, files_per_batch=1)
    got = streaming.stream_count_check(spark, source, stream, "recordnumber", "s", "t", cp, out).collect()
    want = checks.count_check(source, target, "recordnumber", "s", "t").collect()
    assert got == want

    landing2 = f"{base}/landing2"
    land(first, landing2, 2)
    stream = streaming.read_target_stream(spark, landing2, target.schema, files_per_batch=1)
    streaming.stream_duplicate_keys(spark, stream, "recordnumber", f"{base}/cp2", f"{base}/out2").collect()
    land(second, landing2, 2)
    stream = streaming.read_target_stream(spark, landing2, target.schema, files_per_batch=1)
    dups = streaming.stream_duplicate_keys(spark, stream, "recordnumber", f"{base}/cp2", f"{base}/out2")
    expected = evidence.duplicate_keys(target, "recordnumber")
    assert sorted(map(tuple, dups.collect())) == sorted(map(tuple, expected.collect()))


def test_row_diff_and_missing_keys_match_batch(spark, smoke_dir):
    target = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    source = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    landing, cp, out, base = folders(spark)
    land(target, landing, 5)
    stream = streaming.read_target_stream(spark, landing, target.schema, files_per_batch=2)
    diff = streaming.stream_row_diff(spark, source, stream, cp, out)
    want = evidence.row_diff(source, target)
    assert diff.exceptAll(want).count() == 0 and want.exceptAll(diff).count() == 0

    keys = streaming.write_distinct_keys(source, "recordnumber", f"{base}/keys")
    stream = streaming.read_target_stream(spark, landing, target.schema, files_per_batch=2)
    missing = streaming.stream_keys_only_in_target(spark, keys, stream, "recordnumber", f"{base}/cp3", f"{base}/out3")
    counts = evidence.key_count_reconcile(source, target, "recordnumber")
    expected = counts.filter(F.col("source_count").isNull()).select("recordnumber", "target_count")
    assert sorted(map(tuple, missing.collect())) == sorted(map(tuple, expected.collect()))


def test_null_check_stream_matches_batch(spark, smoke_dir):
    target = spark.read.parquet(f"{smoke_dir}/contact_target.parquet")
    landing, cp, out, _ = folders(spark)
    land(target, landing, 4)
    stream = streaming.read_target_stream(spark, landing, target.schema, files_per_batch=1)
    got = streaming.stream_null_value_check(spark, stream, "surname,email", "contact_target", cp, out)
    want = checks.null_value_check(target, "surname,email", "contact_target")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_replayed_epoch_is_counted_once(spark, smoke_dir):
    target = spark.read.parquet(f"{smoke_dir}/contact_target.parquet")
    _, _, out, _ = folders(spark)
    publish = streaming._epoch_writer(out, lambda b: b)
    batch = target.select("identifier").limit(5)
    publish(batch, 0)
    publish(batch, 0)
    assert streaming.committed_log(spark, out).count() == 5
