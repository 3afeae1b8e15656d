"""Estimates stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from reckon.operators import evidence, profile, sketches


def test_distinct_keys_within_five_percent(spark, smoke_dir):
    df = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    est = sketches.approx_distinct("t", df, "recordnumber").collect()[0].approx_distinct
    exact = df.select("recordnumber").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_top_values_report_every_heavy_value(spark):
    # Invented skew: value 0 holds 30% of rows, 1 holds 2%, the rest are rare.
    df = spark.range(100000).select(
        F.when(F.col("id") % 10 < 3, 0).when(F.col("id") % 50 == 3, 1)
        .otherwise(F.col("id") + 10).alias("v")
    )
    got = {r.v: r.approx_count for r in sketches.approx_top_values(df, "v").collect()}
    assert set(got) == {0, 1}
    assert abs(got[0] - 30000) <= 500 and abs(got[1] - 2000) <= 500


def test_quantiles_within_rank_error(spark, smoke_dir):
    df = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    rows = sketches.approx_quantiles([("source", df)], ["lat"], [0.5, 0.9]).collect()
    values = sorted(r.lat for r in df.select("lat").dropna().collect())
    n = len(values)
    for r in rows:
        at_or_below = sum(v <= r.value for v in values)
        below = sum(v < r.value for v in values)
        assert at_or_below >= (r.quantile - 0.01) * n and below <= (r.quantile + 0.01) * n


def test_key_overlap_within_two_percent(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    est = sketches.approx_key_overlap(s, t, "recordnumber").collect()[0]
    counts = evidence.key_count_reconcile(s, t, "recordnumber")
    union = counts.count()
    both = counts.filter("source_count IS NOT NULL AND target_count IS NOT NULL").count()
    only_s = counts.filter("target_count IS NULL").count()
    only_t = counts.filter("source_count IS NULL").count()
    for e, x in [(est.both_keys, both), (est.source_only_keys, only_s), (est.target_only_keys, only_t)]:
        assert abs(e - x) <= 0.02 * union


def test_sampled_mismatch_rate_is_repeatable_and_close(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    a = sketches.sampled_mismatch_rate(s, t, "recordnumber").collect()[0]
    b = sketches.sampled_mismatch_rate(s.repartition(5), t, "recordnumber").collect()[0]
    assert a == b
    from reckon.operators.cells import mismatching_keys

    pairs, bad = mismatching_keys(s, t, "recordnumber")
    total = pairs.frame.select(*pairs.key_columns()).distinct().count()
    p = bad.count() / total
    bound = 3 * math.sqrt(p * (1 - p) / a.sampled_keys) + 1 / a.sampled_keys
    assert abs(a.mismatch_rate - p) <= bound


def test_profiles(spark, smoke_dir):
    df = spark.read.parquet(f"{smoke_dir}/staff_target.parquet")
    prof = {r.column_name: r for r in profile.column_profile("staff_target", df).collect()}
    assert prof["bonus"].null_count == df.filter("bonus IS NULL").count()
    assert prof["ename"].distinct_count == df.select("ename").dropna().distinct().count()
    assert all(r.null_like_count >= r.null_count for r in prof.values())


def test_null_rate_drift(spark):
    s = spark.createDataFrame([("a", 1), ("", 2), (None, 3), ("x", None)], "v string, n int")
    t = spark.createDataFrame([("a", 1), ("b", 2), ("Null", None), ("x", None)], "V string, n int")
    got = {r.column_name: r for r in profile.null_rate_drift(s, t, threshold=0.1).collect()}
    assert (got["v"].source_null_rate, got["v"].target_null_rate) == (0.5, 0.25)
    assert got["v"].status == "fail"
    assert (got["n"].source_null_rate, got["n"].target_null_rate, got["n"].status) == (0.25, 0.5, "fail")
    empty = profile.null_rate_drift(s.limit(0), t.limit(0)).collect()
    assert all(r.source_null_rate is None and r.status == "pass" for r in empty)


def test_column_mapping_finds_renamed_columns(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/staff_source.parquet")
    t = spark.read.parquet(f"{smoke_dir}/staff_target.parquet")
    best = {
        r.target_column: r.source_column
        for r in profile.infer_column_mapping(s, t).filter("rank = 1").collect()
    }
    assert best["bonus"] == "comm" and best["mgrid"] == "mgr" and best["joindate"] == "hiredate"
    assert best["mgr"] == "job" and best["empno"] == "empno"


def test_bucket_checksums_flag_exactly_the_buckets_with_differences(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    out = sketches.bucket_checksums(s, t, "recordnumber", buckets=64)
    different = {r.bucket for r in out.filter("status = 'different'").collect()}
    diff_keys = evidence.row_diff(s, t).select("recordnumber").distinct()
    expected = {
        r.b for r in diff_keys.select(F.pmod(F.xxhash64("recordnumber"), F.lit(64)).alias("b")).collect()
    }
    assert different == expected
    totals = out.agg(F.sum("source_rows"), F.sum("target_rows")).collect()[0]
    assert tuple(totals) == (s.count(), t.count())


def test_row_hash_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    hashes = [r.h for r in df.select(sketches.row_hash(df).alias("h")).collect()]
    assert hashes[0] == hashes[2] != hashes[1]


def test_estimates_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint, x double")
    assert sketches.approx_distinct("t", df, "k").collect()[0].approx_distinct == 0
    assert sketches.approx_top_values(df, "k").count() == 0
    q = sketches.approx_quantiles([("source", df)], ["x"], [0.5]).collect()
    assert [r.value for r in q] == [None]
    o = sketches.approx_key_overlap(df, df, "k").collect()[0]
    assert (o.both_keys, o.source_only_keys, o.target_only_keys) == (0, 0, 0)
    assert evidence.key_count_reconcile(df, df, "k").count() == 0
    from reckon.operators import cells

    assert cells.cell_diff(df, df, "k").count() == 0


def test_composite_keys_overlap_as_a_whole(spark):
    from reckon.operators.sketches import approx_key_overlap

    s = spark.range(1000).selectExpr("id % 10 AS a", "id AS b")
    t = spark.range(1000).selectExpr("id % 10 AS a", "id + 5000 AS b").union(spark.sql("SELECT 1L, NULL"))
    row = approx_key_overlap(s, t, "a,b").first()
    assert row[0] == 0 and all(abs(v - 1000) < 60 for v in row[1:3])


def test_quantiles_leave_nan_out(spark):
    from reckon.operators.sketches import approx_quantiles

    df = spark.range(100).selectExpr("if(id < 40, double('NaN'), double(id)) AS x", "double('NaN') AS y")
    found = {r.column_name: r.value for r in approx_quantiles([("s", df)], ["x", "y"], [0.5]).collect()}
    assert 65 <= found["x"] <= 74 and found["y"] is None
