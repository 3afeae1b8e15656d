"""Hot keys are split over tasks without changing a single pair."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reckon.operators import cells


def skewed_pair(spark):
    src = (
        [(1, f"a{i % 7}") for i in range(50)]
        + [(2, "same")] * 30
        + [(None, f"n{i}") for i in range(20)]
        + [(3, f"c{i}") for i in range(5)]
    )
    tgt = (
        [(1, f"a{i % 5}") for i in range(40)]
        + [(2, "same")] * 3
        + [(None, f"n{i}") for i in range(10)]
        + [(4, f"d{i}") for i in range(25)]
        + [(3, "c0"), (3, "zz")]
    )
    schema = "k int, v string"
    return spark.createDataFrame(src, schema), spark.createDataFrame(tgt, schema)


def pair_counts(pairs):
    f = pairs.frame
    return Counter(
        tuple(r)
        for r in f.groupBy("_sk0", "_sv0", "_tk0", "_tv0", "_sp", "_tp").agg(F.sum("_w").alias("w")).collect()
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_split_hot_keys_give_the_same_pairs(spark, null_safe):
    s, t = skewed_pair(spark)
    plain = cells.keyed_pairs(s, t, "k", null_safe=null_safe)
    split = cells.keyed_pairs(s, t, "k", null_safe=null_safe, skew_rows=4)
    hot = cells.hot_keys(
        s.select(F.col("k").alias("_sk0")), t.select(F.col("k").alias("_tk0")), 1, null_safe, 4
    )
    assert {r._hk0 for r in hot.collect()} >= {1, 2, 4}
    assert pair_counts(split) == pair_counts(plain)


def test_split_changes_no_statistic(spark):
    s, t = skewed_pair(spark)

    def summary(skew_rows):
        pairs = cells.keyed_pairs(s, t, "k", skew_rows=skew_rows)
        return pairs.frame.agg(
            F.sum("_w"), F.sum(F.when(pairs.match(0, cells.EXACT), F.col("_w")).otherwise(0))
        ).collect()[0]

    assert summary(4) == summary(cells.SKEW_ROWS)


def test_skipping_detection_gives_the_same_result(spark):
    s, t = skewed_pair(spark)
    with_detection = sorted(map(tuple, cells.cell_diff(s, t, "k").collect()), key=str)
    without = sorted(map(tuple, cells.cell_diff(s, t, "k", skew_rows=None).collect()), key=str)
    assert with_detection == without
    stats = cells.match_statistics(s, t, "k", skew_rows=None).collect()
    assert stats == cells.match_statistics(s, t, "k").collect()


def test_a_key_hot_on_both_sides_is_split_on_both(spark):
    s = spark.range(4000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    pairs = cells.keyed_pairs(s, s, "k")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = pairs.frame.groupBy("_ssalt").agg(F.count_distinct("_sv0").alias("s"), F.count_distinct("_tv0").alias("t")).collect()
    assert len(seen) == parts**2
    assert max(max(r.s, r.t) for r in seen) < 2 * 4000 / parts


def test_every_hot_key_is_split(spark):
    s = spark.range(9000).select((F.col("id") % 1500).alias("k"), F.col("id").alias("v"))
    hot = cells.hot_keys(s.select(F.col("k").alias("_sk0")), s.select(F.col("k").alias("_tk0")), 1, False, 4)
    assert hot.count() == 1500
