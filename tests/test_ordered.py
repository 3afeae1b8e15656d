"""Comparisons along an order, against plain loops over small random tables."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from reckon.operators import ordered

DAY = datetime.datetime(2024, 3, 1)


def moment(draw, hours=200):
    return DAY + datetime.timedelta(hours=draw.randrange(hours)) if draw.random() > 0.05 else None


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_running_total_equals_a_loop(spark, backward, strict):
    draw = random.Random(3)
    places = draw.sample(range(500), 120)
    rows = [(draw.choice(["hot", "hot", "a", None]), p, draw.randrange(9)) for p in places]
    df = spark.createDataFrame(rows, "k string, place int, n int")
    found = ordered.running(df, ["k"], "place", F.floor(F.col("place") / 20), {"total": "n"}, F.sum, backward, strict)

    def upto(k, place):
        ahead = [n for k2, p, n in rows if k2 == k and (p > place if backward else p < place)]
        own = [] if strict else [n for k2, p, n in rows if k2 == k and p == place]
        return sum(ahead + own) if ahead + own else None

    assert sorted(map(str, found.collect())) == sorted(map(str, (df.sparkSession.createDataFrame(
        [(k, p, n, upto(k, p)) for k, p, n in rows], "k string, place int, n int, total long").collect())))


def test_unmatched_rows_of_two_sides(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["source", "target"]), draw.choice([1, 1, 1, 2, None]), moment(draw)) for _ in range(300)]
    df = spark.createDataFrame(rows, "side string, k long, time timestamp_ntz")
    found = ordered.unmatched_within(df, ["k"], F.expr("INTERVAL '2' HOUR"))

    def matched(side, k, time):
        others = [t for s, k2, t in rows if s != side and k is not None and k2 == k and t is not None and time is not None]
        gaps = [(t - time if side == "source" else time - t) for t in others]
        return any(datetime.timedelta(0) <= g <= datetime.timedelta(hours=2) for g in gaps)

    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, (r for r in rows if not matched(*r))))


def test_empty_and_touching_periods(spark):
    at = [DAY + datetime.timedelta(hours=h) for h in range(10)]
    rows = [(1, at[0], at[2]), (1, at[2], at[4]), (2, at[0], at[9]), (2, at[1], at[2]), (2, at[2], at[3]), (3, at[0], at[1]),
            (3, at[5], None), (3, at[6], None), (4, at[3], at[3]), (None, at[0], at[1])]
    df = spark.createDataFrame(rows, "k long, a timestamp_ntz, b timestamp_ntz")
    found = {tuple(r) for r in ordered.validity_problems(df, ["k"], "a", "b").collect()}
    assert found == {(2, "overlap", at[1], at[3]), (3, "gap", at[1], at[5]), (3, "overlap", at[6], None)}
    assert ordered.validity_problems(df.limit(0), ["k"], "a", "b").count() == 0


def test_distribution_of_one_empty_side(spark):
    df = spark.createDataFrame([(1.0, float("nan")), (2.0, None)], "a double, b double")
    found = {r.column_name: tuple(r)[1:] for r in ordered.distribution_gaps(df, df.where("a = 1"), ["a", "b"]).collect()}
    assert found == {"a": (2, 1, 0.5, 1.0), "b": (0, 0, None, None)}
