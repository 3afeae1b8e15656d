"""Smallest unique column sets against a trial of every combination."""

import random
from itertools import combinations
from pathlib import Path

import pytest

from reckon.operators import unique_sets
from reckon.operators.unique_sets import unique_column_sets, unique_key_discovery


def brute_force(columns, rows):
    distinct = set(rows)
    found = []
    if len(distinct) < 2:
        return found
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if any(set(f) <= set(chosen) for f in found):
                continue
            if len({tuple(r[c] for c in chosen) for r in distinct}) == len(distinct):
                found.append(chosen)
    return sorted([columns[c] for c in f] for f in found)


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_trial_of_every_combination(spark, seed):
    rng = random.Random(seed)
    columns = list("abcdef")[: 4 + seed % 3]
    values = [[None, "", *"xyzuvw"[: rng.randint(1, 6)]] for _ in columns]
    rows = [tuple(rng.choice(v) for v in values) for _ in range(rng.choice([20, 60]))]
    rows += rows[:5]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert sorted(unique_column_sets(df)) == brute_force(columns, rows)


@pytest.mark.parametrize("seed", range(2))
def test_a_table_tried_in_parts_equals_a_trial_of_every_combination(spark, seed, monkeypatch):
    monkeypatch.setattr(unique_sets, "PART_ROWS", 50)
    monkeypatch.setattr(unique_sets, "PAIRS_PER_SET", 20)
    rng = random.Random(seed)
    rows = [tuple(rng.randrange(n) for n in (200, 90, 30, 6, 2)) for _ in range(400)]
    df = spark.createDataFrame(rows + rows[:9], "a int, b int, c int, d int, e int")
    assert sorted(unique_column_sets(df)) == brute_force("abcde", rows)


def test_a_large_table_is_not_copied(spark, monkeypatch):
    monkeypatch.setattr(unique_sets, "PART_ROWS", 1000, raising=False)
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    rows = spark.range(40_000).selectExpr("id", "hash(id) % 3000 AS a", "hash(id, 1) % 3000 AS b", "hash(id, 2) % 9 AS c")
    assert ["id"] in unique_column_sets(rows)
    assert sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before) < 40_000 * 8 * 4


def test_nulls_are_values_and_change_places(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), (None, None)], "a string, b string")
    assert unique_column_sets(df) == [["a", "b"]]


def test_equal_numbers_of_different_form(spark):
    df = spark.createDataFrame([(0.0, 1), (-0.0, 2), (float("nan"), 1), (float("nan"), 2)], "v double, n int")
    assert unique_column_sets(df) == [["v", "n"]]


def test_tables_without_two_distinct_rows_have_none(spark):
    same = spark.createDataFrame([(1, "x")] * 3, "a int, b string")
    assert unique_key_discovery({"same": same, "empty": same.limit(0)}).collect() == []


def test_keys_shared_by_a_crowd(spark):
    rows = spark.range(3000).selectExpr("id % 2 AS flag", "id DIV 2 AS half", "id AS n", "'same' AS c")
    assert sorted(unique_column_sets(rows)) == [["flag", "half"], ["n"]]
