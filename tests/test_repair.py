"""Repairing a copy of a target, on made-up rows."""

from collections import Counter

import pytest

from reckon.operators.repair import repair_target
from reckon.session import run_folder

NAN = float("nan")


def test_the_repaired_copy_equals_the_source(spark):
    source = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a", 1.0), (2, "b", NAN), (3, None, 0.0), (4, "d", 4.0), (None, "n", 5.0)],
        "id int, v string, x double",
    )
    target = spark.createDataFrame(
        [(1.0, "a", 1), (NAN, "b", 2), (-0.0, None, 3), (4.5, "d", 4), (4.5, "d", 4), (6.0, "e", 9), (5.0, "m", None)],
        "x double, v string, id int",
    )
    folder = run_folder(spark, "repair-test")
    found = repair_target(source, target, "id", folder)
    assert {tuple(r) for r in found.collect()} == {
        (1, "replace", 0, 1), (4, "replace", 2, 1), (9, "delete", 1, 0), (None, "replace", 1, 1),
    }
    repaired = spark.read.parquet(f"{folder}/repaired")
    assert Counter(map(str, repaired.select("id", "v", "x").collect())) == Counter(map(str, source.collect()))
    assert spark.read.parquet(f"{folder}/removed").count() == 4
    assert spark.read.parquet(f"{folder}/added").count() == 3
    assert repair_target(source, repaired, "id", run_folder(spark, "repair-test")).count() == 0
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        repair_target(source, target, "id", folder)


def test_all_rows_come_or_go_when_a_side_is_empty(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, v string")
    inserted = repair_target(rows, rows.limit(0), "id", run_folder(spark, "repair-test"))
    assert {tuple(r) for r in inserted.collect()} == {(1, "insert", 0, 2), (2, "insert", 0, 1)}
    deleted = repair_target(rows.limit(0), rows, "id", run_folder(spark, "repair-test"))
    assert {tuple(r) for r in deleted.collect()} == {(1, "delete", 2, 0), (2, "delete", 1, 0)}
