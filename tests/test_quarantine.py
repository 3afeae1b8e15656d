"""Splitting tables, changed keys, nested references and comparing runs, on made-up rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reckon.operators import evidence, quarantine
from reckon.plans.history import compare_runs
from reckon.session import run_folder


def split(spark, source, target, keys="k"):
    return quarantine.quarantine_target_rows(source, target, keys, "v", "v", run_folder(spark, "quarantine-test"))


def test_both_parts_together_are_the_target(spark):
    source = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "k string").withColumn("v", F.lit("a"))
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, None), (4, "c"), (9, "d"), (None, "e"), (4, "None")]
    target = spark.createDataFrame(rows, "k int, v string")
    accepted, set_aside = split(spark, source, target)
    assert accepted.columns == ["k", "v"]
    assert [tuple(r) for r in accepted.collect()] == [(1, "a")]
    assert Counter(map(tuple, set_aside.collect())) == Counter({
        (2, "b", "duplicate_check,uniqueness_check"): 2,
        (3, None, "null_value_check"): 1,
        (4, "c", "duplicate_check"): 1,
        (4, "None", "duplicate_check,null_value_check"): 1,
        (9, "d", "records_present_only_in_target"): 1,
        (None, "e", "records_present_only_in_target"): 1,
    })


def test_tables_without_rows(spark):
    target = spark.createDataFrame([], "k int, v string")
    accepted, set_aside = split(spark, target, target)
    assert accepted.count() == set_aside.count() == 0


def test_composite_keys(spark):
    source = spark.createDataFrame([(1, 1, "a")], "k int, l int, v string")
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, None, "c")], "k int, l int, v string")
    accepted, set_aside = split(spark, source, target, "k,l")
    assert [r.v for r in accepted.collect()] == ["a"]
    assert {r.v for r in set_aside.collect()} == {"b", "c"}


def test_columns_of_its_own_are_not_overwritten(spark):
    target = spark.createDataFrame([(1, "a", "x")], "k int, v string, Quarantined string")
    with pytest.raises(ValueError, match="quarantined"):
        split(spark, target, target)


def test_rekeyed_records_count_ambiguous_keys(spark):
    source = spark.createDataFrame(
        [("1", "ann", None), ("2", " bob", "x"), ("2", " bob", "x"), ("3", "eve", "y"), ("7", "kim", "z")],
        "k string, name string, v string",
    )
    target = spark.createDataFrame(
        [(10, "ann", None), (11, "ann", None), (12, "bob ", "x"), (13, "Eve", "y"), (7, "bob", "x")],
        "k int, name string, v string",
    )
    found = evidence.rekeyed_records(source, target, "k").collect()
    assert {tuple(r) for r in found} == {("1", "10", 1, 2, "ann", None), ("2", "12", 1, 1, "bob", "x")}


def test_missing_references_count_every_element(spark):
    docs = spark.createDataFrame(
        [(1, [(5, "a"), (5, "b"), (6, "c"), None, (None, "d")]), (2, []), (3, None)],
        "id int, items array<struct<ref: int, note: string>>",
    )
    target = spark.createDataFrame([(6,), (6,), (None,)], "ref int")
    found = evidence.missing_references(docs, "id", "items", "ref", target)
    assert Counter(map(tuple, found.collect())) == Counter({(1, 5): 2, (1, None): 2})


def test_swapping_runs_swaps_the_changes(spark):
    schema = "test_case_id string, column_name string, failed_count long, status string"

    def run(failed):
        return spark.createDataFrame(
            [(case, None if case == "T0" else "c", n, "fail" if n else "pass") for case, n in failed.items()], schema
        )

    old = run({"T0": 0, "T1": 0, "T2": 4, "T3": 4, "T4": 4, "T5": 1})
    new = run({"T0": 0, "T1": 3, "T2": 0, "T3": 5, "T4": 2, "T6": 0})
    forward = {r.test_case_id: r.change for r in compare_runs(old, new).collect()}
    back = {r.test_case_id: r.change for r in compare_runs(new, old).collect()}
    assert forward == {
        "T0": "same", "T1": "broken", "T2": "fixed", "T3": "worse", "T4": "better", "T5": "removed", "T6": "added",
    }
    swapped = {"broken": "fixed", "worse": "better", "removed": "added", "same": "same"}
    swapped |= {v: k for k, v in swapped.items()}
    assert back == {case: swapped[change] for case, change in forward.items()}
