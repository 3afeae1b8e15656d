"""Flattening nested data."""

import pytest

from reckon.operators import nested


def test_sibling_arrays_multiply_and_empty_arrays_keep_a_row(spark):
    df = spark.sql(
        "SELECT 1 AS id, array(1, 2) AS a, array('x', 'y', 'z') AS b "
        "UNION ALL SELECT 2, array(), CAST(NULL AS array<string>)"
    )
    flat = nested.flatten_nested(df)
    assert flat.filter("id = 1").count() == 6
    rows = flat.filter("id = 2").collect()
    assert len(rows) == 1 and rows[0].a is None and rows[0].b is None


def test_struct_fields_are_appended_in_order(spark):
    df = spark.sql("SELECT named_struct('p', 1, 'q', named_struct('r', 2)) AS s, 3 AS z")
    flat = nested.flatten_nested(df)
    assert flat.columns == ["z", "s_p", "s_q_r"]
    assert tuple(flat.collect()[0]) == (3, 1, 2)


def test_null_struct_gives_null_fields(spark):
    df = spark.sql("SELECT CAST(NULL AS struct<a:int,b:string>) AS s")
    assert tuple(nested.flatten_struct(df).collect()[0]) == (None, None)


def test_maps_stay(spark):
    df = spark.sql("SELECT map('k', 1) AS m, array(1) AS a")
    assert nested.flatten_nested(df).columns == ["m", "a"]


def test_name_clash_raises(spark):
    df = spark.sql("SELECT named_struct('b', 1) AS a, 2 AS a_b")
    with pytest.raises(ValueError, match="already exists"):
        nested.flatten_nested(df)


def test_flatten_has_no_shuffle(spark, smoke_dir):
    df = spark.read.parquet(f"{smoke_dir}/location_nested.parquet")
    plan = nested.flatten_nested(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
