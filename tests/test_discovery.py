"""Column references, against set differences of every pair of columns."""

import os

import duckdb

from reckon.jobs import profiles
from reckon.operators.discovery import discover_references


def test_references_equal_set_differences(spark, smoke_dir):
    columns = {}
    for name in profiles.REFERENCE_TABLES:
        path = os.path.join(smoke_dir, f"{name}.parquet")
        for column, kind, *_ in duckdb.sql(f"DESCRIBE FROM '{path}'").fetchall():
            if kind in ("BIGINT", "INTEGER", "SMALLINT", "TINYINT", "VARCHAR"):
                values = duckdb.sql(f'SELECT DISTINCT "{column}" FROM \'{path}\' WHERE "{column}" IS NOT NULL').fetchall()
                columns[name, column] = {v for v, in values}
    expected = {
        (*a, *b, len(one), len(one - other))
        for a, one in columns.items() for b, other in columns.items()
        if a != b and one and 100 * len(one - other) <= len(one)
    }
    found = profiles.reference_discovery(spark, smoke_dir).collect()
    assert len(found) == len(expected) > 20 and {tuple(r) for r in found} == expected


def test_kinds_nulls_and_empty_tables(spark):
    numbers = spark.createDataFrame([(1, "1"), (2, None), (2, "x")], "n int, t string")
    wide = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5)], "n long, d double")
    found = discover_references({"a": numbers, "b": wide, "c": wide.limit(0)}).collect()
    assert [tuple(r) for r in found] == [("a", "n", "b", "n", 2, 0)]
