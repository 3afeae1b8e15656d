"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(value):
    if isinstance(value, Row):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, bool):
        return value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Same column names in the same order, and the same rows as a multiset."""
    names, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names]
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows, e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} rows, e.g. {list(extra)[:3]}"
    )
