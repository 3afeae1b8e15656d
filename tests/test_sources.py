"""Readers and writers: every file format round-trips; bad format names are rejected."""

import uuid

import pytest

from reckon.jobs import formats
from reckon.operators import checks
from reckon.sources import readers
from reckon.sources.writers import write_dataset


def folder(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/io-{uuid.uuid4().hex}"


def test_format_round_trips(spark, smoke_dir):
    rows = formats.format_round_trip_suite(spark, smoke_dir).collect()
    assert len(rows) == 8
    assert all(r.status == "pass" and r.count_failed == 0 and r.compare_failed == 0 for r in rows)


def test_unknown_format_rejected(spark):
    with pytest.raises(ValueError, match="unknown format"):
        readers.scan_dataset_pair(spark, "JSON", "/nowhere", "excel", "/nowhere")


def test_each_side_of_a_pair_has_its_own_options(spark):
    df = spark.createDataFrame([("1", "x;y"), ("2", "z|w")], "id string, name string")
    bars, semicolons = folder(spark), folder(spark)
    write_dataset(df, "csv", bars, sep="|")
    write_dataset(df, "csv", semicolons, sep=";")
    source, target = readers.scan_dataset_pair(
        spark, "csv", bars, "CSV", semicolons, {"sep": "|"}, {"sep": ";", "schema": "id int, name string"}
    )
    assert sorted(map(tuple, source.collect())) == [("1", "x;y"), ("2", "z|w")]
    assert sorted(map(tuple, target.collect())) == [(1, "x;y"), (2, "z|w")]


def test_csv_keeps_spaces_and_reads_empty_as_null(spark):
    df = spark.createDataFrame([(" a ", ""), ("b,c", None), ('q"t', "x")], "p string, q string")
    path = folder(spark)
    write_dataset(df, "csv", path, sep="|")
    back = readers.scan_csv(spark, path, sep="|")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(" a ", None), ("b,c", None), ('q"t', "x")], key=str
    )


def test_csv_with_declared_schema_binds_by_position(spark):
    df = spark.createDataFrame([("007", "x"), (" 12 ", "y"), ("abc", "z")], "A string, B string")
    path = folder(spark)
    write_dataset(df, "csv", path)
    back = readers.scan_csv(spark, path, schema="id bigint, name string")
    assert back.columns == ["id", "name"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(7, "x"), (None, "y"), (None, "z")], key=str)


def test_json_lines_and_documents(spark):
    df = spark.sql("SELECT 1 AS a, 2.5 AS b, CAST(NULL AS string) AS c, array(1, 2) AS d")
    path = folder(spark)
    write_dataset(df, "json", path)
    back = readers.scan_json_lines(spark, path)
    assert back.count() == 1 and "c" not in back.columns
    got = checks.data_compare(df.drop("c"), back, None).collect()[0]
    assert got.failed_count == 0
