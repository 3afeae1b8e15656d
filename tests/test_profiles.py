"""Profiles and evidence tables against brute-force computations over the same tables."""

import uuid

import duckdb
from pyspark.sql import functions as F

from reckon.jobs import contacts, locations, profiles, staff
from reckon.plans import history


def test_schema_compare_matches_the_schemas(spark, smoke_dir):
    rows = {r.column_name: r for r in staff.schema_compare(spark, smoke_dir).collect()}
    s = spark.read.parquet(f"{smoke_dir}/staff_source.parquet").schema
    t = spark.read.parquet(f"{smoke_dir}/staff_target.parquet").schema
    names = {f.name.lower() for f in s} | {f.name.lower() for f in t}
    assert set(rows) == names
    for i, f in enumerate(t.fields):
        r = rows[f.name.lower()]
        assert r.target_position == i + 1 and r.target_type == f.dataType.simpleString()
    assert rows["mgr"].status == "same" and rows["empno"].status == "different"
    assert rows["job"].status == "source_only" and rows["mgrid"].status == "target_only"


def test_column_null_profile_matches_duckdb(spark, smoke_dir):
    got = {(r.table_name, r.column_name): r for r in profiles.column_null_profile(spark, smoke_dir).collect()}
    con = duckdb.connect()
    for table in ["contact_target", "location_target", "staff_target"]:
        path = f"{smoke_dir}/{table}.parquet"
        for name, dtype, *_ in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall():
            col = f'"{name}"'
            nulls = f"{col} IS NULL" + (f" OR isnan({col})" if dtype == "DOUBLE" else "")
            like = nulls
            if dtype == "VARCHAR":
                like += f" OR {col} = '' OR contains({col}, 'None') OR contains({col}, 'NULL') OR contains({col}, 'Null')"
            n, n_null, n_like, n_distinct = con.execute(
                f"SELECT count(*), count(*) FILTER (WHERE {nulls}), count(*) FILTER (WHERE {like}), "
                f"count(DISTINCT {col}) FROM '{path}'"
            ).fetchone()
            r = got[(table, name)]
            assert (r.total_rows, r.null_count, r.null_like_count, r.distinct_count) == (n, n_null, n_like, n_distinct)


def test_evidence_tables_hold_the_evidence(spark, smoke_dir):
    source = contacts.contact_source_transform(spark, smoke_dir)
    target = spark.read.parquet(f"{smoke_dir}/contact_target.parquet")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/evidence-{uuid.uuid4().hex}"
    counts = {
        r.check_type: r.evidence_rows
        for r in history.write_evidence_tables(
            spark, source, target, "identifier", "surname,email", "email", "B9", out
        ).collect()
    }
    verdicts = {
        (r.check_type, r.column_name): r.failed_count
        for r in contacts.contact_reconcile(spark, smoke_dir).collect()
    }
    assert counts["duplicate_check"] == verdicts[("duplicate_check", "identifier")]
    assert counts["uniqueness_check"] == verdicts[("uniqueness_check", "email")]
    assert counts["records_present_only_in_source"] == verdicts[("records_present_only_in_source", "identifier")]
    assert counts["records_present_only_in_target"] == verdicts[("records_present_only_in_target", "identifier")]
    assert counts["data_compare"] == verdicts[("data_compare", "identifier")]
    assert counts["null_value_check"] == target.filter(
        F.col("surname").isNull() | F.col("email").isNull() | (F.col("surname") == "") | (F.col("email") == "")
        | F.col("surname").contains("None") | F.col("surname").contains("NULL") | F.col("surname").contains("Null")
        | F.col("email").contains("None") | F.col("email").contains("NULL") | F.col("email").contains("Null")
    ).count()
    assert spark.read.parquet(f"{out}/duplicate_check_B9").count() == counts["duplicate_check"]


def test_null_rate_drift_matches_counts(spark, smoke_dir):
    rows = {r.column_name: r for r in locations.null_rate_drift(spark, smoke_dir).collect()}
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    assert rows["totalwages"].target_null_rate == t.filter("totalwages IS NULL").count() / t.count()
