"""The seven checks on small invented pairs: golden patterns, edge cases and properties."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.operators import cells, checks, evidence

CONTACT_COLUMNS = [
    "Identifier", "Surname", "given_name", "middle_initial", "suffix", "Primary_street_number",
    "primary_street_name", "city", "state", "zipcode", "Primary_street_number_prev",
    "primary_street_name_prev", "city_prev", "state_prev", "zipcode_prev", "Email", "Phone",
    "birthmonth",
]


def contact_row(i, **changes):
    # Invented contact data for the test.
    row = {
        "Identifier": i, "Surname": f"Surname{i}", "given_name": f"Given{i}", "middle_initial": "",
        "suffix": "", "Primary_street_number": str(100 + i), "primary_street_name": "Elm St",
        "city": "Springfield", "state": "ST", "zipcode": f"{10000 + i}",
        "Primary_street_number_prev": str(200 + i), "primary_street_name_prev": "Oak St",
        "city_prev": "Shelby", "state_prev": "SH", "zipcode_prev": f"{20000 + i}",
        "Email": f"person{i}@example.test", "Phone": f"555-01{i:02d}", "birthmonth": "198001",
    }
    row.update(changes)
    return tuple(row[c] for c in CONTACT_COLUMNS)


def contact_schema():
    fields = [T.StructField("Identifier", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in CONTACT_COLUMNS[1:]]
    return T.StructType(fields)


@pytest.fixture
def contact_pair(spark):
    keys = [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    source = [contact_row(i) for i in keys]
    target = []
    for i in keys:
        if i == 1:
            target.append(contact_row(i, Email="changed@example.test"))
        elif i == 3:
            target.append(contact_row(i, city_prev="Ogden", zipcode_prev="29999"))
        elif i == 6:
            target.append(contact_row(i, Primary_street_number="999"))
        else:
            target.append(contact_row(i))
    target += [contact_row(12), contact_row(12)]
    schema = contact_schema()
    return spark.createDataFrame(source, schema), spark.createDataFrame(target, schema)


def failed(verdicts):
    return {(r.check_type, r.column_name): r.failed_count for r in verdicts.collect()}


def test_contact_pair_golden(contact_pair):
    s, t = contact_pair
    got = failed(
        checks.validate_pair(
            s, t, checks.CHECK_NAMES, "identifier", "Identifier,Surname,suffix", "Identifier"
        )
    )
    assert got == {
        ("count_check", "identifier"): 2,
        ("duplicate_check", "identifier"): 1,
        ("uniqueness_check", "identifier"): 1,
        ("null_value_check", "identifier"): 0,
        ("null_value_check", "surname"): 0,
        ("null_value_check", "suffix"): 12,
        ("records_present_only_in_source", "identifier"): 0,
        ("records_present_only_in_target", "identifier"): 1,
        ("data_compare", "identifier"): 8,
    }


def test_contact_pair_cell_diff(contact_pair):
    s, t = contact_pair
    diff = cells.cell_diff(s, t, "IDENTIFIER")
    kinds = {r.diff_type: r.n for r in diff.groupBy("diff_type").agg(F.count("*").alias("n")).collect()}
    assert kinds == {"changed": 4, "target_only": 34}


def test_contact_pair_against_empty_target(spark, contact_pair):
    s, t = contact_pair
    empty = t.limit(0)
    got = failed(
        checks.validate_pair(s, empty, checks.CHECK_NAMES, "identifier", "identifier,surname", "identifier")
    )
    assert got[("count_check", "identifier")] == 10
    assert got[("records_present_only_in_source", "identifier")] == 10
    assert got[("duplicate_check", "identifier")] == 0
    assert got[("null_value_check", "surname")] == 0


STAFF_SOURCE = [
    # Invented employee rows: empno, ename, job, mgr, hiredate, sal, comm, deptno, all text.
    ("7369", "SMITHSON  ", "CLERK", "7902", "00:00.0", "800", None, "20"),
    ("7499", "ALLAND", "SALESMAN", "7698", "00:00.0", "1600", "300", "30"),
    ("7521", "VAN DYKE", "SALESMAN", "7698", "00:00.0", "1250", "500", "30"),
    ("7566", "JONESY", "MANAGER", "7839", "00:00.0", "2975", None, "20"),
    ("7654", "MARTEL  ", "SALESMAN", "7698", "00:00.0", "1250", "1400", "30"),
    ("7698", " BLAKELY", "MANAGER", "7839", "00:00.0", "2850", None, "30"),
    ("7782", "CLARKSON", "MANAGER", "7839", "00:00.0", "2450", None, "10"),
    ("7788", "SCOTTIE", "ANALYST", "7566", "00:00.0", "3000", None, "20"),
    ("7839", "KINGSLEY", "PRESIDENT", None, "00:00.0", "5000", None, "10"),
    ("7900", "JAMESON", "CLERK", "7698", "00:00.0", "950", None, "30"),
    ("7902", "FORDHAM", "ANALYST", "7566", "00:00.0", "3000", None, "20"),
    ("7934", "MILLERS", "CLERK", "7782", "00:00.0", "1300", None, "10"),
    ("7934", "MILLERS", "CLERK", "7782", "00:00.0", "1400", None, "10"),
]


def staff_target_rows():
    rows = []
    for e, n, j, m, h, s, c, d in STAFF_SOURCE:
        empno = 7901 if e == "7900" else int(e)
        sal = 2999 if e == "7788" else int(s)
        rows.append((empno, n.strip(), j, None if m is None else int(m), h, sal,
                     None if c is None else int(c), int(d)))
    return rows


@pytest.fixture
def staff_pair(spark):
    s = spark.createDataFrame(
        STAFF_SOURCE, "EMPNO string, ENAME string, JOB string, MGR string, HIREDATE string, SAL string, COMM string, DEPTNO string"
    )
    t = spark.createDataFrame(
        staff_target_rows(),
        "Empno bigint, ename string, mgr string, mgrid bigint, joindate string, sal bigint, bonus bigint, deptno int",
    )
    return s, t


def test_staff_pair_by_position(staff_pair):
    s, t = staff_pair
    from reckon.operators.prepare import project_rename

    t = project_rename(s, t)
    got = failed(
        checks.validate_pair(
            s, t, [checks.COUNT, checks.DUPLICATE, checks.ONLY_SOURCE, checks.ONLY_TARGET, checks.DATA_COMPARE],
            "empno",
        )
    )
    assert got == {
        ("count_check", "empno"): 0,
        ("duplicate_check", "empno"): 1,
        ("records_present_only_in_source", "empno"): 1,
        ("records_present_only_in_target", "empno"): 1,
        ("data_compare", "empno"): 10,
    }
    trimmed = failed(checks.data_compare(s, t, "empno", trimmed=True))
    assert trimmed[("data_compare", "empno")] == 4


def test_staff_pair_repeated_key_pairs_each_row(staff_pair):
    s, t = staff_pair
    diff = cells.cell_diff(s, t, "empno", align="position", trim=True)
    sal = diff.filter((F.col("EMPNO") == "7934") & (F.col("column_name") == "SAL")).count()
    # 2 x 2 pairs on the repeated key; the two pairs with equal salaries match.
    assert sal == 2


def test_by_name_alignment_rejects_renamed_headers(staff_pair):
    s, t = staff_pair
    with pytest.raises(ValueError, match="without a partner"):
        checks.data_compare(s, t, "empno").collect()


def test_identical_sides_pass(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    got = failed(checks.validate_pair(df, df, checks.CHECK_NAMES, "k", "k", "k"))
    assert set(got.values()) == {0}


def test_two_empty_sides_give_verdicts(spark):
    df = spark.createDataFrame([], "k int, v string")
    v = checks.validate_pair(df, df, checks.CHECK_NAMES, "k", "v", "v").collect()
    assert len(v) == 7
    assert all(r.failed_count == 0 and r.status == "pass" for r in v)
    assert all(r.target_rows == 0 for r in v)


def test_null_tokens_substring_and_exact(spark):
    values = [(None,), ("",), ("None",), ("Nonesuch",), ("null",), (" ",), ("NA",)]
    df = spark.createDataFrame(values, "v string")
    assert checks.null_value_check(df, "v").collect()[0].failed_count == 4
    assert checks.null_value_check(df, "v", rule="exact").collect()[0].failed_count == 3


def test_null_check_is_type_aware(spark):
    schema = (
        "i int, d double, dt date, b boolean, a array<int>, s struct<x:int>, m map<string,int>"
    )
    rows = [
        (None, float("nan"), None, None, None, None, None),
        (1, None, None, True, [], (None,), {}),
        (2, 1.5, None, False, [1], (1,), {"a": 1}),
    ]
    df = spark.createDataFrame(rows, schema)
    got = failed(checks.null_value_check(df, "i,d,dt,b,a,s,m"))
    assert got == {
        ("null_value_check", "i"): 1,
        ("null_value_check", "d"): 2,
        ("null_value_check", "dt"): 3,
        ("null_value_check", "b"): 1,
        ("null_value_check", "a"): 1,
        ("null_value_check", "s"): 1,
        ("null_value_check", "m"): 1,
    }


def test_null_keys_never_match_unless_null_safe(spark):
    s = spark.createDataFrame([(None, "x"), (1, "a")], "k int, v string")
    t = spark.createDataFrame([(None, "x"), (1, "a")], "k int, v string")
    plain = failed(checks.validate_pair(s, t, [checks.ONLY_SOURCE, checks.ONLY_TARGET], "k"))
    assert plain == {("records_present_only_in_source", "k"): 1, ("records_present_only_in_target", "k"): 1}
    safe = failed(checks.validate_pair(s, t, [checks.ONLY_SOURCE, checks.ONLY_TARGET], "k", null_safe_keys=True))
    assert set(safe.values()) == {0}


def test_repeated_rows_count_as_bags(spark):
    s = spark.createDataFrame([(1, "a")] * 3, "k int, v string")
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    got = failed(checks.validate_pair(s, t, [checks.DATA_COMPARE, checks.ONLY_SOURCE, checks.ONLY_TARGET], "k"))
    assert got == {
        ("data_compare", "k"): 2,
        ("records_present_only_in_source", "k"): 0,
        ("records_present_only_in_target", "k"): 0,
    }


def test_floating_values_compare_exactly_with_nan_and_signed_zero(spark):
    s = spark.createDataFrame([(1, float("nan")), (2, -0.0), (3, 1.0)], "k int, x double")
    t = spark.createDataFrame([(1, float("nan")), (2, 0.0), (3, 1.0000001)], "k int, x double")
    assert failed(checks.data_compare(s, t, "k"))[("data_compare", "k")] == 2


def test_numbers_compare_by_value_across_types(spark):
    from decimal import Decimal

    s = spark.createDataFrame([(Decimal(1), 10)], "k decimal(10,0), z int")
    t = spark.createDataFrame([(1, 10)], "k bigint, z bigint")
    assert failed(checks.data_compare(s, t, "k"))[("data_compare", "k")] == 0


def test_maps_compare_regardless_of_entry_order(spark):
    s = spark.sql("SELECT 1 AS k, map('a', 1, 'b', 2) AS m")
    t = spark.sql("SELECT 1 AS k, map('b', 2, 'a', 1) AS m")
    assert failed(checks.data_compare(s, t, "k"))[("data_compare", "k")] == 0
    assert cells.cell_diff(s, t, "k").count() == 0


def test_awkward_column_names(spark):
    cols = ["count", "side", "a.b", "a b", "_w", "_c0", "_sn"]
    s = spark.createDataFrame([(1, "x", "y", "z", 1, 2, 3), (2, "x", "y", "z", 1, 2, 3)], cols)
    t = spark.createDataFrame([(1, "x", "y", "z", 1, 2, 4), (2, "x", "y", "z", 1, 2, 3)], cols)
    got = failed(checks.validate_pair(s, t, checks.CHECK_NAMES, "count", "a.b,a b", "side,_w"))
    assert got[("data_compare", "count")] == 2
    assert got[("uniqueness_check", "side")] == 1
    assert cells.cell_diff(s, t, "count").count() == 1
    assert evidence.row_diff(s, t).count() == 2


def test_unknown_check_raises_before_reading(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError, match="unknown check"):
        checks.validate_pair(df, df, ["row_count"], "k")


def test_row_diff_equals_two_except_alls(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    diff = evidence.row_diff(s, t)
    left = diff.filter("side = 'source'").drop("side")
    right = diff.filter("side = 'target'").drop("side")
    assert left.exceptAll(s.exceptAll(t)).count() == 0 and s.exceptAll(t).exceptAll(left).count() == 0
    assert right.exceptAll(t.exceptAll(s)).count() == 0 and t.exceptAll(s).exceptAll(right).count() == 0


def test_swapping_sides_swaps_one_sided_counts(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    both = [checks.ONLY_SOURCE, checks.ONLY_TARGET]
    a = failed(checks.validate_pair(s, t, both, "recordnumber"))
    b = failed(checks.validate_pair(t, s, both, "recordnumber"))
    assert a[(checks.ONLY_SOURCE, "recordnumber")] == b[(checks.ONLY_TARGET, "recordnumber")]
    assert a[(checks.ONLY_TARGET, "recordnumber")] == b[(checks.ONLY_SOURCE, "recordnumber")]


def test_fused_checks_equal_single_checks_and_survive_repartition(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    args = dict(keys="recordnumber", null_columns="notes,worldregion", unique_columns="city")
    fused = failed(checks.validate_pair(s, t, checks.CHECK_NAMES, **args))
    single = {}
    for c in checks.CHECK_NAMES:
        single.update(failed(checks.validate_pair(s, t, [c], **args)))
    assert fused == single
    shuffled = failed(checks.validate_pair(s.repartition(7), t.repartition(3), checks.CHECK_NAMES, **args))
    assert shuffled == fused


def test_replicate_handles_counts_beyond_one_chunk(spark):
    df = spark.createDataFrame([("a", 2500), ("b", 1), ("c", 0)], "v string, n long")
    out = evidence.replicate(df, "n")
    assert {r.v: r.c for r in out.groupBy("v").agg(F.count("*").alias("c")).collect()} == {"a": 2500, "b": 1}


def test_building_checks_starts_no_job(spark, smoke_dir):
    s = spark.read.parquet(f"{smoke_dir}/location_records.parquet")
    t = spark.read.parquet(f"{smoke_dir}/location_target.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    checks.validate_pair(s, t, checks.CHECK_NAMES, "recordnumber", "notes", "city")
    cells.cell_diff(s, t, "recordnumber")
    cells.match_statistics(s, t, "recordnumber")
    assert set(tracker.getJobIdsForGroup(None)) == before


def _joins(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("Join ")


def test_join_count_does_not_grow_with_columns(spark):
    narrow = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("c0"))
    wide = spark.range(10).select(F.col("id").alias("k"), *[F.lit("x").alias(f"c{i}") for i in range(30)])
    assert _joins(cells.cell_diff(narrow, narrow, "k")) == _joins(cells.cell_diff(wide, wide, "k"))
    assert _joins(cells.match_statistics(narrow, narrow, "k")) == _joins(cells.match_statistics(wide, wide, "k"))


def test_tolerance_rule_edges(spark):
    s = spark.createDataFrame(
        [(1, 1.0), (2, float("nan")), (3, float("inf")), (4, None), (5, None), (6, 1.0)], "k int, x double"
    )
    t = spark.createDataFrame(
        [(1, 1.5), (2, float("nan")), (3, float("inf")), (4, None), (5, 1.0), (6, 2.0)], "k int, x double"
    )
    stats = cells.compare_tolerance(s, t, "k", {"x": 0.5}).collect()[0]
    assert (stats.total, stats.match_count, stats.mismatch_count) == (6, 4, 2)


def test_nulls_in_cell_comparison(spark):
    s = spark.createDataFrame([(1, None, None), (2, "a", "b")], "k int, x string, y string")
    t = spark.createDataFrame([(1, None, "v"), (2, "a", None)], "k int, x string, y string")
    diff = cells.cell_diff(s, t, "k").collect()
    assert sorted((r.k, r.column_name) for r in diff) == [(1, "y"), (2, "y")]


def test_substring_rule_slices_trimmed_text(spark):
    s = spark.createDataFrame([(1, "  abcdef"), (2, "xy"), (3, None)], "k int, v string")
    t = spark.createDataFrame([(1, "abcXYZ"), (2, "xyz"), (3, None)], "k int, v string")
    stats = cells.compare_substring(s, t, "k", {"v": (1, 3)}).collect()[0]
    assert (stats.match_count, stats.mismatch_count) == (2, 1)


def test_mismatch_causes(spark):
    # Invented text values, one per cause.
    rows = [
        ("c", "abc", None), ("c", "Nonesuch", "x"), ("c", " a ", "a"), ("c", "ABC", "abc"),
        ("c", "\u00e9", "e\u0301"), ("c", "555-0101", "5550101"), ("c", "abc", "abd"),
    ]
    cellsdf = spark.createDataFrame(rows, "column_name string, source_value string, target_value string")
    cellsdf = cellsdf.withColumn("diff_type", F.lit("changed"))
    got = {r.cause: r.cell_count for r in cells.mismatch_causes(cellsdf).collect()}
    assert got == {
        "null_vs_value": 1, "null_token": 1, "whitespace": 1, "case": 1,
        "unicode_form": 1, "format": 1, "other": 1,
    }


def test_evidence_sample_keeps_first_n_per_column(spark):
    rows = [(i, None if i % 2 else "x", "NULL" if i < 3 else "ok") for i in range(10)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    out = evidence.evidence_sample(df, "a,b", "id", n=2).collect()
    got = sorted((r.column_name, r.rank, r.id) for r in out)
    assert got == [("a", 1, 1), ("a", 2, 3), ("b", 1, 0), ("b", 2, 1)]


def test_mismatch_drilldown_takes_smallest_keys(spark):
    s = spark.createDataFrame([(i, "a") for i in range(20)], "k int, v string")
    t = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(1, 20)], "k int, v string")
    out = cells.mismatch_drilldown(s, t, "k", n=3).collect()
    assert sorted({r.k for r in out}) == [0, 3, 6]
    assert len(out) == 5


def test_float_results_are_plain_numbers(spark):
    s = spark.createDataFrame([(1, 2.0)], "k int, x double")
    stats = cells.match_statistics(s, s.limit(0), "k").collect()[0]
    assert stats.total == 1 and stats.match_count == 0 and math.isclose(stats.mismatch_pct, 100.0)


def test_replicate_spreads_large_counts_over_tasks(spark):
    df = spark.createDataFrame([("hot", 20000), ("cold", 3)], "v string, n long")
    out = evidence.replicate(df, "n")
    per_task = out.filter("v = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in per_task) == 20000 and len(per_task) > 1
    assert out.filter("v = 'cold'").count() == 3


def test_nested_maps_compare_regardless_of_entry_order(spark):
    s = spark.sql(
        "SELECT 1 AS k, named_struct('m', map('a', 1, 'b', 2)) AS st, array(map('x', 1, 'y', 2)) AS arr "
        "UNION ALL SELECT 2, named_struct('m', map('a', 1)), array(map('x', 1))"
    )
    t = spark.sql(
        "SELECT 1 AS k, named_struct('m', map('b', 2, 'a', 1)) AS st, array(map('y', 2, 'x', 1)) AS arr "
        "UNION ALL SELECT 2, named_struct('m', map('a', 9)), array(map('x', 1))"
    )
    assert failed(checks.data_compare(s, t, "k"))[("data_compare", "k")] == 2
    diff = cells.cell_diff(s, t, "k").collect()
    assert [(r.k, r.column_name) for r in diff] == [(2, "st")]
    assert evidence.row_diff(s, t).count() == 2


def test_variants_compare_as_json(spark):
    s = spark.sql("""SELECT 1 AS k, parse_json('{"a": 1}') AS v UNION ALL SELECT 2, parse_json('[1, 2]')""")
    t = spark.sql("""SELECT 1 AS k, parse_json('{"a": 1}') AS v UNION ALL SELECT 2, parse_json('[1, 3]')""")
    assert failed(checks.data_compare(s, t, "k"))[("data_compare", "k")] == 2
    assert [r.k for r in cells.cell_diff(s, t, "k").collect()] == [2]


def test_one_reading_of_the_target_serves_keys_nulls_and_the_unique_key(spark):
    source = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c")], "id int, name string")
    target = spark.createDataFrame([(2, None), (2, ""), (3, "b"), (None, "x"), (None, "y")], "id int, name string")
    asked = dict(keys="id", null_columns="name,id", unique_columns="id,name")
    names = ["duplicate_check", "uniqueness_check", "null_value_check", "records_present_only_in_source", "records_present_only_in_target"]
    for frame in (target, target.limit(0)):
        together = checks.validate_pair(source, frame, names, **asked).collect()
        alone = [r for n in names for r in checks.validate_pair(source, frame, [n], **asked).collect()]
        found = lambda rows: sorted((r.check_type, r.column_name, r.failed_count, r.target_rows or 0) for r in rows)
        assert found(together) == found(alone)
