"""Jobs on the staff pair: a CSV employee extract against a typed table.

The target's headers differ (mgr holds the job title there, mgrid the
manager), so the pair is lined up by position, and values whose types
differ are compared as text with numbers in plain digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.jobs import read_table
from reckon.operators import cells, checks, evidence, prepare, profile

SOURCE = "staff_source"
TARGET = "staff_target"
KEY = "empno"


def _pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, SOURCE), read_table(spark, tables_dir, TARGET)


def cell_diff_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells after positional alignment and trimming both sides."""
    s, t = _pair(spark, tables_dir)
    return cells.cell_diff(s, t, KEY, align="position", trim=True)


def schema_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the staff columns line up by name and type."""
    s, t = _pair(spark, tables_dir)
    return profile.schema_compare(spark, s, t)


def trim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee extract with outer spaces removed from every text value."""
    return prepare.trim_columns(read_table(spark, tables_dir, SOURCE))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed employee table under the extract's column names, by position."""
    s, t = _pair(spark, tables_dir)
    return prepare.project_rename(s, t)


def staff_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, duplicate, missing and extra keys, and row comparison raw and trimmed."""
    return reconcile_pair(*_pair(spark, tables_dir))


def reconcile_pair(
    s: DataFrame, t: DataFrame, source_name: str = SOURCE, target_name: str = TARGET
) -> DataFrame:
    """The six staff checks of an extract and a table in any form, lined up by position."""
    t = prepare.project_rename(s, t)
    main = checks.validate_pair(
        s, t,
        [checks.COUNT, checks.DUPLICATE, checks.ONLY_SOURCE, checks.ONLY_TARGET, checks.DATA_COMPARE],
        KEY, source_name=source_name, target_name=target_name,
    )
    trimmed = checks.data_compare(
        s, t, KEY, source_name, target_name, trimmed=True, check_type="data_compare_trimmed"
    )
    return main.unionByName(trimmed)


def rekeyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees that only seem missing and extra, because their number changed."""
    s, t = _pair(spark, tables_dir)
    found = evidence.rekeyed_records(s, t, KEY, align="position")
    return found.select("source_empno", "target_empno", "source_keys", "target_keys", "ename")


def infer_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed source column for each renamed target column."""
    s, t = _pair(spark, tables_dir)
    return profile.infer_column_mapping(s, t)


# DuckDB statements of what the jobs above return, over the tables as views.
TRIM_COLUMNS_SQL = """
SELECT trim(empno, ' ') AS empno, trim(ename, ' ') AS ename, trim(job, ' ') AS job,
       trim(mgr, ' ') AS mgr, trim(hiredate, ' ') AS hiredate, trim(sal, ' ') AS sal,
       trim(comm, ' ') AS comm, trim(deptno, ' ') AS deptno
FROM staff_source
"""

PROJECT_RENAME_SQL = """
SELECT empno, ename, mgr AS job, mgrid AS mgr, joindate AS hiredate, sal, bonus AS comm, deptno
FROM staff_target
"""

CELL_DIFF_TRIMMED_SQL = """
WITH s AS (
  SELECT trim(empno, ' ') AS k, trim(ename, ' ') AS ename, trim(job, ' ') AS job,
         trim(mgr, ' ') AS mgr, trim(hiredate, ' ') AS hiredate, trim(sal, ' ') AS sal,
         trim(comm, ' ') AS comm, trim(deptno, ' ') AS deptno, true AS _p
  FROM staff_source),
t AS (
  SELECT CAST(empno AS VARCHAR) AS k, trim(ename, ' ') AS ename, trim(mgr, ' ') AS job,
         CAST(mgrid AS VARCHAR) AS mgr, trim(joindate, ' ') AS hiredate, CAST(sal AS VARCHAR) AS sal,
         CAST(bonus AS VARCHAR) AS comm, CAST(deptno AS VARCHAR) AS deptno, true AS _p
  FROM staff_target),
j AS (
  SELECT coalesce(s.k, t.k) AS empno, s._p IS NOT NULL AS sp, t._p IS NOT NULL AS tp,
         [{'c': 'ename', 'sv': s.ename, 'tv': t.ename}, {'c': 'job', 'sv': s.job, 'tv': t.job},
          {'c': 'mgr', 'sv': s.mgr, 'tv': t.mgr}, {'c': 'hiredate', 'sv': s.hiredate, 'tv': t.hiredate},
          {'c': 'sal', 'sv': s.sal, 'tv': t.sal}, {'c': 'comm', 'sv': s.comm, 'tv': t.comm},
          {'c': 'deptno', 'sv': s.deptno, 'tv': t.deptno}] AS cells
  FROM s FULL OUTER JOIN t ON s.k = t.k),
u AS (SELECT empno, sp, tp, unnest(cells) AS x FROM j)
SELECT empno, x.c AS column_name, x.sv AS source_value, x.tv AS target_value,
       CASE WHEN NOT tp THEN 'source_only' WHEN NOT sp THEN 'target_only' ELSE 'changed' END AS diff_type
FROM u
WHERE NOT tp OR NOT sp OR x.sv IS DISTINCT FROM x.tv
"""

# Both sides as text, target columns by position under the source's names.
_STAFF_TEXT = """
  SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno, 1 AS w FROM staff_source
  UNION ALL
  SELECT CAST(empno AS VARCHAR), ename, mgr, CAST(mgrid AS VARCHAR), joindate, CAST(sal AS VARCHAR),
         CAST(bonus AS VARCHAR), CAST(deptno AS VARCHAR), -1 FROM staff_target
"""

STAFF_RECONCILE_SQL = f"""
WITH n AS (SELECT (SELECT count(*) FROM staff_source)::BIGINT AS sr,
                  (SELECT count(*) FROM staff_target)::BIGINT AS tr),
u0 AS ({_STAFF_TEXT}),
m AS (SELECT
  (SELECT count(*) FROM (SELECT empno FROM staff_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS dup,
  (SELECT count(*) FROM (SELECT DISTINCT empno FROM staff_source s WHERE NOT EXISTS
     (SELECT 1 FROM staff_target t WHERE CAST(t.empno AS VARCHAR) = s.empno)))::BIGINT AS os,
  (SELECT count(*) FROM (SELECT DISTINCT empno FROM staff_target t WHERE NOT EXISTS
     (SELECT 1 FROM staff_source s WHERE CAST(t.empno AS VARCHAR) = s.empno)))::BIGINT AS ot,
  (SELECT coalesce(sum(abs(d)), 0) FROM (SELECT * EXCLUDE (w), sum(w) AS d FROM u0 GROUP BY ALL))::BIGINT AS dc,
  (SELECT coalesce(sum(abs(d)), 0) FROM (
     SELECT trim(empno, ' '), trim(ename, ' '), trim(job, ' '), trim(mgr, ' '), trim(hiredate, ' '),
            trim(sal, ' '), trim(comm, ' '), trim(deptno, ' '), sum(w) AS d
     FROM u0 GROUP BY ALL))::BIGINT AS dct),
u AS (
  SELECT 'count_check' AS k, 'staff_source' AS sn, sr AS srows, abs(sr - tr) AS f FROM n, m
  UNION ALL SELECT 'duplicate_check', NULL, NULL, dup FROM n, m
  UNION ALL SELECT 'records_present_only_in_source', 'staff_source', sr, os FROM n, m
  UNION ALL SELECT 'records_present_only_in_target', 'staff_source', sr, ot FROM n, m
  UNION ALL SELECT 'data_compare', 'staff_source', sr, dc FROM n, m
  UNION ALL SELECT 'data_compare_trimmed', 'staff_source', sr, dct FROM n, m)
SELECT k AS check_type, sn::VARCHAR AS source_name, 'staff_target' AS target_name,
       srows::BIGINT AS source_rows, tr AS target_rows, f::BIGINT AS failed_count, 'empno' AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u, n
"""

REKEYED_RECORDS_SQL = """
WITH s AS (SELECT trim(empno, ' ') AS k, trim(ename, ' ') AS ename, trim(job, ' ') AS a, trim(mgr, ' ') AS b,
                  trim(hiredate, ' ') AS c, trim(sal, ' ') AS d, trim(comm, ' ') AS e, trim(deptno, ' ') AS f
           FROM staff_source),
t AS (SELECT CAST(empno AS VARCHAR) AS k, trim(ename, ' ') AS ename, trim(mgr, ' ') AS a,
             CAST(mgrid AS VARCHAR) AS b, trim(joindate, ' ') AS c, CAST(sal AS VARCHAR) AS d,
             CAST(bonus AS VARCHAR) AS e, CAST(deptno AS VARCHAR) AS f
      FROM staff_target),
u AS (SELECT *, k AS sk, NULL AS tk FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.k = s.k)
      UNION ALL SELECT *, NULL, k FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE t.k = s.k))
SELECT min(sk) AS source_empno, min(tk) AS target_empno, count(DISTINCT sk)::BIGINT AS source_keys,
       count(DISTINCT tk)::BIGINT AS target_keys, ename
FROM u GROUP BY ename, a, b, c, d, e, f HAVING count(sk) > 0 AND count(tk) > 0
"""
