"""Jobs on the location pair: parsed JSON location records against the warehouse copy.

Doubles compare exactly (NaN equals NaN, -0.0 equals 0.0); the warehouse
rounds some coordinates, which compare_tolerance forgives. One zipcode holds
about a tenth of all rows, so nothing here partitions by zipcode except
where a job is about zipcodes, and those pre-aggregate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.jobs import read_table
from reckon.operators import cells, checks, evidence, ordered, profile, repair, sketches, summaries
from reckon.operators.prepare import transform_sql as apply_sql
from reckon.session import run_folder, table_path
from reckon.sources import readers

SOURCE = "location_records"
TARGET = "location_target"
KEY = "recordnumber"
NULL_COLUMNS = "worldregion,notes,totalwages"
UNIQUE_COLUMNS = "recordnumber"
DECOMMISSION_FILTER_SQL = (
    "SELECT recordnumber, zipcode, upper(trim(city)) AS city, lat, long "
    "FROM src WHERE decommisioned IS NOT TRUE"
)


def _pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, SOURCE), read_table(spark, tables_dir, TARGET)


def distribution_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the distribution of each measured column moved in the load, and where."""
    s, t = _pair(spark, tables_dir)
    return ordered.distribution_gaps(s, t, ("lat", "long", "taxreturnsfiled", "estimatedpopulation", "totalwages"))


def summary_key_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers that only one side holds, found from small summaries of both."""
    return summaries.summary_key_difference(*_pair(spark, tables_dir), KEY)


def count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the parsed records and the warehouse copy; fails when they differ."""
    s, t = _pair(spark, tables_dir)
    return checks.count_check(s, t, KEY, SOURCE, TARGET)


def records_only_in_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers of the warehouse copy that the parsed records lack."""
    s, t = _pair(spark, tables_dir)
    return checks.records_only_in_target(s, t, KEY, SOURCE, TARGET)


def data_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row bag comparison of the parsed records and the warehouse copy."""
    s, t = _pair(spark, tables_dir)
    return checks.data_compare(s, t, KEY, SOURCE, TARGET)


def null_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-like values (substring rule) in four warehouse columns, one verdict each."""
    t = read_table(spark, tables_dir, TARGET)
    return checks.null_value_check(t, "worldregion,notes,totalwages,lat", TARGET)


def null_value_check_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-like values under exact token matching in three columns of the parsed records."""
    s = read_table(spark, tables_dir, SOURCE)
    return checks.null_value_check(s, "notes,worldregion,city", SOURCE, rule="exact")


def column_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many keyed row pairs agree on the trimmed city name."""
    s, t = _pair(spark, tables_dir)
    return cells.column_compare(s, t, KEY, "city")


def column_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-key column: joined rows, matches, mismatches and mismatch percentage."""
    s, t = _pair(spark, tables_dir)
    return cells.match_statistics(s, t, KEY)


def column_match_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict over all columns: the number of mismatched cells."""
    s, t = _pair(spark, tables_dir)
    return cells.column_match_check(s, t, KEY, SOURCE, TARGET)


def compare_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude match counts within 0.0001 degrees, forgiving rounding."""
    s, t = _pair(spark, tables_dir)
    return cells.compare_tolerance(s, t, KEY, {"lat": 0.0001, "long": 0.0001})


def mismatch_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' rows for the 10 smallest mismatching record numbers."""
    s, t = _pair(spark, tables_dir)
    return cells.mismatch_drilldown(s, t, KEY, n=10)


def null_like_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows with a null-like value in a checked column, naming those columns."""
    return evidence.null_like_rows(read_table(spark, tables_dir, TARGET), NULL_COLUMNS)


def lookup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed records of one (zipcode, zipcodetype) value, for inspection."""
    s = read_table(spark, tables_dir, SOURCE)
    return evidence.lookup_by_key(s, {"zipcode": 40404, "zipcodetype": "STANDARD"})


def key_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per record number on each side, the evidence behind the key checks."""
    s, t = _pair(spark, tables_dir)
    return evidence.key_count_reconcile(s, t, KEY)


def rows_except_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records the warehouse lacks, as a bag difference."""
    s, t = _pair(spark, tables_dir)
    return evidence.rows_except_all(s, t)


def repair_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each record number needs so that the warehouse equals the records; a repaired copy is written."""
    s, t = _pair(spark, tables_dir)
    return repair.repair_target(s, t, KEY, run_folder(spark, "location-repair"))


def evidence_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five null-like rows per checked column, in record number order."""
    t = read_table(spark, tables_dir, TARGET)
    return evidence.evidence_sample(t, NULL_COLUMNS, KEY, n=5)


def transform_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse copy reshaped by SQL: live records with a clean city name."""
    return apply_sql(spark, read_table(spark, tables_dir, TARGET), DECOMMISSION_FILTER_SQL)


def location_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven checks on the location pair, in one job."""
    s, t = _pair(spark, tables_dir)
    return checks.validate_pair(
        s, t, checks.CHECK_NAMES, KEY, NULL_COLUMNS, UNIQUE_COLUMNS, SOURCE, TARGET
    )


def segment_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count check per state, to locate where rows went missing."""
    s, t = _pair(spark, tables_dir)
    return profile.segment_counts(s, t, "state")


def null_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of null-like values per column on each side, and whether it drifted."""
    s, t = _pair(spark, tables_dir)
    return profile.null_rate_drift(s, t, threshold=0.01)


def checksum_bucket_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record-number bucket, row counts and row-hash sums of both sides, flagging differing buckets."""
    s, t = _pair(spark, tables_dir)
    return sketches.bucket_checksums(s, t, KEY, buckets=1024)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse copy as stored in Parquet."""
    return readers.scan_parquet(spark, table_path(tables_dir, TARGET))


# DuckDB statements of what the jobs above return, over the tables as views.
_NULL_LIKE_TEXT = (
    "({c} IS NULL OR {c} = '' OR contains({c}, 'None') OR contains({c}, 'NULL') "
    "OR contains({c}, 'Null'))"
)

COUNT_CHECK_SQL = """
SELECT 'count_check' AS check_type, 'location_records' AS source_name,
       'location_target' AS target_name, s AS source_rows, t AS target_rows,
       abs(s - t) AS failed_count, 'recordnumber' AS column_name,
       CASE WHEN s = t THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT (SELECT count(*) FROM location_records)::BIGINT AS s,
             (SELECT count(*) FROM location_target)::BIGINT AS t)
"""

RECORDS_ONLY_IN_TARGET_SQL = """
WITH missing AS (
  SELECT DISTINCT recordnumber FROM location_target t
  WHERE NOT EXISTS (SELECT 1 FROM location_records s WHERE s.recordnumber = t.recordnumber)),
c AS (SELECT (SELECT count(*) FROM location_records)::BIGINT AS s,
             (SELECT count(*) FROM location_target)::BIGINT AS t,
             (SELECT count(*) FROM missing)::BIGINT AS f)
SELECT 'records_present_only_in_target' AS check_type, 'location_records' AS source_name,
       'location_target' AS target_name, s AS source_rows, t AS target_rows,
       f AS failed_count, 'recordnumber' AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c
"""

DATA_COMPARE_SQL = """
WITH g AS (
  SELECT * EXCLUDE (w), sum(w) AS d FROM (
    SELECT *, 1 AS w FROM location_records UNION ALL SELECT *, -1 AS w FROM location_target)
  GROUP BY ALL),
c AS (SELECT (SELECT count(*) FROM location_records)::BIGINT AS s,
             (SELECT count(*) FROM location_target)::BIGINT AS t,
             (SELECT coalesce(sum(abs(d)), 0) FROM g)::BIGINT AS f)
SELECT 'data_compare' AS check_type, 'location_records' AS source_name,
       'location_target' AS target_name, s AS source_rows, t AS target_rows,
       f AS failed_count, 'recordnumber' AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c
"""

NULL_VALUE_CHECK_SQL = f"""
WITH c AS (
  SELECT count(*)::BIGINT AS n,
    count(*) FILTER (WHERE {_NULL_LIKE_TEXT.format(c='worldregion')})::BIGINT AS worldregion,
    count(*) FILTER (WHERE {_NULL_LIKE_TEXT.format(c='notes')})::BIGINT AS notes,
    count(*) FILTER (WHERE totalwages IS NULL)::BIGINT AS totalwages,
    count(*) FILTER (WHERE lat IS NULL OR isnan(lat))::BIGINT AS lat
  FROM location_target),
u AS (
  SELECT 'worldregion' AS column_name, n, worldregion AS f FROM c
  UNION ALL SELECT 'notes', n, notes FROM c
  UNION ALL SELECT 'totalwages', n, totalwages FROM c
  UNION ALL SELECT 'lat', n, lat FROM c)
SELECT 'null_value_check' AS check_type, NULL::VARCHAR AS source_name,
       'location_target' AS target_name, NULL::BIGINT AS source_rows, n AS target_rows,
       f AS failed_count, column_name, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u
"""

NULL_VALUE_CHECK_EXACT_SQL = """
WITH c AS (
  SELECT count(*)::BIGINT AS n,
    count(*) FILTER (WHERE notes IS NULL OR notes IN ('', 'None', 'NULL', 'Null'))::BIGINT AS notes,
    count(*) FILTER (WHERE worldregion IS NULL OR worldregion IN ('', 'None', 'NULL', 'Null'))::BIGINT AS worldregion,
    count(*) FILTER (WHERE city IS NULL OR city IN ('', 'None', 'NULL', 'Null'))::BIGINT AS city
  FROM location_records),
u AS (
  SELECT 'notes' AS column_name, n, notes AS f FROM c
  UNION ALL SELECT 'worldregion', n, worldregion FROM c
  UNION ALL SELECT 'city', n, city FROM c)
SELECT 'null_value_check' AS check_type, NULL::VARCHAR AS source_name,
       'location_records' AS target_name, NULL::BIGINT AS source_rows, n AS target_rows,
       f AS failed_count, column_name, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u
"""

# Joined rows of the pair: every source row with every target row of equal
# key, plus one-sided rows; sp / tp flag which sides are present.
_PAIRS = """
  SELECT s.*, t.*, s._sp IS NOT NULL AS sp, t._tp IS NOT NULL AS tp FROM
    (SELECT recordnumber AS s_key, {cols_s}, true AS _sp FROM location_records) s
    FULL OUTER JOIN
    (SELECT recordnumber AS t_key, {cols_t}, true AS _tp FROM location_target) t
    ON s.s_key = t.t_key
"""

COLUMN_COMPARE_SQL = f"""
WITH p AS ({_PAIRS.format(cols_s='city AS s_city', cols_t='city AS t_city')}),
m AS (SELECT sp AND tp AND (trim(s_city, ' ') IS NOT DISTINCT FROM trim(t_city, ' ')) AS ok FROM p)
SELECT 'city' AS column_name, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE ok)::BIGINT AS match_count,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS mismatch_count
FROM m
"""

COMPARE_TOLERANCE_SQL = f"""
WITH p AS ({_PAIRS.format(cols_s='lat AS s_lat, "long" AS s_long', cols_t='lat AS t_lat, "long" AS t_long')}),
m AS (SELECT sp AND tp AND (s_lat IS NOT DISTINCT FROM t_lat OR coalesce(abs(s_lat - t_lat) <= 0.0001, false)) AS lat_ok,
             sp AND tp AND (s_long IS NOT DISTINCT FROM t_long OR coalesce(abs(s_long - t_long) <= 0.0001, false)) AS long_ok
      FROM p)
SELECT 'lat' AS column_name, count(*)::BIGINT AS total, count(*) FILTER (WHERE lat_ok)::BIGINT AS match_count,
       count(*) FILTER (WHERE NOT lat_ok)::BIGINT AS mismatch_count FROM m
UNION ALL
SELECT 'long', count(*)::BIGINT, count(*) FILTER (WHERE long_ok)::BIGINT,
       count(*) FILTER (WHERE NOT long_ok)::BIGINT FROM m
"""

KEY_COUNT_RECONCILE_SQL = """
SELECT coalesce(s.recordnumber, t.recordnumber) AS recordnumber,
       s.n AS source_count, t.n AS target_count
FROM (SELECT recordnumber, count(*)::BIGINT AS n FROM location_records GROUP BY 1) s
FULL OUTER JOIN (SELECT recordnumber, count(*)::BIGINT AS n FROM location_target GROUP BY 1) t
  ON s.recordnumber = t.recordnumber
"""

REPAIR_TARGET_SQL = """
WITH changes AS (
  SELECT recordnumber, 1 AS removed, 0 AS added
  FROM (SELECT * FROM location_target EXCEPT ALL SELECT * FROM location_records)
  UNION ALL
  SELECT recordnumber, 0, 1
  FROM (SELECT * FROM location_records EXCEPT ALL SELECT * FROM location_target))
SELECT recordnumber,
       CASE WHEN recordnumber NOT IN (SELECT recordnumber FROM location_target) THEN 'insert'
            WHEN recordnumber NOT IN (SELECT recordnumber FROM location_records) THEN 'delete'
            ELSE 'replace' END AS action,
       sum(removed)::BIGINT AS rows_removed, sum(added)::BIGINT AS rows_added
FROM changes GROUP BY recordnumber
"""

ROWS_EXCEPT_ALL_SQL = """
WITH g AS (
  SELECT * EXCLUDE (w), sum(w) AS d FROM (
    SELECT *, 1 AS w FROM location_records UNION ALL SELECT *, -1 AS w FROM location_target)
  GROUP BY ALL)
SELECT * EXCLUDE (d, i) FROM (SELECT *, unnest(range(d::BIGINT)) AS i FROM g WHERE d > 0)
"""

LOOKUP_BY_KEY_SQL = """
SELECT * FROM location_records WHERE zipcode = 40404 AND zipcodetype = 'STANDARD'
"""

NULL_LIKE_ROWS_SQL = f"""
WITH f AS (
  SELECT *, {_NULL_LIKE_TEXT.format(c='worldregion')} AS _a,
            {_NULL_LIKE_TEXT.format(c='notes')} AS _b,
            (totalwages IS NULL) AS _c
  FROM location_target)
SELECT * EXCLUDE (_a, _b, _c),
       concat_ws(',', CASE WHEN _a THEN 'worldregion' END, CASE WHEN _b THEN 'notes' END,
                 CASE WHEN _c THEN 'totalwages' END) AS null_columns
FROM f WHERE _a OR _b OR _c
"""

SEGMENT_COUNT_RECONCILE_SQL = """
WITH s AS (SELECT state, count(*)::BIGINT AS n FROM location_records GROUP BY 1),
     t AS (SELECT state, count(*)::BIGINT AS n FROM location_target GROUP BY 1)
SELECT coalesce(s.state, t.state) AS state, coalesce(s.n, 0) AS source_rows,
       coalesce(t.n, 0) AS target_rows, abs(coalesce(s.n, 0) - coalesce(t.n, 0)) AS failed_count,
       CASE WHEN coalesce(s.n, 0) = coalesce(t.n, 0) THEN 'pass' ELSE 'fail' END AS status
FROM s FULL OUTER JOIN t ON s.state IS NOT DISTINCT FROM t.state
"""

TRANSFORM_SQL_SQL = """
SELECT recordnumber, zipcode, upper(trim(city, ' ')) AS city, lat, "long"
FROM location_target WHERE decommisioned IS NOT TRUE
"""

SCAN_PARQUET_SQL = "SELECT * FROM location_target"

EVIDENCE_SAMPLE_SQL = f"""
WITH l AS (
  SELECT 'worldregion' AS column_name, recordnumber, worldregion AS value FROM location_target
  WHERE {_NULL_LIKE_TEXT.format(c='worldregion')}
  UNION ALL
  SELECT 'notes', recordnumber, notes FROM location_target WHERE {_NULL_LIKE_TEXT.format(c='notes')}
  UNION ALL
  SELECT 'totalwages', recordnumber, CAST(totalwages AS VARCHAR) FROM location_target WHERE totalwages IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY recordnumber NULLS FIRST,
                                   value NULLS FIRST) AS rank FROM l)
SELECT column_name, CAST(rank AS INTEGER) AS rank, recordnumber, value FROM r WHERE rank <= 5
"""

LOCATION_RECONCILE_SQL = f"""
WITH n AS (SELECT (SELECT count(*) FROM location_records)::BIGINT AS sr,
                  (SELECT count(*) FROM location_target)::BIGINT AS tr),
m AS (SELECT
  (SELECT count(*) FROM (SELECT recordnumber FROM location_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS dup,
  (SELECT count(*) FILTER (WHERE {_NULL_LIKE_TEXT.format(c='worldregion')}) FROM location_target)::BIGINT AS n_wr,
  (SELECT count(*) FILTER (WHERE {_NULL_LIKE_TEXT.format(c='notes')}) FROM location_target)::BIGINT AS n_notes,
  (SELECT count(*) FILTER (WHERE totalwages IS NULL) FROM location_target)::BIGINT AS n_tw,
  (SELECT count(*) FROM (SELECT DISTINCT recordnumber FROM location_records s WHERE NOT EXISTS
     (SELECT 1 FROM location_target t WHERE t.recordnumber = s.recordnumber)))::BIGINT AS os,
  (SELECT count(*) FROM (SELECT DISTINCT recordnumber FROM location_target t WHERE NOT EXISTS
     (SELECT 1 FROM location_records s WHERE t.recordnumber = s.recordnumber)))::BIGINT AS ot,
  (SELECT coalesce(sum(abs(d)), 0) FROM (SELECT * EXCLUDE (w), sum(w) AS d FROM (
     SELECT *, 1 AS w FROM location_records UNION ALL SELECT *, -1 AS w FROM location_target)
     GROUP BY ALL))::BIGINT AS dc),
u AS (
  SELECT 'count_check' AS k, 'location_records' AS sn, sr AS srows, abs(sr - tr) AS f, 'recordnumber' AS col FROM n, m
  UNION ALL SELECT 'duplicate_check', NULL, NULL, dup, 'recordnumber' FROM n, m
  UNION ALL SELECT 'uniqueness_check', NULL, NULL, dup, 'recordnumber' FROM n, m
  UNION ALL SELECT 'null_value_check', NULL, NULL, n_wr, 'worldregion' FROM n, m
  UNION ALL SELECT 'null_value_check', NULL, NULL, n_notes, 'notes' FROM n, m
  UNION ALL SELECT 'null_value_check', NULL, NULL, n_tw, 'totalwages' FROM n, m
  UNION ALL SELECT 'records_present_only_in_source', 'location_records', sr, os, 'recordnumber' FROM n, m
  UNION ALL SELECT 'records_present_only_in_target', 'location_records', sr, ot, 'recordnumber' FROM n, m
  UNION ALL SELECT 'data_compare', 'location_records', sr, dc, 'recordnumber' FROM n, m)
SELECT k AS check_type, sn::VARCHAR AS source_name, 'location_target' AS target_name,
       srows::BIGINT AS source_rows, tr AS target_rows, f::BIGINT AS failed_count, col AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u, n
"""

# The location pair's text columns (trimmed before comparing) and all its
# non-key columns; the others compare by value.
_TEXT_COLUMNS = [
    "zipcodetype", "city", "state", "locationtype", "worldregion", "country",
    "locationtext", "location", "notes",
]
_ALL_COLUMNS = [
    "zipcode", "zipcodetype", "city", "state", "locationtype", "lat", "long", "xaxis", "yaxis",
    "zaxis", "worldregion", "country", "locationtext", "location", "decommisioned",
    "taxreturnsfiled", "estimatedpopulation", "totalwages", "notes",
]


def _match(c: str) -> str:
    s, t = f's."{c}"', f't."{c}"'
    if c in _TEXT_COLUMNS:
        s, t = f"trim({s}, ' ')", f"trim({t}, ' ')"
    return f"(s._p IS NOT NULL AND t._p IS NOT NULL AND {s} IS NOT DISTINCT FROM {t})"


_JOINED = """
  SELECT s.recordnumber AS s_key, t.recordnumber AS t_key,
         {matches}
  FROM (SELECT *, true AS _p FROM location_records) s
  FULL OUTER JOIN (SELECT *, true AS _p FROM location_target) t ON s.recordnumber = t.recordnumber
""".format(matches=",\n         ".join(f'{_match(c)} AS "m_{c}"' for c in _ALL_COLUMNS))

COLUMN_MATCH_SUMMARY_SQL = f"""
WITH j AS ({_JOINED}),
u AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS total, "
    f'count(*) FILTER (WHERE "m_{c}")::BIGINT AS match_count FROM j'
    for c in _ALL_COLUMNS)})
SELECT column_name, total, match_count, total - match_count AS mismatch_count,
       CASE WHEN total = 0 THEN NULL ELSE (total - match_count) * 100.0 / total END AS mismatch_pct
FROM u
"""

COLUMN_MATCH_CHECK_SQL = f"""
WITH j AS ({_JOINED}),
f AS (SELECT coalesce(sum({" + ".join(f'CASE WHEN "m_{c}" THEN 0 ELSE 1 END' for c in _ALL_COLUMNS)}), 0)::BIGINT AS f
      FROM j),
n AS (SELECT (SELECT count(*) FROM location_records)::BIGINT AS sr,
             (SELECT count(*) FROM location_target)::BIGINT AS tr)
SELECT 'column_match' AS check_type, 'location_records' AS source_name, 'location_target' AS target_name,
       sr AS source_rows, tr AS target_rows, f AS failed_count, 'recordnumber' AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM f, n
"""

MISMATCH_DRILLDOWN_SQL = f"""
WITH j AS ({_JOINED}),
bad AS (
  SELECT DISTINCT coalesce(s_key, t_key) AS k FROM j
  WHERE NOT ({" AND ".join(f'"m_{c}"' for c in _ALL_COLUMNS)})),
chosen AS (SELECT k FROM bad ORDER BY k NULLS FIRST LIMIT 10)
SELECT 'source' AS side, * FROM location_records WHERE recordnumber IN (SELECT k FROM chosen)
UNION ALL
SELECT 'target' AS side, * FROM location_target WHERE recordnumber IN (SELECT k FROM chosen)
"""

DISTRIBUTION_GAP_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, * FROM (
  WITH v AS (
    SELECT x, sum(s) AS s, sum(t) AS t FROM (
      SELECT {c}::DOUBLE + 0.0 AS x, 1 AS s, 0 AS t FROM location_records
      UNION ALL SELECT {c}::DOUBLE + 0.0, 0, 1 FROM location_target)
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY x
  ), n AS (SELECT coalesce(sum(s), 0)::BIGINT AS ns, coalesce(sum(t), 0)::BIGINT AS nt FROM v),
  g AS (
    SELECT x, abs(sum(s) OVER (ORDER BY x) * nt - sum(t) OVER (ORDER BY x) * ns)::HUGEINT AS gap FROM v, n
  )
  SELECT ns AS source_values, nt AS target_values,
         CASE WHEN ns > 0 AND nt > 0 THEN (SELECT max(gap) FROM g)::DOUBLE / (ns::DOUBLE * nt) END AS max_gap,
         CASE WHEN ns > 0 AND nt > 0 THEN (SELECT min(x) FROM g WHERE gap = (SELECT max(gap) FROM g) AND gap > 0) END AS at_value
  FROM n)
""" for c in ("lat", "long", "taxreturnsfiled", "estimatedpopulation", "totalwages"))

SUMMARY_KEY_DIFFERENCE_SQL = """
SELECT DISTINCT recordnumber, 'source' AS side FROM location_records
WHERE recordnumber IS NOT NULL AND recordnumber NOT IN (SELECT recordnumber FROM location_target WHERE recordnumber IS NOT NULL)
UNION ALL
SELECT DISTINCT recordnumber, 'target' FROM location_target
WHERE recordnumber IS NOT NULL AND recordnumber NOT IN (SELECT recordnumber FROM location_records WHERE recordnumber IS NOT NULL)
"""
