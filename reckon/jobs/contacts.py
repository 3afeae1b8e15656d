"""Jobs on the contact pair: raw CRM contacts against the warehouse table.

The raw table keeps identifiers and zipcodes as text and phones with '+'
and '-'; the warehouse load casts, upper-cases surnames and strips phones.
The source side is therefore always the raw table put through the contact
source transformation, so both sides are compared in the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.jobs import read_table, sql_text
from reckon.operators import cells, checks, evidence, near_texts, quarantine
from reckon.operators.prepare import transform_sql
from reckon.session import run_folder

SOURCE = "contact_raw"
TARGET = "contact_target"
KEY = "identifier"
NULL_COLUMNS = "surname,email"
UNIQUE_COLUMNS = "email"
CONTENT_COLUMNS = "surname,given_name,primary_street_number,primary_street_name,city"
TRANSFORM = "sql/contact_source.sql"


def contact_source(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The contact source transformation applied to a raw contact DataFrame."""
    return transform_sql(spark, raw, sql_text(TRANSFORM))


def _pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, tables_dir, SOURCE)
    return contact_source(spark, raw), read_table(spark, tables_dir, TARGET)


def contact_source_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw contacts reshaped like the warehouse table."""
    return contact_source(spark, read_table(spark, tables_dir, SOURCE))


def duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers carried by two or more warehouse rows."""
    return checks.duplicate_check(read_table(spark, tables_dir, TARGET), KEY, TARGET)


def uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated email and phone values in the warehouse table."""
    return checks.uniqueness_check(read_table(spark, tables_dir, TARGET), "email,phone", TARGET)


def records_only_in_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of the raw table missing from the warehouse."""
    s, t = _pair(spark, tables_dir)
    return checks.records_only_in_source(s, t, KEY, SOURCE, TARGET)


def null_safe_key_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and extra (identifier, zipcode) keys, NULL parts matching each other."""
    s, t = _pair(spark, tables_dir)
    return checks.validate_pair(
        s, t, [checks.ONLY_SOURCE, checks.ONLY_TARGET], "identifier,zipcode",
        source_name=SOURCE, target_name=TARGET, null_safe_keys=True,
    )


def cell_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every differing cell of the pair, keyed by identifier."""
    s, t = _pair(spark, tables_dir)
    diff = cells.cell_diff(s, t, KEY)
    return diff.withColumn(KEY, F.col(KEY).cast("bigint"))


def compare_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match counts of the email's first 8 and the birth month's first 4 characters."""
    s, t = _pair(spark, tables_dir)
    return cells.compare_substring(s, t, KEY, {"email": (1, 8), "birthmonth": (1, 4)})


def cell_diff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed, source-only and target-only cell counts per contact column."""
    s, t = _pair(spark, tables_dir)
    return cells.cell_diff_summary(s, t, KEY)


def mismatch_cause_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed cells per column sorted into likely causes."""
    return cells.mismatch_causes(cell_diff(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated warehouse identifiers with their row counts."""
    return evidence.duplicate_keys(read_table(spark, tables_dir, TARGET), KEY)


def duplicate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated email, phone and surname values of the warehouse table."""
    return evidence.duplicate_values(read_table(spark, tables_dir, TARGET), "email,phone,surname")


def row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows present more often on one side, tagged with that side."""
    s, t = _pair(spark, tables_dir)
    return evidence.row_diff(s, t)


def contact_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven checks on the contact pair, in one job."""
    s, t = _pair(spark, tables_dir)
    return checks.validate_pair(
        s, t, checks.CHECK_NAMES, KEY, NULL_COLUMNS, UNIQUE_COLUMNS, SOURCE, TARGET
    )


def quarantine_target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse contacts set aside with the checks they fail; the fit ones are written beside them."""
    s, t = _pair(spark, tables_dir)
    _, set_aside = quarantine.quarantine_target_rows(
        s, t, KEY, NULL_COLUMNS, UNIQUE_COLUMNS, run_folder(spark, "contact-quarantine")
    )
    return set_aside


def trace_extra(spark: SparkSession, raw: DataFrame, target: DataFrame) -> DataFrame:
    """Raw contacts within three edits of warehouse contacts whose identifier the raw table lacks."""
    found = near_texts.trace_extra_records(contact_source(spark, raw), target, KEY, CONTENT_COLUMNS)
    return found.withColumns({name: F.col(name).cast("bigint") for name in (KEY, f"source_{KEY}")})


def reconcile_raw(
    spark: SparkSession, raw: DataFrame, target: DataFrame, source_name: str = SOURCE
) -> DataFrame:
    """All seven checks of a raw contact extract (any format) against the warehouse table."""
    return checks.validate_pair(
        contact_source(spark, raw), target, checks.CHECK_NAMES, KEY, NULL_COLUMNS,
        UNIQUE_COLUMNS, source_name, TARGET,
    )


# DuckDB statements of what the jobs above return, over the tables as views.
CONTACT_SOURCE_TRANSFORM_SQL = """
SELECT CAST(trim(identifier, ' ') AS DECIMAL(10, 0)) AS identifier,
       upper(surname) AS surname, given_name, middle_initial, suffix,
       primary_street_number, primary_street_name, city, state,
       CASE WHEN regexp_full_match(trim(zipcode, ' '), '[0-9]{1,10}')
            THEN CAST(trim(zipcode, ' ') AS DECIMAL(10, 0)) END AS zipcode,
       primary_street_number_prev, primary_street_name_prev, city_prev, state_prev,
       zipcode_prev, email, translate(phone, '+-', '') AS phone, birthmonth
FROM contact_raw
"""

_VERDICT = """
SELECT '{check}' AS check_type, {source_name} AS source_name, 'contact_target' AS target_name,
       {source_rows} AS source_rows, t AS target_rows, f AS failed_count,
       '{column}' AS column_name, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
"""

DUPLICATE_CHECK_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM contact_target)::BIGINT AS t,
  (SELECT count(*) FROM (SELECT identifier FROM contact_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS f)
""" + _VERDICT.format(
    check="duplicate_check", source_name="NULL::VARCHAR", source_rows="NULL::BIGINT", column="identifier"
) + " FROM c"

UNIQUENESS_CHECK_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM contact_target)::BIGINT AS t,
  (SELECT count(*) FROM (SELECT email FROM contact_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS fe,
  (SELECT count(*) FROM (SELECT phone FROM contact_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS fp),
u AS (SELECT 'email' AS col, t, fe AS f FROM c UNION ALL SELECT 'phone', t, fp FROM c)
SELECT 'uniqueness_check' AS check_type, NULL::VARCHAR AS source_name, 'contact_target' AS target_name,
       NULL::BIGINT AS source_rows, t AS target_rows, f AS failed_count, col AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u
"""

RECORDS_ONLY_IN_SOURCE_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
missing AS (SELECT DISTINCT identifier FROM src s
            WHERE NOT EXISTS (SELECT 1 FROM contact_target t WHERE t.identifier = s.identifier)),
c AS (SELECT (SELECT count(*) FROM src)::BIGINT AS s, (SELECT count(*) FROM contact_target)::BIGINT AS t,
             (SELECT count(*) FROM missing)::BIGINT AS f)
""" + _VERDICT.format(
    check="records_present_only_in_source", source_name="'contact_raw'", source_rows="s", column="identifier"
) + " FROM c"

NULL_SAFE_KEY_RECONCILE_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
sk AS (SELECT DISTINCT identifier, zipcode FROM src),
tk AS (SELECT DISTINCT identifier, zipcode FROM contact_target),
c AS (SELECT (SELECT count(*) FROM src)::BIGINT AS s, (SELECT count(*) FROM contact_target)::BIGINT AS t,
  (SELECT count(*) FROM sk WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.identifier IS NOT DISTINCT FROM sk.identifier
      AND tk.zipcode IS NOT DISTINCT FROM sk.zipcode))::BIGINT AS fs,
  (SELECT count(*) FROM tk WHERE NOT EXISTS (SELECT 1 FROM sk WHERE tk.identifier IS NOT DISTINCT FROM sk.identifier
      AND tk.zipcode IS NOT DISTINCT FROM sk.zipcode))::BIGINT AS ft),
u AS (SELECT 'records_present_only_in_source' AS k, s, t, fs AS f FROM c
      UNION ALL SELECT 'records_present_only_in_target', s, t, ft FROM c)
SELECT k AS check_type, 'contact_raw' AS source_name, 'contact_target' AS target_name,
       s AS source_rows, t AS target_rows, f AS failed_count, 'identifier,zipcode' AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u
"""

DUPLICATE_KEYS_SQL = """
SELECT identifier, count(*)::BIGINT AS row_count FROM contact_target GROUP BY 1 HAVING count(*) > 1
"""

DUPLICATE_VALUES_SQL = """
SELECT 'email' AS column_name, email AS value, count(*)::BIGINT AS row_count
FROM contact_target GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'phone', phone, count(*)::BIGINT FROM contact_target GROUP BY phone HAVING count(*) > 1
UNION ALL
SELECT 'surname', surname, count(*)::BIGINT FROM contact_target GROUP BY surname HAVING count(*) > 1
"""

COMPARE_SUBSTRING_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
p AS (SELECT s.email AS se, t.email AS te, s.birthmonth AS sb, t.birthmonth AS tb,
             s._p IS NOT NULL AND t._p IS NOT NULL AS both_sides
      FROM (SELECT identifier, email, birthmonth, true AS _p FROM src) s
      FULL OUTER JOIN (SELECT identifier, email, birthmonth, true AS _p FROM contact_target) t
      ON s.identifier = t.identifier),
m AS (SELECT both_sides AND substring(trim(se, ' '), 1, 8) IS NOT DISTINCT FROM substring(trim(te, ' '), 1, 8) AS e,
             both_sides AND substring(trim(sb, ' '), 1, 4) IS NOT DISTINCT FROM substring(trim(tb, ' '), 1, 4) AS b
      FROM p)
SELECT 'email' AS column_name, count(*)::BIGINT AS total, count(*) FILTER (WHERE e)::BIGINT AS match_count,
       count(*) FILTER (WHERE NOT e)::BIGINT AS mismatch_count FROM m
UNION ALL
SELECT 'birthmonth', count(*)::BIGINT, count(*) FILTER (WHERE b)::BIGINT,
       count(*) FILTER (WHERE NOT b)::BIGINT FROM m
"""

_ROW_COLUMNS = (
    "surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name, "
    "city, state, primary_street_number_prev, primary_street_name_prev, city_prev, state_prev, "
    "zipcode_prev, email, phone, birthmonth"
)

ROW_DIFF_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
u AS (
  SELECT CAST(identifier AS DECIMAL(20, 0)) AS identifier, CAST(zipcode AS DECIMAL(20, 0)) AS zipcode,
         {_ROW_COLUMNS}, 1 AS w FROM src
  UNION ALL
  SELECT CAST(identifier AS DECIMAL(20, 0)), CAST(zipcode AS DECIMAL(20, 0)), {_ROW_COLUMNS}, -1 FROM contact_target),
g AS (SELECT * EXCLUDE (w), sum(w) AS d FROM u GROUP BY ALL),
r AS (SELECT *, unnest(range(abs(d)::BIGINT)) AS i FROM g WHERE d <> 0)
SELECT CASE WHEN d > 0 THEN 'source' ELSE 'target' END AS side, identifier,
       surname, given_name, middle_initial, suffix, primary_street_number, primary_street_name,
       city, state, zipcode, primary_street_number_prev, primary_street_name_prev, city_prev,
       state_prev, zipcode_prev, email, phone, birthmonth
FROM r
"""

_CELL_COLUMNS = [
    "surname", "given_name", "middle_initial", "suffix", "primary_street_number",
    "primary_street_name", "city", "state", "zipcode", "primary_street_number_prev",
    "primary_street_name_prev", "city_prev", "state_prev", "zipcode_prev", "email", "phone",
    "birthmonth",
]

CELL_DIFF_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
j AS (
  SELECT CAST(coalesce(s.identifier, t.identifier) AS BIGINT) AS identifier,
         s._p IS NOT NULL AS sp, t._p IS NOT NULL AS tp,
         [{", ".join(f"{{'c': '{c}', 'sv': CAST(s.{c} AS VARCHAR), 'tv': CAST(t.{c} AS VARCHAR)}}" for c in _CELL_COLUMNS)}] AS cells
  FROM (SELECT *, true AS _p FROM src) s
  FULL OUTER JOIN (SELECT *, true AS _p FROM contact_target) t ON s.identifier = t.identifier),
u AS (SELECT identifier, sp, tp, unnest(cells) AS x FROM j)
SELECT identifier, x.c AS column_name, x.sv AS source_value, x.tv AS target_value,
       CASE WHEN NOT tp THEN 'source_only' WHEN NOT sp THEN 'target_only' ELSE 'changed' END AS diff_type
FROM u
WHERE NOT tp OR NOT sp OR x.sv IS DISTINCT FROM x.tv
"""

CELL_DIFF_SUMMARY_SQL = f"""
WITH d AS ({CELL_DIFF_SQL}),
cols AS (SELECT unnest({_CELL_COLUMNS!r}) AS column_name)
SELECT c.column_name,
       count(*) FILTER (WHERE d.diff_type = 'changed')::BIGINT AS changed,
       count(*) FILTER (WHERE d.diff_type = 'source_only')::BIGINT AS source_only,
       count(*) FILTER (WHERE d.diff_type = 'target_only')::BIGINT AS target_only
FROM cols c LEFT JOIN d ON d.column_name = c.column_name
GROUP BY c.column_name
"""

_TOKEN = "coalesce({v} = '' OR contains({v}, 'None') OR contains({v}, 'NULL') OR contains({v}, 'Null'), false)"

MISMATCH_CAUSE_SUMMARY_SQL = f"""
WITH d AS ({CELL_DIFF_SQL}),
c AS (
  SELECT column_name, source_value AS s, target_value AS t FROM d WHERE diff_type = 'changed')
SELECT column_name,
       CASE WHEN (s IS NULL) <> (t IS NULL) THEN 'null_vs_value'
            WHEN {_TOKEN.format(v='s')} <> {_TOKEN.format(v='t')} THEN 'null_token'
            WHEN trim(s, ' ') = trim(t, ' ') THEN 'whitespace'
            WHEN lower(trim(s, ' ')) = lower(trim(t, ' ')) THEN 'case'
            WHEN nfc_normalize(trim(s, ' ')) = nfc_normalize(trim(t, ' ')) THEN 'unicode_form'
            WHEN regexp_replace(s, '[^\\p{{L}}\\p{{N}}]', '', 'g') = regexp_replace(t, '[^\\p{{L}}\\p{{N}}]', '', 'g')
                 THEN 'format'
            ELSE 'other' END AS cause,
       count(*)::BIGINT AS cell_count
FROM c GROUP BY ALL
"""

_NULL_LIKE_TEXT = (
    "({c} IS NULL OR {c} = '' OR contains({c}, 'None') OR contains({c}, 'NULL') "
    "OR contains({c}, 'Null'))"
)

CONTACT_RECONCILE_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
n AS (SELECT (SELECT count(*) FROM src)::BIGINT AS sr, (SELECT count(*) FROM contact_target)::BIGINT AS tr),
m AS (SELECT
  (SELECT count(*) FROM (SELECT identifier FROM contact_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS dup,
  (SELECT count(*) FROM (SELECT email FROM contact_target GROUP BY 1 HAVING count(*) > 1))::BIGINT AS uniq,
  (SELECT count(*) FILTER (WHERE {_NULL_LIKE_TEXT.format(c='surname')}) FROM contact_target)::BIGINT AS n_surname,
  (SELECT count(*) FILTER (WHERE {_NULL_LIKE_TEXT.format(c='email')}) FROM contact_target)::BIGINT AS n_email,
  (SELECT count(*) FROM (SELECT DISTINCT identifier FROM src s WHERE NOT EXISTS
     (SELECT 1 FROM contact_target t WHERE t.identifier = s.identifier)))::BIGINT AS os,
  (SELECT count(*) FROM (SELECT DISTINCT identifier FROM contact_target t WHERE NOT EXISTS
     (SELECT 1 FROM src s WHERE t.identifier = s.identifier)))::BIGINT AS ot,
  (SELECT coalesce(sum(abs(d)), 0) FROM (SELECT * EXCLUDE (w), sum(w) AS d FROM (
     SELECT CAST(identifier AS DECIMAL(20, 0)) AS identifier, CAST(zipcode AS DECIMAL(20, 0)) AS zipcode,
            {_ROW_COLUMNS}, 1 AS w FROM src
     UNION ALL
     SELECT CAST(identifier AS DECIMAL(20, 0)), CAST(zipcode AS DECIMAL(20, 0)), {_ROW_COLUMNS}, -1
     FROM contact_target) GROUP BY ALL))::BIGINT AS dc),
u AS (
  SELECT 'count_check' AS k, 'contact_raw' AS sn, sr AS srows, abs(sr - tr) AS f, 'identifier' AS col FROM n, m
  UNION ALL SELECT 'duplicate_check', NULL, NULL, dup, 'identifier' FROM n, m
  UNION ALL SELECT 'uniqueness_check', NULL, NULL, uniq, 'email' FROM n, m
  UNION ALL SELECT 'null_value_check', NULL, NULL, n_surname, 'surname' FROM n, m
  UNION ALL SELECT 'null_value_check', NULL, NULL, n_email, 'email' FROM n, m
  UNION ALL SELECT 'records_present_only_in_source', 'contact_raw', sr, os, 'identifier' FROM n, m
  UNION ALL SELECT 'records_present_only_in_target', 'contact_raw', sr, ot, 'identifier' FROM n, m
  UNION ALL SELECT 'data_compare', 'contact_raw', sr, dc, 'identifier' FROM n, m)
SELECT k AS check_type, sn::VARCHAR AS source_name, 'contact_target' AS target_name,
       srows::BIGINT AS source_rows, tr AS target_rows, f::BIGINT AS failed_count, col AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u, n
"""

QUARANTINE_TARGET_ROWS_SQL = f"""
WITH src AS ({CONTACT_SOURCE_TRANSFORM_SQL}),
f AS (
  SELECT *,
    concat_ws(',',
      CASE WHEN count(*) OVER (PARTITION BY identifier) > 1 THEN 'duplicate_check' END,
      CASE WHEN {_NULL_LIKE_TEXT.format(c='surname')} OR {_NULL_LIKE_TEXT.format(c='email')}
           THEN 'null_value_check' END,
      CASE WHEN count(*) OVER (PARTITION BY email) > 1 THEN 'uniqueness_check' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM src s WHERE s.identifier = t.identifier)
           THEN 'records_present_only_in_target' END) AS failed_checks
  FROM contact_target t)
SELECT * FROM f WHERE failed_checks <> ''
"""
