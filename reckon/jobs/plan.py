"""The test plan table run against the folder of tables it names.

Plan types 'table' and 'parquet' both name a Parquet table of the folder;
transformation paths name SQL files shipped with the library (for example
'sql/contact_source.sql'), run with Spark SQL over the dataset as `src`.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reckon.jobs import SQL_DIR, contacts, locations, read_table, sql_text
from reckon.operators.prepare import transform_sql
from reckon.plans import history, testplan
from reckon.session import run_folder, shared_root
from reckon.sources.readers import load_dataset, scan_jdbc_table

PLAN_TABLE = "test_cases"
DATA_TABLES = [
    "contact_raw", "contact_target", "location_records",
    "location_target", "staff_source", "staff_target",
]


def shipped_transforms() -> list[str]:
    """Plan-relative paths of the SQL transformations shipped with the library."""
    return [f"sql/{p.name}" for p in sorted(SQL_DIR.glob("*.sql"))]


def _resolve(tables_dir: str, path: str) -> str:
    return path if "://" in path or path.startswith("/") else f"{tables_dir.rstrip('/')}/{path}"


def read_schema_file(spark: SparkSession, path: str) -> str:
    """Text of a schema file (Spark's JSON schema form or DDL), read through Spark."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


def loader(
    spark: SparkSession,
    tables_dir: str,
    connections: Mapping[str, Mapping[str, str]] | None = None,
) -> testplan.Loader:
    """Plan datasets: a 'table' whose connection profile is in `connections`
    is read through JDBC with those options; other 'table' and 'parquet'
    datasets name a table of the folder; other formats name a path relative
    to it. A schema path (CSV only) is a schema file relative to the folder."""
    profiles = {k.lower(): v for k, v in (connections or {}).items()}

    def load(ref: testplan.DatasetRef) -> DataFrame:
        if ref.format == "table" and ref.connection is not None and ref.connection.lower() in profiles:
            return scan_jdbc_table(spark, profiles[ref.connection.lower()], ref.name)
        if ref.format in testplan.TABLE_FORMATS:
            return read_table(spark, tables_dir, ref.name)
        schema = None
        if ref.schema_path is not None and ref.format == "csv":
            schema = read_schema_file(spark, _resolve(tables_dir, ref.schema_path))
        return load_dataset(spark, ref.format, _resolve(tables_dir, ref.name), schema=schema)

    return load


def transformer(spark: SparkSession) -> testplan.Transform:
    """Applies a shipped SQL transformation to a dataset read as `src`."""
    return lambda df, path: transform_sql(spark, df, sql_text(path))


def new_batch_id() -> str:
    """A run id: local time as yyyyMMddHHmmss."""
    return time.strftime("%Y%m%d%H%M%S")


def read_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's test plan table."""
    return read_table(spark, tables_dir, PLAN_TABLE)


def plan_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan row with what is wrong with it, before any data is read."""
    return testplan.plan_lint(read_plan(spark, tables_dir), DATA_TABLES)


def run_plan(
    spark: SparkSession,
    tables_dir: str,
    batch_id: str,
    work_dir: str,
    plan: DataFrame | None = None,
    connections: Mapping[str, Mapping[str, str]] | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Run the plan (default: the folder's test_cases) into work_dir.

    connections maps a plan's connection profile names to JDBC options.
    summary_dir is where the CSV summary of the latest run is current; runs
    that share it replace each other's. By default it lies in work_dir.
    """
    return testplan.run_test_plan(
        spark,
        read_plan(spark, tables_dir) if plan is None else plan,
        loader(spark, tables_dir, connections),
        transformer(spark),
        DATA_TABLES,
        batch_id,
        work_dir,
        summary_path=summary_dir or f"{work_dir.rstrip('/')}/summary_csv",
        known_transforms=shipped_transforms(),
    )


def run_test_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the folder's test plan in a new work folder under a new batch id.

    Its CSV summary replaces that of earlier runs on the same shared folder.
    """
    return run_plan(
        spark, tables_dir, new_batch_id(), run_folder(spark, "test-plan"),
        summary_dir=f"{shared_root(spark)}/test-plan-summary",
    )


def resume_plan(
    spark: SparkSession, tables_dir: str, batch_id: str, existing: DataFrame, work_dir: str
) -> DataFrame:
    """Completes an interrupted run of a batch from the verdicts it left."""
    return testplan.resume_test_plan(
        spark, read_plan(spark, tables_dir), loader(spark, tables_dir), transformer(spark),
        DATA_TABLES, batch_id, existing, work_dir, shipped_transforms(),
    )


def verdict_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset pair of the plan: checks run, checks failed and the worst failure ratio."""
    verdicts = run_test_plan(spark, tables_dir)
    return testplan.verdict_rollup(verdicts, read_plan(spark, tables_dir))


def write_evidence_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence datasets for every contact check, written next to the run's verdicts."""
    source = contacts.contact_source_transform(spark, tables_dir)
    target = read_table(spark, tables_dir, contacts.TARGET)
    return history.write_evidence_tables(
        spark, source, target, contacts.KEY, contacts.NULL_COLUMNS, contacts.UNIQUE_COLUMNS,
        new_batch_id(), run_folder(spark, "evidence"),
    )


def location_evidence_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence datasets for every location check, with the run's verdicts beside them."""
    batch_id, folder = new_batch_id(), run_folder(spark, "location-evidence")
    locations.location_reconcile(spark, tables_dir).write.parquet(f"{folder}/verdicts_{batch_id}")
    return history.write_evidence_tables(
        spark, read_table(spark, tables_dir, locations.SOURCE), read_table(spark, tables_dir, locations.TARGET),
        locations.KEY, locations.NULL_COLUMNS, locations.UNIQUE_COLUMNS, batch_id, folder,
    )


_UNSET = "({c} IS NULL OR lower(trim({c})) = 'na' OR regexp_replace({c}, '[\\s,]', '', 'g') = '')"
_CHECK = "lower(trim(validation_type))"

# DuckDB statement of plan_lint over the plan table as a view.
PLAN_LINT_SQL = f"""
SELECT test_case_id, coalesce(execution_ind = 'Y', false) AS enabled, {_CHECK} AS check_name,
  CASE
    WHEN coalesce({_CHECK} NOT IN ('count_check', 'duplicate_check', 'null_value_check',
         'uniqueness_check', 'records_present_only_in_source', 'records_present_only_in_target',
         'data_compare'), true) THEN 'unknown check'
    WHEN coalesce(lower(trim(source_type)) NOT IN ('csv', 'json', 'parquet', 'avro', 'table'), true)
         THEN 'unknown source type'
    WHEN coalesce(lower(trim(target_type)) NOT IN ('csv', 'json', 'parquet', 'avro', 'table'), true)
         THEN 'unknown target type'
    WHEN NOT coalesce(lower(trim(source)) IN ('contact_raw', 'contact_target', 'location_records',
         'location_target', 'staff_source', 'staff_target')
         AND lower(trim(target)) IN ('contact_raw', 'contact_target', 'location_records',
         'location_target', 'staff_source', 'staff_target'), false) THEN 'unknown table'
    WHEN {_CHECK} IN ('duplicate_check', 'records_present_only_in_source',
         'records_present_only_in_target', 'data_compare') AND {_UNSET.format(c='key_col_list')}
         THEN 'missing key list'
    WHEN {_CHECK} = 'null_value_check' AND {_UNSET.format(c='null_col_list')} THEN 'missing null column list'
    WHEN {_CHECK} = 'uniqueness_check' AND {_UNSET.format(c='unique_col_list')} THEN 'missing unique column list'
  END AS problem
FROM test_cases
"""
