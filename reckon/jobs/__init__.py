"""Ready-made validation jobs over a folder of Parquet tables.

Each job takes (spark, tables_dir) and returns a lazy DataFrame, wiring the
operators to one concrete dataset pair: the contact pair (raw CRM table
against the warehouse table), the location pair (parsed JSON records against
their warehouse copy), the staff pair (CSV extract against a typed table with
renamed headers), line items, nested location documents and the test plan.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reckon.session import table_path

SQL_DIR = Path(__file__).resolve().parent.parent / "sql"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def sql_text(relative_path: str) -> str:
    """Text of a SQL file shipped with the library, e.g. 'sql/contact_source.sql'."""
    rel = relative_path.strip()
    if rel.startswith("sql/"):
        rel = rel[len("sql/"):]
    return (SQL_DIR / rel).read_text(encoding="utf-8")
