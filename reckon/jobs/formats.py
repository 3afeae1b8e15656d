"""Format round trips: write a table in each file format, read it back, compare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.jobs import read_table
from reckon.operators import checks
from reckon.session import run_folder
from reckon.sources.readers import load_dataset
from reckon.sources.writers import write_dataset

FILE_FORMATS = ("csv", "json", "parquet", "avro")


def round_trip(spark: SparkSession, table_name: str, df: DataFrame, fmt: str, folder: str) -> DataFrame:
    """One row: table_name, format_name, count_failed, compare_failed, status.

    CSV is read back with the table's own schema; JSON with inferred
    types, so integers come back as bigint and compare by value.
    """
    path = f"{folder.rstrip('/')}/{table_name}.{fmt}"
    write_dataset(df, fmt, path)
    back = load_dataset(spark, fmt, path, schema=df.schema if fmt == "csv" else None)
    v = checks.validate_pair(df, back, [checks.COUNT, checks.DATA_COMPARE])
    folded = v.agg(
        F.max(F.when(F.col("check_type") == checks.COUNT, F.col("failed_count"))).alias("count_failed"),
        F.max(F.when(F.col("check_type") == checks.DATA_COMPARE, F.col("failed_count"))).alias("compare_failed"),
    )
    ok = (F.col("count_failed") == 0) & (F.col("compare_failed") == 0)
    return folded.select(
        F.lit(table_name).alias("table_name"),
        F.lit(fmt).alias("format_name"),
        "count_failed",
        "compare_failed",
        F.when(ok, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def format_round_trip_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and nation written as CSV, JSON lines, Parquet and Avro, read back and compared."""
    folder = run_folder(spark, "round-trip")
    parts = [
        round_trip(spark, name, read_table(spark, tables_dir, name), fmt, folder)
        for name in ("customer", "nation")
        for fmt in FILE_FORMATS
    ]
    return reduce(DataFrame.unionByName, parts)
