"""Profiles and estimates across the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.jobs import read_table
from reckon.operators import profile, sketches, unique_sets
from reckon.operators.discovery import discover_references

KEYED_TABLES = [
    ("contact_target", "identifier"),
    ("location_records", "recordnumber"),
    ("location_target", "recordnumber"),
    ("staff_source", "empno"),
    ("staff_target", "empno"),
]
# Tables whose columns may refer to each other: orders and what they name, and the loaded tables.
REFERENCE_TABLES = (
    "nation", "region", "customer", "supplier", "part", "orders", "lineitem",
    "contact_target", "staff_target", "location_records", "location_target",
)

# Tables whose keys are sought among all combinations of their columns.
KEYLESS_TABLES = ("staff_source", "staff_target", "orders", "lineitem")


def unique_key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest combination of columns that identifies the rows of four tables."""
    return unique_sets.unique_key_discovery({name: read_table(spark, tables_dir, name) for name in KEYLESS_TABLES})


def reference_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns hold nearly all values of another, across all tables."""
    return discover_references({name: read_table(spark, tables_dir, name) for name in REFERENCE_TABLES})


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, null-like and distinct counts for every column of three warehouse tables."""
    names = ["contact_target", "location_target", "staff_target"]
    return profile.column_null_profile([(n, read_table(spark, tables_dir, n)) for n in names])


def key_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct, repeated and NULL keys of five keyed tables."""
    return profile.key_integrity_report(
        [(n, read_table(spark, tables_dir, n), k) for n, k in KEYED_TABLES]
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys of four keyed tables from HyperLogLog++ summaries."""
    chosen = [(n, k) for n, k in KEYED_TABLES if n != "staff_source"]
    return sketches.approx_distinct_keys(
        [(n, read_table(spark, tables_dir, n), k) for n, k in chosen]
    )


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of four numeric location columns on both sides."""
    sides = [
        ("source", read_table(spark, tables_dir, "location_records")),
        ("target", read_table(spark, tables_dir, "location_target")),
    ]
    return sketches.approx_quantiles(
        sides, ["lat", "long", "estimatedpopulation", "totalwages"], [0.5, 0.9, 0.99]
    )


def sampled_mismatch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of mismatching record numbers estimated from a 10% hash sample of keys."""
    s = read_table(spark, tables_dir, "location_records")
    t = read_table(spark, tables_dir, "location_target")
    return sketches.sampled_mismatch_rate(s, t, "recordnumber", rate=0.1)


def approx_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated shared and one-sided record numbers from theta sketches."""
    s = read_table(spark, tables_dir, "location_records")
    t = read_table(spark, tables_dir, "location_target")
    return sketches.approx_key_overlap(s, t, "recordnumber")


def approx_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipcodes holding at least 0.75% of the parsed records, with estimated counts."""
    return sketches.approx_top_values(read_table(spark, tables_dir, "location_records"), "zipcode")


# DuckDB statement of key_integrity_report over the tables as views.
KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns,
       coalesce(sum(n), 0)::BIGINT AS row_count, count(*)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_repeats,
       coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0)::BIGINT AS null_keys
FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY 1)"""
    for table, key in KEYED_TABLES
)
