"""Jobs on line items: a large table whose (order, line number) key repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.jobs import read_table
from reckon.operators import checks


def composite_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(l_orderkey, l_linenumber) combinations on two or more rows."""
    return checks.duplicate_check(
        read_table(spark, tables_dir, "lineitem"), "l_orderkey,l_linenumber", "lineitem"
    )


# DuckDB statement of composite_duplicate_check over the table as a view.
COMPOSITE_DUPLICATE_CHECK_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM lineitem)::BIGINT AS t,
  (SELECT count(*) FROM (SELECT l_orderkey, l_linenumber FROM lineitem GROUP BY 1, 2
                         HAVING count(*) > 1))::BIGINT AS f)
SELECT 'duplicate_check' AS check_type, NULL::VARCHAR AS source_name, 'lineitem' AS target_name,
       NULL::BIGINT AS source_rows, t AS target_rows, f AS failed_count,
       'l_orderkey,l_linenumber' AS column_name, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c
"""
