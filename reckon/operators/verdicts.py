"""The verdict table: one row per check and checked column.

Checks compute their numbers as one-row partial aggregates. Those partial
rows are stacked and folded in one tiny global aggregate, and the verdict
rows are unpacked from it with `inline`, so a whole set of checks on a pair
is one Spark job with no join between the partial results. A global
aggregate yields a row even on empty input, so empty datasets still get
verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import sql_literal

VERDICT_COLUMNS = [
    "check_type",
    "source_name",
    "target_name",
    "source_rows",
    "target_rows",
    "failed_count",
    "column_name",
    "status",
]


def verdict_schema() -> T.StructType:
    """The verdict table's schema."""
    return T.StructType(
        [
            T.StructField("check_type", T.StringType()),
            T.StructField("source_name", T.StringType()),
            T.StructField("target_name", T.StringType()),
            T.StructField("source_rows", T.LongType()),
            T.StructField("target_rows", T.LongType()),
            T.StructField("failed_count", T.LongType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )


def status_of(failed: Column) -> Column:
    """'pass' when the failed count is 0, else 'fail'."""
    return F.when(failed == 0, F.lit("pass")).otherwise(F.lit("fail"))


@dataclass(frozen=True)
class Verdict:
    """How to read one verdict row off the folded metrics row.

    source_rows, target_rows and failed name metric columns (None: NULL).
    """

    check_type: str
    source_name: str | None
    target_name: str | None
    source_rows: str | None
    target_rows: str | None
    failed: str
    column_name: str


def fold_metrics(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack one-row metric frames and fold them into one row.

    Each part holds some metric columns; a metric computed by several parts
    has the same value in each, so taking the max folds them.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def verdicts_from_metrics(metrics: DataFrame, verdicts: Sequence[Verdict]) -> DataFrame:
    """Unpack verdict rows from the one-row metrics frame.

    The rows are written as one SQL expression, so building a verdict set
    costs one call into the JVM however many checks and columns it has.
    """

    def metric(name: str | None) -> str:
        if name is None:
            return "CAST(NULL AS BIGINT)"
        return f"CAST(coalesce(`{name}`, 0) AS BIGINT)"

    def text(value: str | None) -> str:
        return f"CAST({sql_literal(value)} AS STRING)"

    rows = [
        "named_struct("
        f"'check_type', {text(v.check_type)}, 'source_name', {text(v.source_name)}, "
        f"'target_name', {text(v.target_name)}, 'source_rows', {metric(v.source_rows)}, "
        f"'target_rows', {metric(v.target_rows)}, 'failed_count', {metric(v.failed)}, "
        f"'column_name', {text(v.column_name)}, "
        f"'status', CASE WHEN {metric(v.failed)} = 0 THEN 'pass' ELSE 'fail' END)"
        for v in verdicts
    ]
    return metrics.select(F.expr(f"inline(array({', '.join(rows)}))"))
