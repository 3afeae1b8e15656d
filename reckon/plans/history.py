"""Keeping verdicts and evidence beyond one run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.columns import parse_column_list, resolve
from reckon.operators import checks, evidence
from reckon.sources.writers import VersionedTable

HISTORY_KEY = ["test_case_id", "column_name"]


def merge_verdicts(history: DataFrame | None, new: DataFrame) -> DataFrame:
    """Every new row, plus every history row whose (test_case_id, column_name) is not new."""
    if history is None:
        return new
    older = history.join(new.select(*HISTORY_KEY).distinct(), HISTORY_KEY, "left_anti")
    return new.unionByName(older.select(*new.columns))


def merge_result_history(spark: SparkSession, history_root: str, new: DataFrame) -> DataFrame:
    """Upsert new verdicts into a versioned history table and return the new version.

    The merged table is published as a new complete version, so readers
    see either the old history or the new one, never a mix.
    """
    table = VersionedTable(spark, history_root)
    merged = merge_verdicts(table.read(), new)
    path = table.replace(merged)
    return spark.read.parquet(path)


def compare_runs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What became of each check between two runs of a test plan.

    One row per test case and checked column of either run: earlier_failed and
    later_failed (NULL where the run lacks it), and change: added, removed,
    broken, fixed, worse, better or same.
    """
    def run(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"_{name}_{k}") for k in HISTORY_KEY],
            F.col("failed_count").alias(f"{name}_failed"), F.col("status").alias(f"{name}_status"),
        )

    same = [F.col(f"_earlier_{k}").eqNullSafe(F.col(f"_later_{k}")) for k in HISTORY_KEY]
    both = run(earlier, "earlier").join(run(later, "later"), reduce(lambda a, b: a & b, same), "full_outer")
    before, after = F.col("earlier_status"), F.col("later_status")
    grown = F.col("later_failed") - F.col("earlier_failed")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when((before == "pass") & (after == "fail"), "broken")
        .when((before == "fail") & (after == "pass"), "fixed")
        .when((after == "fail") & (grown > 0), "worse")
        .when((after == "fail") & (grown < 0), "better")
        .otherwise("same")
    )
    return both.select(
        *[F.coalesce(f"_earlier_{k}", f"_later_{k}").alias(k) for k in HISTORY_KEY],
        "earlier_failed", "later_failed", change.alias("change"),
    )


def evidence_for_checks(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    null_columns: str | Sequence[str],
    unique_columns: str | Sequence[str],
) -> dict[str, DataFrame]:
    """The records behind each check with evidence (count_check has none)."""
    key_list = parse_column_list(keys)
    counts = evidence.key_count_reconcile(source, target, key_list)
    key_names = [resolve(source, k) for k in key_list]
    return {
        checks.DUPLICATE: evidence.duplicate_keys(target, key_list),
        checks.UNIQUE: evidence.duplicate_values(target, unique_columns),
        checks.NULLS: evidence.null_like_rows(target, null_columns),
        checks.ONLY_SOURCE: counts.filter(F.col("target_count").isNull()).select(*key_names),
        checks.ONLY_TARGET: counts.filter(F.col("source_count").isNull()).select(*key_names),
        checks.DATA_COMPARE: evidence.row_diff(source, target),
    }


def write_evidence_tables(
    spark: SparkSession,
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    null_columns: str | Sequence[str],
    unique_columns: str | Sequence[str],
    batch_id: str,
    out_dir: str,
) -> DataFrame:
    """Write each check's evidence as its own dataset, named <check>_<batch_id>.

    Returns check_type and evidence_rows, counted from the written data.
    """
    parts = []
    for check, df in evidence_for_checks(source, target, keys, null_columns, unique_columns).items():
        path = f"{out_dir.rstrip('/')}/{check}_{batch_id}"
        df.write.mode("errorifexists").parquet(path)
        parts.append(
            spark.read.parquet(path).agg(
                F.lit(check).alias("check_type"), F.count(F.lit(1)).alias("evidence_rows")
            )
        )
    return reduce(DataFrame.unionByName, parts)
