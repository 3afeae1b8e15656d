"""Making a loaded table equal its source, on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.columns import quote, resolve
from reckon.operators import checks, evidence
from reckon.operators.prepare import align_pair
from reckon.sources.writers import write_dataset


def repair_target(source: DataFrame, target: DataFrame, key: str, out_dir: str, align: str = "name") -> DataFrame:
    """Write what to remove from the target and add to it, and a copy so repaired.

    Under the new folder out_dir, `removed` and `added` hold the rows, as often
    as they go or come, and `repaired` the target with both applied. The target
    itself is only read. The copy is compared with the source, copies of rows
    included; a difference, as when a table changes meanwhile, is an error.

    Returns one row per key with changes: the key; action, 'insert' for a key
    that the target lacks, 'delete' for one that the source lacks, else
    'replace'; rows_removed and rows_added. NULL is a key like any other.
    """
    s, t = align_pair(source, target, align)
    key = resolve(s, key)
    spark = source.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        write_dataset(rows, "parquet", f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    removed = written(evidence.rows_except_all(t, s), "removed")
    added = written(evidence.rows_except_all(s, t), "added")
    repaired = written(evidence.rows_except_all(t, removed).unionByName(added), "repaired")
    left = checks.row_diff_metrics(s, repaired.select(*[quote(c) for c in s.columns])).first().diff_rows
    if left:
        raise RuntimeError(f"{left} rows of the repaired copy in {out_dir} differ from the source")

    changes = removed.select(F.col(quote(key)).alias("_key"), F.lit(1).alias("_removed"), F.lit(0).alias("_added")).unionAll(
        added.select(quote(key), F.lit(0), F.lit(1))
    )
    changed = changes.groupBy("_key").agg(F.sum("_removed").alias("rows_removed"), F.sum("_added").alias("rows_added"))
    known = checks.joined_key_counts(s, t, [key], null_safe=True)
    known = known.select(F.coalesce("_s0", "_t0").alias("_known"), "_sn", "_tn")
    action = F.when(F.col("_tn").isNull(), "insert").when(F.col("_sn").isNull(), "delete").otherwise("replace")
    return changed.join(known, F.col("_key").eqNullSafe(F.col("_known"))).select(
        F.col("_key").alias(key), action.alias("action"), "rows_removed", "rows_added"
    )
