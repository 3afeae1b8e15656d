"""Splitting a loaded table into rows fit for use and rows set aside."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.columns import parse_column_list, quote, resolve
from reckon.functions.nulls import null_like
from reckon.functions.values import comparable
from reckon.operators import checks
from reckon.operators.prepare import harmonize


def label_failed_checks(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    null_columns: str | Sequence[str],
    unique_columns: str | Sequence[str],
) -> DataFrame:
    """The target rows with failed_checks: the checks each fails, joined by ',' ('' for none).

    Every row of a repeated key or value fails, not all but one. A NULL key
    (part) has no counterpart in the source; NULLs count as one value when
    repeats are sought. Keys and values are judged once each, after partial
    aggregation, and only those that fail are joined back to the rows. In
    that join the rows are the outer side, whose hot keys Spark splits
    (spark.sql.adaptive.skewJoin.enabled).
    """
    key_names = parse_column_list(keys)
    parts = [f"_k{i}" for i in range(len(key_names))]
    s = source.select(*[F.col(quote(resolve(source, k))).alias(p) for k, p in zip(key_names, parts)])
    t = target.select("*", *[F.col(quote(resolve(target, k))).alias(p) for k, p in zip(key_names, parts)])
    s, t = harmonize(s, t, parts)
    failed = checks.joined_key_counts(s, t, parts).filter("_tn > 1 OR (_tn IS NOT NULL AND _sn IS NULL)").select(
        *[f"_t{i}" for i in range(len(parts))],
        (F.col("_tn") > 1).alias("_repeated"), F.col("_sn").isNull().alias("_extra"),
    )
    same_key = reduce(lambda a, b: a & b, [t[p].eqNullSafe(failed[f"_t{i}"]) for i, p in enumerate(parts)])
    rows = t.join(failed, same_key, "left")
    repeats = []
    for i, name in enumerate(parse_column_list(unique_columns)):
        real = resolve(target, name)
        values = checks.repeated_value_counts(target, [name]).filter("_n > 1").select(
            F.col("_v0").alias(f"_u{i}"), F.lit(True).alias(f"_r{i}")
        )
        value = comparable(F.col(quote(real)), target.schema[real].dataType)
        rows = rows.join(values, value.eqNullSafe(F.col(f"_u{i}")), "left")
        repeats.append(F.coalesce(F.col(f"_r{i}"), F.lit(False)))
    nulls = [null_like(target, c) for c in parse_column_list(null_columns)]
    fails = {
        checks.DUPLICATE: F.col("_repeated"),
        checks.NULLS: reduce(lambda a, b: a | b, nulls, F.lit(False)),
        checks.UNIQUE: reduce(lambda a, b: a | b, repeats, F.lit(False)),
        checks.ONLY_TARGET: F.col("_extra"),
    }
    labels = F.concat_ws(",", *[F.when(hit, F.lit(check)) for check, hit in fails.items()])
    return rows.select(*[F.col(quote(c)) for c in target.columns], labels.alias("failed_checks"))


def quarantine_target_rows(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    null_columns: str | Sequence[str],
    unique_columns: str | Sequence[str],
    out_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows as two datasets under the new folder out_dir.

    One pass writes both: out_dir/quarantined=false and out_dir/quarantined=true.
    Returns them, read back: the accepted rows with the target's columns, and
    the quarantined ones with failed_checks besides.
    """
    taken = {c.lower() for c in target.columns} & {"failed_checks", "quarantined"}
    if taken:
        raise ValueError(f"the target already has the columns {sorted(taken)}")
    labelled = label_failed_checks(source, target, keys, null_columns, unique_columns)
    split = labelled.withColumn("quarantined", F.col("failed_checks") != "")
    split.write.mode("errorifexists").partitionBy("quarantined").parquet(out_dir)
    written = target.sparkSession.read.schema(split.schema).parquet(out_dir)
    accepted = written.filter("NOT quarantined").drop("failed_checks", "quarantined")
    return accepted, written.filter("quarantined").drop("quarantined")
