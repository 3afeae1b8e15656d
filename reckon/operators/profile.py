"""Profiles that help choose and aim checks: schemas, segments, nulls, keys, mappings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import parse_column_list, quote, resolve
from reckon.functions.nulls import null_like, null_like_expr, sql_null_expr
from reckon.functions.trees import tree_group
from reckon.functions.values import as_text, comparable
from reckon.operators.prepare import harmonize
from reckon.operators.verdicts import fold_metrics


def segment_counts(source: DataFrame, target: DataFrame, segment: str) -> DataFrame:
    """Count check per value of a segment column; NULL is its own segment.

    Each side is reduced to one row per segment before the join, so a
    segment holding a third of all rows costs one row in the shuffle.
    """
    s_col, t_col = resolve(source, segment), resolve(target, segment)
    s, t = harmonize(source.select(F.col(quote(s_col))), target.select(F.col(quote(t_col))), [segment])
    sc = s.groupBy(F.col(quote(s_col)).alias("_seg")).agg(F.count(F.lit(1)).alias("_sn"))
    tc = t.groupBy(F.col(quote(t_col)).alias("_seg")).agg(F.count(F.lit(1)).alias("_tn"))
    j = sc.join(tc, sc["_seg"].eqNullSafe(tc["_seg"]), "full_outer")
    sn = F.coalesce(F.col("_sn"), F.lit(0))
    tn = F.coalesce(F.col("_tn"), F.lit(0))
    failed = F.abs(sn - tn)
    return j.select(
        F.coalesce(sc["_seg"], tc["_seg"]).alias(s_col),
        sn.alias("source_rows"),
        tn.alias("target_rows"),
        failed.alias("failed_count"),
        F.when(failed == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


SCHEMA_COMPARE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("source_position", T.IntegerType()),
        T.StructField("target_position", T.IntegerType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_compare(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """How the columns line up by case-insensitive name and Spark SQL type.

    Reads schemas only (metadata), never rows.
    """
    def positions(df: DataFrame) -> dict[str, tuple[int, str]]:
        return {
            f.name.lower(): (i + 1, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)
        }

    sp, tp = positions(source), positions(target)
    names = list(sp) + [n for n in tp if n not in sp]
    rows = []
    for n in names:
        s, t = sp.get(n), tp.get(n)
        if s and t:
            status = "same" if s[1] == t[1] else "different"
        else:
            status = "source_only" if s else "target_only"
        rows.append(
            (n, s[0] if s else None, t[0] if t else None, s[1] if s else None, t[1] if t else None, status)
        )
    return spark.createDataFrame(rows, SCHEMA_COMPARE_SCHEMA)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: total_rows, null_count, null_like_count, distinct_count, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(quote(f.name))
        aggs += [
            F.count_if(sql_null_expr(c, f.dataType)).alias(f"_n{i}"),
            F.count_if(null_like_expr(c, f.dataType)).alias(f"_l{i}"),
            F.count_distinct(comparable(c, f.dataType)).alias(f"_d{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("total_rows"),
            F.col(f"_n{i}").alias("null_count"),
            F.col(f"_l{i}").alias("null_like_count"),
            F.col(f"_d{i}").alias("distinct_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return stats.select(F.inline(F.array(*rows)))


def column_null_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """column_profile of several tables, stacked."""
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables])


def key_integrity(table_name: str, df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows, distinct keys, repeated keys, rows in repeats and NULL keys of one dataset.

    One keyed aggregate (combined map-side) and one tiny global aggregate.
    """
    names = [resolve(df, k) for k in parse_column_list(keys)]
    counts = df.groupBy(*[F.col(quote(n)) for n in names]).agg(F.count(F.lit(1)).alias("_n"))
    any_null = reduce(lambda a, b: a | b, [F.col(quote(n)).isNull() for n in names])
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(parse_column_list(keys))).alias("key_columns"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("rows_in_repeats"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_keys"),
    )


def key_integrity_report(datasets: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """key_integrity of several (name, DataFrame, key list) datasets, stacked."""
    return reduce(DataFrame.unionByName, [key_integrity(n, df, k) for n, df, k in datasets])


# log2 of the theta sketch size used to compare column value sets.
MAPPING_LG_ENTRIES = 14


def _column_sketches(df: DataFrame, prefix: str) -> DataFrame:
    """One theta sketch per column of the distinct trimmed text values (NULLs ignored).

    Built as a tree (see reckon.functions.trees), so the final merge sees at
    most TREE_FANOUT partial sketches per column.
    """
    names = [f"{prefix}{i}" for i in range(len(df.columns))]
    partial = df.groupBy(tree_group()).agg(
        *[
            F.theta_sketch_agg(F.trim(as_text(F.col(quote(f.name)), f.dataType)), MAPPING_LG_ENTRIES).alias(n)
            for n, f in zip(names, df.schema.fields)
        ]
    )
    return partial.agg(*[F.theta_union_agg(n, MAPPING_LG_ENTRIES).alias(n) for n in names])


def infer_column_mapping(source: DataFrame, target: DataFrame) -> DataFrame:
    """Propose a source column for each target column from value overlap and names.

    Each side is summarised in one scan by a theta sketch per column of its
    distinct trimmed text values; every (source column, target column) pair
    then gets the estimated number of shared values and their Jaccard
    similarity from those fixed-size summaries, with no shuffle of the
    values themselves. score = jaccard + 0.1 when the names match
    case-insensitively; each target column's best-scoring source column has
    rank 1.
    """
    s_names, t_names = source.columns, target.columns
    sketches = fold_metrics([_column_sketches(source, "_s"), _column_sketches(target, "_t")])
    rows = []
    for i, sc in enumerate(s_names):
        for j, tc in enumerate(t_names):
            a, b = F.col(f"_s{i}"), F.col(f"_t{j}")
            rows.append(
                F.struct(
                    F.lit(tc).alias("target_column"),
                    F.lit(sc).alias("source_column"),
                    F.theta_sketch_estimate(F.theta_intersection(a, b)).cast("double").alias("shared"),
                    F.theta_sketch_estimate(F.theta_union(a, b)).cast("double").alias("_union"),
                )
            )
    pairs = sketches.select(F.inline(F.array(*rows)))
    scored = (
        pairs.withColumn("jaccard", F.coalesce(F.try_divide(F.col("shared"), F.col("_union")), F.lit(0.0)))
        .withColumn("name_match", F.lower("source_column") == F.lower("target_column"))
        .withColumn("score", F.col("jaccard") + F.when(F.col("name_match"), 0.1).otherwise(0.0))
        .drop("_union")
    )
    w = Window.partitionBy("target_column").orderBy(F.col("score").desc(), F.col("source_column"))
    return scored.withColumn("rank", F.row_number().over(w))


def null_rate_drift(
    source: DataFrame, target: DataFrame, threshold: float = 0.01, rule: str = "substring"
) -> DataFrame:
    """Per column on both sides (by case-insensitive name): share of null-like rows on each.

    Columns: column_name, source_null_rate, target_null_rate, drift (target
    minus source), status 'fail' when |drift| exceeds threshold. A side
    without rows has rate NULL. One scan and one global aggregate per side.
    """
    t_by_lower = {c.lower(): c for c in target.columns}
    shared = [c for c in source.columns if c.lower() in t_by_lower]

    def rates(df: DataFrame, names: list[str], prefix: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias(f"{prefix}n"),
            *[F.count_if(null_like(df, n, rule)).alias(f"{prefix}{i}") for i, n in enumerate(names)],
        )

    s = rates(source, shared, "_s")
    t = rates(target, [t_by_lower[c.lower()] for c in shared], "_t")
    m = fold_metrics([s, t])
    rows = [
        F.struct(
            F.lit(c.lower()).alias("column_name"),
            F.try_divide(F.col(f"_s{i}").cast("double"), F.col("_sn")).alias("source_null_rate"),
            F.try_divide(F.col(f"_t{i}").cast("double"), F.col("_tn")).alias("target_null_rate"),
        )
        for i, c in enumerate(shared)
    ]
    out = m.select(F.inline(F.array(*rows)))
    out = out.withColumn("drift", F.col("target_null_rate") - F.col("source_null_rate"))
    return out.withColumn(
        "status",
        F.when(F.abs(F.coalesce(F.col("drift"), F.lit(0.0))) > threshold, F.lit("fail")).otherwise(F.lit("pass")),
    )
