"""Cheap first looks at large pairs: estimates from fixed-size summaries.

Each estimate is built from mergeable sketches (HyperLogLog, theta, KLL
quantiles, frequent items). Each side costs one scan; sketches are merged
in a tree (see reckon.functions.trees), so no task receives more than a
bounded number of them, whatever the data volume, partition count or skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import parse_column_list, quote, resolve
from reckon.functions.trees import tree_group
from reckon.functions.values import comparable
from reckon.operators.cells import mismatching_keys
from reckon.operators.prepare import align_pair, harmonize
from reckon.operators.verdicts import fold_metrics

# log2 of the HyperLogLog sketch size; 2^14 slots give about 0.8% error.
HLL_LG_K = 14
# log2 of the theta sketch size; 2^16 entries give about 0.4% error.
THETA_LG_ENTRIES = 16
# KLL sketch size; k = 1000 keeps the rank error well under 1%.
KLL_K = 1000
# Items tracked by the frequent-items summary.
TOP_ITEMS_TRACKED = 10000


def _key_value(df: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
    """One value standing for the key, and a flag for a key without NULL parts."""
    cols = [F.col(quote(resolve(df, k))) for k in keys]
    present = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
    if len(cols) == 1:
        return cols[0], present
    return F.struct(*cols), present


def approx_distinct(table_name: str, df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Estimated distinct non-NULL key values: table_name, key_columns, approx_distinct.

    A single integer or text key is sketched as it is; other keys through a
    64-bit hash of their parts.
    """
    names = parse_column_list(keys)
    value, present = _key_value(df, names)
    if len(names) != 1 or not isinstance(
        df.schema[resolve(df, names[0])].dataType, (T.IntegerType, T.LongType, T.StringType)
    ):
        value = F.xxhash64(*[F.col(quote(resolve(df, k))) for k in names])
    partial = df.filter(present).groupBy(tree_group()).agg(F.hll_sketch_agg(value, HLL_LG_K).alias("_s"))
    return partial.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(names)).alias("key_columns"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_s")), F.lit(0)).cast("double").alias("approx_distinct"),
    )

def approx_distinct_keys(datasets: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """approx_distinct of several (name, DataFrame, key list) datasets, stacked."""
    return reduce(DataFrame.unionByName, [approx_distinct(n, df, k) for n, df, k in datasets])


def approx_quantiles(
    sides: Sequence[tuple[str, DataFrame]], columns: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Approximate quantiles per (column, side): column_name, side, quantile, value.

    NULL and NaN are ignored; a column without other values gives NULL.
    """
    parts = []
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    for side, df in sides:
        cols = [F.nullif(F.col(quote(resolve(df, c))).cast("double"), F.lit(float("nan"))) for c in columns]
        partial = df.groupBy(tree_group()).agg(
            *[F.kll_sketch_agg_double(c, KLL_K).alias(f"_k{i}") for i, c in enumerate(cols)],
            *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        merged = partial.agg(
            *[F.kll_merge_agg_double(f"_k{i}", KLL_K).alias(f"_k{i}") for i in range(len(cols))],
            *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(cols))],
        )
        values = merged.select(
            *[
                F.when(F.col(f"_n{i}") > 0, F.kll_sketch_get_quantile_double(f"_k{i}", qs)).alias(f"_q{i}")
                for i in range(len(cols))
            ]
        )
        rows = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(side).alias("side"),
                F.lit(float(q)).alias("quantile"),
                F.col(f"_q{i}")[k].alias("value"),
            )
            for i, c in enumerate(columns)
            for k, q in enumerate(quantiles)
        ]
        parts.append(values.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)

def key_sample_filter(df: DataFrame, keys: Sequence[str], rate: float, seed: int = 42) -> Column:
    """True for keys chosen with probability `rate` by a hash of the key value alone.

    Both sides, and every rerun, choose the same keys. NULL key parts hash
    as NULL consistently.
    """
    cols = [F.col(quote(resolve(df, k))) for k in keys]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000))
    return bucket < F.lit(int(round(rate * 1_000_000)))


def sampled_mismatch_rate(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str], rate: float = 0.1,
    align: str = "name",
) -> DataFrame:
    """Share of mismatching keys among a hash-chosen sample of keys.

    The sample filter runs on each side before the keyed join, so the join
    shuffles only about `rate` of the data. A key mismatches when any pair
    of it differs in a non-key column or it is on one side only.
    """
    names = parse_column_list(keys)
    s, t = align_pair(source, target, align)
    s = s.filter(key_sample_filter(s, names, rate))
    t = t.filter(key_sample_filter(t, names, rate))
    pairs, bad = mismatching_keys(s, t, names, "name")
    sampled = pairs.frame.select(*pairs.key_columns()).distinct().agg(F.count(F.lit(1)).alias("_k"))
    mism = bad.agg(F.count(F.lit(1)).alias("_m"))
    m = fold_metrics([sampled, mism])
    return m.select(
        F.coalesce(F.col("_k"), F.lit(0)).alias("sampled_keys"),
        F.coalesce(F.col("_m"), F.lit(0)).alias("mismatched_keys"),
        F.try_divide(F.col("_m").cast("double"), F.col("_k")).alias("mismatch_rate"),
    )


def approx_key_overlap(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Estimated distinct keys on both sides and on each side alone, from theta sketches.

    A composite key counts as a whole; keys with a NULL part are left out.
    """
    names = parse_column_list(key)
    s, t = harmonize(
        source.select(*[F.col(quote(resolve(source, n))) for n in names]),
        target.select(*[F.col(quote(resolve(target, n))) for n in names]),
        names,
    )

    def sketch(df: DataFrame, alias: str) -> DataFrame:
        parts = [F.col(quote(c)) for c in df.columns]
        col = F.when(reduce(lambda a, b: a & b, [c.isNotNull() for c in parts]), F.xxhash64(*parts))
        partial = df.groupBy(tree_group()).agg(F.theta_sketch_agg(col, THETA_LG_ENTRIES).alias("_p"))
        return partial.agg(F.theta_union_agg("_p", THETA_LG_ENTRIES).alias(alias))

    both = sketch(s, "_s").unionByName(sketch(t, "_t"), allowMissingColumns=True).agg(
        F.max("_s").alias("_s"), F.max("_t").alias("_t")
    )
    return both.select(
        F.theta_sketch_estimate(F.theta_intersection("_s", "_t")).cast("double").alias("both_keys"),
        F.theta_sketch_estimate(F.theta_difference("_s", "_t")).cast("double").alias("source_only_keys"),
        F.theta_sketch_estimate(F.theta_difference("_t", "_s")).cast("double").alias("target_only_keys"),
    )

def approx_top_values(
    df: DataFrame, column: str, report_share: float = 0.0075, floor_share: float = 0.005
) -> DataFrame:
    """Values holding at least report_share of rows, with estimated row counts.

    A frequent-items summary tracks the top ceil(1 / floor_share) values
    (at most that many can hold floor_share of the rows); its error is far
    below the gap between the floor and the reporting share. NULL counts as
    a value.
    """
    real = resolve(df, column)
    k = int(-(-1 // floor_share))
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k_accumulate({quote(real)}, {TOP_ITEMS_TRACKED})").alias("_s"),
    ]
    partial = df.groupBy(tree_group()).agg(*aggs).drop("_tree")
    # Combining zero sketches fails, so one empty sketch (from no rows) is always added.
    partial = partial.unionByName(df.limit(0).agg(*aggs))
    merged = partial.agg(
        F.sum("_n").alias("_n"), F.expr(f"approx_top_k_combine(_s, {TOP_ITEMS_TRACKED})").alias("_s")
    )
    items = merged.select("_n", F.explode(F.expr(f"approx_top_k_estimate(_s, {k})")).alias("_it"))
    return items.filter(F.col("_it.count") >= F.col("_n") * F.lit(report_share)).select(
        F.col("_it.item").alias(real), F.col("_it.count").cast("double").alias("approx_count")
    )

def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row that tells NULLs apart by position.

    Spark's hash skips NULL values, so (a, NULL) and (NULL, a) would hash
    alike; a mask of which columns are NULL is hashed with the values. -0.0
    is hashed as 0.0 and every NaN alike, matching how rows compare.
    """
    values = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        values.append(comparable(c, f.dataType))
    mask = F.concat(*[F.when(F.col(quote(f.name)).isNull(), "1").otherwise("0") for f in df.schema.fields])
    return F.xxhash64(mask, *values)


def bucket_checksums(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str], buckets: int = 1024,
    align: str = "name",
) -> DataFrame:
    """Per key-hash bucket: row counts and row-hash sums on both sides.

    Columns: bucket, source_rows, target_rows, source_checksum,
    target_checksum, status ('same' or 'different'). Rows are lined up by
    name; a bucket's checksum is the sum of its rows' hashes, so it ignores
    row order and counts repeats. Equal buckets are, up to hash collisions,
    equal bags of rows; only 'different' buckets need a keyed comparison.
    Each side is one scan and one aggregate to at most `buckets` rows.
    """
    names = parse_column_list(keys)
    s, t = align_pair(source, target, align)

    def side(df: DataFrame, p: str) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*[F.col(quote(resolve(df, k))) for k in names]), F.lit(buckets))
        return df.select(bucket.alias("bucket"), row_hash(df).cast("decimal(38,0)").alias("_h")).groupBy(
            "bucket"
        ).agg(F.count(F.lit(1)).alias(f"{p}_rows"), F.sum("_h").alias(f"{p}_checksum"))

    j = side(s, "source").join(side(t, "target"), "bucket", "full_outer")
    out = j.select(
        "bucket",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("source_checksum", F.lit(0).cast("decimal(38,0)")).alias("source_checksum"),
        F.coalesce("target_checksum", F.lit(0).cast("decimal(38,0)")).alias("target_checksum"),
    )
    same = (F.col("source_rows") == F.col("target_rows")) & (F.col("source_checksum") == F.col("target_checksum"))
    return out.withColumn("status", F.when(same, F.lit("same")).otherwise(F.lit("different")))
