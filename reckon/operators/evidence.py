"""The records behind a verdict, as lazy DataFrames a caller can store.

Repeated keys and values, null-like rows, per-key counts on both sides, and
the whole-row bag difference. None of them collects anything to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.columns import parse_column_list, quote, resolve
from reckon.functions.nulls import null_like
from reckon.functions.values import as_text, comparable, has_map
from reckon.operators.checks import joined_key_counts, repeated_value_counts, signed_row_counts
from reckon.operators.prepare import align_pair, trim_columns

# Rows are replicated in chunks of this many copies, so a row repeated
# millions of times never becomes one huge in-memory array.
REPLICATION_CHUNK = 1024


def replicate(df: DataFrame, count: Column | str) -> DataFrame:
    """Each row repeated `count` times (rows with count <= 0 vanish).

    A row first becomes one row per chunk of copies, the chunks are dealt out
    to all tasks, then each one expands. No array holds more than a chunk or
    the number of chunks, and no task makes all copies of one row.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = (F.col(count) if isinstance(count, str) else count).cast("long")
    chunk = F.lit(REPLICATION_CHUNK).cast("long")
    chunks = df.withColumn("_rep_n", n).filter("_rep_n > 0").withColumn(
        "_rep_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_rep_n") - 1) / chunk)))
    )
    chunks = chunks.repartition(tasks)
    left = F.least(chunk, F.col("_rep_n") - F.col("_rep_chunk") * chunk)
    copies = chunks.withColumn("_rep_copy", F.explode(F.sequence(F.lit(1).cast("long"), left)))
    return copies.select(*[F.col(quote(c)) for c in df.columns])


def duplicate_keys(target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Each key value on two or more rows, with row_count; keys keep their names."""
    names = [resolve(target, k) for k in parse_column_list(keys)]
    return (
        target.groupBy(*[F.col(quote(n)) for n in names])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_values(target: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Per listed column, each value on two or more rows: column_name, value (text), row_count."""
    names = parse_column_list(columns)
    counts = repeated_value_counts(target, names).filter(F.col("_n") > 1)
    types = [target.schema[resolve(target, c)].dataType for c in names]
    column_name = reduce(
        lambda acc, i: F.when(F.col("_g") == i, F.lit(names[i])).otherwise(acc),
        range(len(names)),
        F.lit(None).cast("string"),
    )
    value = reduce(
        lambda acc, i: F.when(F.col("_g") == i, as_text(F.col(f"_v{i}"), types[i])).otherwise(acc),
        range(len(names)),
        F.lit(None).cast("string"),
    )
    return counts.select(
        column_name.alias("column_name"), value.alias("value"), F.col("_n").alias("row_count")
    )


def null_like_rows(
    target: DataFrame,
    columns: str | Sequence[str],
    rule: str = "substring",
    tokens: Sequence[str] | None = None,
) -> DataFrame:
    """Target rows with a null-like value in any listed column, plus null_columns.

    null_columns names the null-like columns among those listed, in list
    order, joined by ','. One narrow filter: no shuffle.
    """
    names = parse_column_list(columns)
    flags = [null_like(target, c, rule, tokens) for c in names]
    hits = F.concat_ws(",", *[F.when(f, F.lit(n)) for f, n in zip(flags, names)])
    any_hit = reduce(lambda a, b: a | b, flags)
    return target.filter(any_hit).withColumn("null_columns", hits)


def lookup_by_key(df: DataFrame, key_values: Mapping[str, object]) -> DataFrame:
    """Rows whose key columns equal the given values exactly (NULL never matches)."""
    cond = reduce(
        lambda a, b: a & b,
        [F.col(quote(resolve(df, k))) == F.lit(v) for k, v in key_values.items()],
    )
    return df.filter(cond)


def key_count_reconcile(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str], null_safe: bool = False
) -> DataFrame:
    """One row per key value on either side: keys, source_count, target_count.

    A count is NULL where the side has no row with that key.
    """
    names = parse_column_list(keys)
    j = joined_key_counts(source, target, names, null_safe)
    out_names = [resolve(source, k) for k in names]
    return j.select(
        *[F.coalesce(F.col(f"_s{i}"), F.col(f"_t{i}")).alias(n) for i, n in enumerate(out_names)],
        F.col("_sn").alias("source_count"),
        F.col("_tn").alias("target_count"),
    )


def _diff_rows(source: DataFrame, target: DataFrame, align: str) -> tuple[DataFrame, list[str]]:
    s, t = align_pair(source, target, align)
    g = signed_row_counts(s, t)
    return g, s.columns


def rows_except_all(source: DataFrame, target: DataFrame, align: str = "name") -> DataFrame:
    """Source rows the target lacks, as bags: each kept max(s - t, 0) times.

    Computed as one signed aggregate (map-side combined), not as two
    EXCEPT ALL plans. Columns and types are the source's unless a column had
    to widen to compare with the target.
    """
    g, names = _diff_rows(source, target, align)
    kept = replicate(g.filter(F.col("_d") > 0), F.col("_d"))
    return kept.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)])


def row_diff(source: DataFrame, target: DataFrame, align: str = "name") -> DataFrame:
    """Both directions of the bag difference; side tells which has the extra copies."""
    g, names = _diff_rows(source, target, align)
    g = g.filter(F.col("_d") != 0).withColumn(
        "side", F.when(F.col("_d") > 0, F.lit("source")).otherwise(F.lit("target"))
    )
    kept = replicate(g, F.abs(F.col("_d")))
    return kept.select("side", *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)])


def rekeyed_records(
    source: DataFrame, target: DataFrame, key: str, align: str = "name"
) -> DataFrame:
    """Records missing on one side and extra on the other only because their key changed.

    Outer spaces are removed from all text first. Of the rows whose key the
    other side lacks, those with equal content (all columns but the key) on
    both sides are matched. Output: source_{key} and target_{key}, the smallest
    key of that content on each side as text; source_keys and target_keys, the
    number of its keys; then the content. Both counts are 1 when the match is
    unambiguous. NULL equals NULL in the content; repeated rows change nothing.
    """
    s, t = align_pair(trim_columns(source), trim_columns(target), align)
    key = resolve(s, key)
    content = [c for c in s.columns if c != key]

    def unmatched(df: DataFrame, other: DataFrame, side: str) -> DataFrame:
        values = [comparable(F.col(quote(f.name)), f.dataType).alias(f.name) for f in df.schema]
        lone = df.select(*values).distinct().join(other.select(quote(key)).distinct(), key, "left_anti")
        text = as_text(F.col(quote(key)), df.schema[key].dataType)
        none = F.lit(None).cast("string")
        return lone.select(
            *[F.col(quote(c)).alias(f"_c{i}") for i, c in enumerate(content)],
            (text if side == "source" else none).alias("_sk"), (text if side == "target" else none).alias("_tk"),
        )

    both = unmatched(s, t, "source").unionByName(unmatched(t, s, "target"))
    groups = both.groupBy(*[f"_c{i}" for i in range(len(content))]).agg(
        F.min("_sk").alias(f"source_{key}"), F.min("_tk").alias(f"target_{key}"),
        F.count("_sk").alias("source_keys"), F.count("_tk").alias("target_keys"),
    )
    return groups.filter("source_keys > 0 AND target_keys > 0").select(
        f"source_{key}", f"target_{key}", "source_keys", "target_keys",
        *[F.col(f"_c{i}").alias(c) for i, c in enumerate(content)],
    )


def missing_references(
    documents: DataFrame, id_column: str, array_column: str, field: str, target: DataFrame
) -> DataFrame:
    """Elements of a nested array whose `field` is on no target row: the id and the field.

    One row per element, so repeated ones count each time. A NULL element or
    a NULL field is always missing.
    """
    elements = documents.select(quote(id_column), F.explode(quote(array_column)).alias("_element"))
    references = elements.select(quote(id_column), F.col("_element").getField(field).alias(field))
    return references.join(target.select(quote(field)).distinct(), field, "left_anti").select(id_column, field)


def evidence_sample(
    target: DataFrame,
    columns: str | Sequence[str],
    order_by: str | Sequence[str],
    n: int = 5,
    rule: str = "substring",
) -> DataFrame:
    """The first n null-like rows per listed column, in a repeatable order.

    Rows are ordered by the order_by columns, then by the value's text with
    NULL first. Output: column_name, rank, the order_by columns, value.
    The row_number filter becomes a per-partition top-n before the
    shuffle, so a column with many null-like rows ships only n per task.
    """
    names = parse_column_list(columns)
    order_names = [resolve(target, c) for c in parse_column_list(order_by)]
    entries = []
    for c in names:
        real = resolve(target, c)
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col(quote(real)), target.schema[real].dataType).alias("value"),
                null_like(target, c, rule).alias("_hit"),
            )
        )
    long = target.select(
        *[F.col(quote(o)) for o in order_names],
        F.inline(F.filter(F.array(*entries), lambda e: e["_hit"])),
    ).drop("_hit")
    w = Window.partitionBy("column_name").orderBy(
        *[F.col(quote(o)).asc_nulls_first() for o in order_names], F.col("value").asc_nulls_first()
    )
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("column_name", "rank", *[F.col(quote(o)) for o in order_names], "value")
