"""Keyed comparison: cell differences and per-column match statistics.

Every source row is paired with every target row of equal key (m and n rows
give m x n pairs), and a row whose key is absent on the other side is paired
with nothing and mismatches in every column. All column rules share one
join, so the number of joins does not grow with the number of columns.

Before the join each side is hash-partitioned on the key and identical whole
rows are collapsed into one row with a weight (the aggregate reuses that
partitioning, so it adds no shuffle). Pairs carry the product of the two
weights, so exact copies never multiply into m x n physical pairs; counts
are weighted sums, and cell rows are replicated only at the very end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import parse_column_list, quote, resolve
from reckon.functions.nulls import SUBSTRING_TOKENS
from reckon.functions.text import nfc
from reckon.functions.values import MatchRule, as_text, cells_match, has_map, is_text
from reckon.operators.evidence import replicate
from reckon.operators.prepare import align_pair, trim_columns
from reckon.operators.verdicts import Verdict, fold_metrics, verdicts_from_metrics

# The default rule of the match statistics: text trimmed, all else by value.
TRIMMED = MatchRule(trim=True)
EXACT = MatchRule()


@dataclass
class KeyedPairs:
    """The joined pairs of a keyed comparison.

    frame columns: _sk{i}/_tk{i} keys, _sv{j}/_tv{j} values, _sp/_tp presence
    flags, _w the pair's weight (number of physical row pairs it stands for).
    """

    frame: DataFrame
    key_names: list[str]
    key_types: list[T.DataType]
    value_names: list[str]
    value_types: list[T.DataType]

    def key_columns(self) -> list[Column]:
        return [
            F.coalesce(F.col(f"_sk{i}"), F.col(f"_tk{i}")).alias(n)
            for i, n in enumerate(self.key_names)
        ]

    def value_index(self, name: str) -> int:
        lowered = [v.lower() for v in self.value_names]
        if name.lower() not in lowered:
            raise ValueError(f"{name!r} is not a non-key column of the pair")
        return lowered.index(name.lower())

    def match(self, j: int, rule: MatchRule) -> Column:
        """True when both sides are present and value j matches under rule."""
        return (
            F.col("_sp")
            & F.col("_tp")
            & cells_match(F.col(f"_sv{j}"), F.col(f"_tv{j}"), self.value_types[j], rule)
        )


# The default limit of rows for one key in one task: a side's rows over the
# number of shuffle partitions.
SKEW_ROWS = 0


def _any_null_key(prefix: str, n_keys: int) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f"_{prefix}k{i}").isNull() for i in range(n_keys)])


def hot_keys(
    sd: DataFrame, td: DataFrame, n_keys: int, null_safe: bool, skew_rows: int = SKEW_ROWS,
) -> DataFrame:
    """Keys with more than skew_rows rows on a side, and into how many parts each side splits.

    Rows are counted exactly for every key, after partial aggregation. With
    the default limit, at most as many keys can be hot on a side as there are
    shuffle partitions, so the result can be broadcast without a cap.
    Columns: _hk0.., _sn and _tn (parts of the source's and target's rows).
    """
    hk = [f"_hk{i}" for i in range(n_keys)]
    stacked = sd.select(*[F.col(f"_sk{i}").alias(hk[i]) for i in range(n_keys)], F.lit(True).alias("_is_s"))
    stacked = stacked.unionByName(
        td.select(*[F.col(f"_tk{i}").alias(hk[i]) for i in range(n_keys)], F.lit(False).alias("_is_s"))
    )
    if not null_safe:
        stacked = stacked.filter(~reduce(lambda a, b: a | b, [F.col(c).isNull() for c in hk]))
    counts = stacked.groupBy(*hk).agg(
        F.count_if(F.col("_is_s")).alias("_sc"), F.count_if(~F.col("_is_s")).alias("_tc")
    )
    if skew_rows:
        limits = {"_sc": F.lit(skew_rows), "_tc": F.lit(skew_rows)}
    else:
        tasks = int(sd.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Both totals come from one subquery over the same columns, so that Spark
        # sees the same key counts here and below, and makes them once.
        totals = counts.agg(F.struct(F.sum("_sc").alias("_sc"), F.sum("_tc").alias("_tc"))).scalar()
        limits = {c: F.greatest(F.ceil(totals[c] / tasks), F.lit(1)) for c in ("_sc", "_tc")}
    hot = counts.withColumns({"_sl": limits["_sc"], "_tl": limits["_tc"]}).filter("_sc > _sl OR _tc > _tl")
    return hot.select(
        *hk,
        F.greatest(F.ceil(F.col("_sc") / F.col("_sl")), F.lit(1)).cast("int").alias("_sn"),
        F.greatest(F.ceil(F.col("_tc") / F.col("_tl")), F.lit(1)).cast("int").alias("_tn"),
    )


def _salted(df: DataFrame, p: str, n_keys: int, hot: DataFrame, null_safe: bool) -> DataFrame:
    """Add _{p}salt (and _{p}rep, true on rows with several copies) to one side.

    The pairs of a hot key form a grid: each source row goes to one line of
    cells and each target row to one column, so every pair meets in exactly
    one cell, and a cell holds a part of both sides. Rows with a NULL key
    part, which never match under plain equality, are spread over all tasks.
    All other rows get cell 0. A row's place follows from its values and its
    input partition, so a repeated task places it alike.
    """
    cond = reduce(
        lambda a, b: a & b,
        [
            (df[f"_{p}k{i}"].eqNullSafe(hot[f"_hk{i}"]) if null_safe else df[f"_{p}k{i}"] == hot[f"_hk{i}"])
            for i in range(n_keys)
        ],
    )
    hashable = [F.col(f.name) for f in df.schema.fields if not has_map(f.dataType)]
    placed = df.withColumn("_place", F.xxhash64(*hashable, F.spark_partition_id()))
    tagged = placed.join(F.broadcast(hot), cond, "left").drop(*[f"_hk{i}" for i in range(n_keys)])
    own, other = ("_sn", "_tn") if p == "s" else ("_tn", "_sn")
    part = F.pmod(F.col("_place"), F.col(own)).cast("int")
    copies = F.sequence(F.lit(0), F.col(other) - 1)
    cell = (lambda i: part * F.col("_tn") + i) if p == "s" else (lambda i: i * F.col("_tn") + part)
    salt = F.when(F.col("_sn").isNotNull(), F.transform(copies, cell))
    if not null_safe:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = salt.when(_any_null_key(p, n_keys), F.array(F.pmod(F.col("_place"), F.lit(tasks)).cast("int")))
    return tagged.select(
        *df.columns,
        F.explode(salt.otherwise(F.array(F.lit(0)))).alias(f"_{p}salt"),
        F.coalesce(F.col(other) > 1, F.lit(False)).alias(f"_{p}rep"),
    )


def keyed_pairs(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    align: str = "name",
    null_safe: bool = False,
    columns: Sequence[str] | None = None,
    skew_rows: int | None = SKEW_ROWS,
) -> KeyedPairs:
    """Align the pair, collapse identical rows per side, and full-outer-join on the key.

    columns limits the compared non-key columns (default: all of them).
    Keys holding more than skew_rows rows on a side (by default, more than a
    task's share of them) are split over several tasks on both sides (see
    hot_keys); the pairs produced are exactly those of the plain join. skew_rows=None skips the
    detection, for keys known to be unique or evenly spread.
    """
    s, t = align_pair(source, target, align)
    key_names = [resolve(s, k) for k in parse_column_list(keys)]
    if not key_names:
        raise ValueError("a keyed comparison needs a key list")
    lowered_keys = {k.lower() for k in key_names}
    value_names = [c for c in s.columns if c.lower() not in lowered_keys]
    if columns is not None:
        wanted = [resolve(s, c) for c in columns]
        value_names = [c for c in value_names if c in wanted]
    key_types = [s.schema[k].dataType for k in key_names]
    value_types = [s.schema[v].dataType for v in value_names]
    collapsible = not any(has_map(dt) for dt in key_types + value_types)
    n_keys = len(key_names)

    def narrow(df: DataFrame, p: str) -> DataFrame:
        cols = [F.col(quote(k)).alias(f"_{p}k{i}") for i, k in enumerate(key_names)]
        cols += [F.col(quote(v)).alias(f"_{p}v{j}") for j, v in enumerate(value_names)]
        return df.select(*cols)

    sn, tn = narrow(s, "s"), narrow(t, "t")
    if skew_rows is None:
        hot_schema = T.StructType(
            [T.StructField(f"_hk{i}", dt) for i, dt in enumerate(key_types)]
            + [T.StructField("_sn", T.IntegerType()), T.StructField("_tn", T.IntegerType())]
        )
        hot = source.sparkSession.createDataFrame([], hot_schema)
    else:
        hot = hot_keys(sn, tn, n_keys, null_safe, skew_rows)

    def side(df: DataFrame, p: str) -> DataFrame:
        salted = _salted(df, p, n_keys, hot, null_safe)
        parts = [f"_{p}k{i}" for i in range(n_keys)] + [f"_{p}salt"]
        if not collapsible:
            return salted.withColumn(f"_{p}w", F.lit(1).cast("long"))
        keyed = salted.repartition(*parts)
        return keyed.groupBy(*salted.columns).agg(F.count(F.lit(1)).alias(f"_{p}w"))

    sd, td = side(sn, "s"), side(tn, "t")
    key_cond = [
        (sd[f"_sk{i}"].eqNullSafe(td[f"_tk{i}"]) if null_safe else sd[f"_sk{i}"] == td[f"_tk{i}"])
        for i in range(n_keys)
    ]
    cond = reduce(lambda a, b: a & b, key_cond + [sd["_ssalt"] == td["_tsalt"]])
    j = sd.join(td, cond, "full_outer")
    # A copy that found no partner in its cell is not one-sided: the other side
    # is split, so it has rows of that key, and they pair with another copy.
    spurious = (F.col("_sw").isNotNull() & F.col("_tw").isNull() & F.coalesce(F.col("_srep"), F.lit(False))) | (
        F.col("_tw").isNotNull() & F.col("_sw").isNull() & F.coalesce(F.col("_trep"), F.lit(False))
    )
    frame = j.filter(~spurious).withColumns(
        {
            "_sp": F.col("_sw").isNotNull(),
            "_tp": F.col("_tw").isNotNull(),
            "_w": F.coalesce(F.col("_sw"), F.lit(1)) * F.coalesce(F.col("_tw"), F.lit(1)),
        }
    )
    return KeyedPairs(frame, key_names, key_types, value_names, value_types)


def cell_diff(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    align: str = "name",
    trim: bool = False,
    null_safe: bool = False,
    skew_rows: int | None = SKEW_ROWS,
) -> DataFrame:
    """One row per differing cell: keys, column_name, source_value, target_value, diff_type.

    diff_type is 'changed' for a pair whose values differ, 'source_only' or
    'target_only' for every non-key column of a row whose key is absent on
    the other side (the other value NULL). Values are text (numbers in plain
    digits); with trim, every text column, keys included, is compared and
    shown without outer spaces.
    """
    if trim:
        source, target = align_pair(source, target, align)
        source, target, align = trim_columns(source), trim_columns(target), "name"
    pairs = keyed_pairs(source, target, keys, align, null_safe, skew_rows=skew_rows)
    rule = MatchRule(trim=trim)
    entries = []
    for j, (name, dt) in enumerate(zip(pairs.value_names, pairs.value_types)):
        sv, tv = F.col(f"_sv{j}"), F.col(f"_tv{j}")
        if trim and is_text(dt):
            sv, tv = F.trim(sv), F.trim(tv)
        diff = (
            F.when(~F.col("_tp"), F.lit("source_only"))
            .when(~F.col("_sp"), F.lit("target_only"))
            .when(~pairs.match(j, rule), F.lit("changed"))
        )
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                as_text(sv, dt).alias("source_value"),
                as_text(tv, dt).alias("target_value"),
                diff.alias("diff_type"),
            )
        )
    cells = pairs.frame.select(
        *pairs.key_columns(),
        F.col("_w"),
        F.inline(F.filter(F.array(*entries), lambda e: e["diff_type"].isNotNull())),
    )
    return replicate(cells, "_w").drop("_w")


def match_statistics(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    columns: Sequence[str] | None = None,
    rules: Mapping[str, MatchRule] | None = None,
    default_rule: MatchRule = TRIMMED,
    align: str = "name",
    null_safe: bool = False,
    skew_rows: int | None = SKEW_ROWS,
) -> DataFrame:
    """Per compared column: column_name, total, match_count, mismatch_count, mismatch_pct.

    total counts joined rows (pairs plus one-sided rows), the same for
    every column. A one-sided row mismatches. mismatch_pct is NULL when
    total is 0. One join and one global aggregate for all columns.
    """
    rules = {k.lower(): v for k, v in (rules or {}).items()}
    chosen = list(columns) if columns is not None else None
    pairs = keyed_pairs(source, target, keys, align, null_safe, chosen, skew_rows)
    aggs = [F.sum("_w").alias("_total")]
    for j, name in enumerate(pairs.value_names):
        rule = rules.get(name.lower(), default_rule)
        aggs.append(F.sum(F.when(pairs.match(j, rule), F.col("_w")).otherwise(0)).alias(f"_m{j}"))
    totals = pairs.frame.agg(*aggs)
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("long")
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            total.alias("total"),
            F.coalesce(F.col(f"_m{j}"), F.lit(0)).cast("long").alias("match_count"),
        )
        for j, name in enumerate(pairs.value_names)
    ]
    out = totals.select(F.inline(F.array(*rows)))
    out = out.withColumn("mismatch_count", F.col("total") - F.col("match_count"))
    return out.withColumn(
        "mismatch_pct", F.try_divide(F.col("mismatch_count") * F.lit(100.0), F.col("total"))
    )


def column_compare(source, target, keys, column, rule: MatchRule = TRIMMED, align="name") -> DataFrame:
    """Match statistics of one column: column_name, total, match_count, mismatch_count."""
    stats = match_statistics(source, target, keys, [column], {column: rule}, align=align)
    return stats.select("column_name", "total", "match_count", "mismatch_count")


def compare_substring(source, target, keys, slices: Mapping[str, tuple[int, int]], align="name") -> DataFrame:
    """Compare only a 1-based (start, length) slice of the trimmed text, per column."""
    rules = {c: MatchRule(trim=True, start=p, length=n) for c, (p, n) in slices.items()}
    stats = match_statistics(source, target, keys, list(slices), rules, align=align)
    return stats.select("column_name", "total", "match_count", "mismatch_count")


def compare_tolerance(source, target, keys, tolerances: Mapping[str, float], align="name") -> DataFrame:
    """Numbers within an absolute, inclusive tolerance match; so do equal values and two NULLs."""
    rules = {c: MatchRule(tolerance=tol) for c, tol in tolerances.items()}
    stats = match_statistics(source, target, keys, list(tolerances), rules, align=align)
    return stats.select("column_name", "total", "match_count", "mismatch_count")


def column_match_check(
    source, target, keys, source_name=None, target_name=None, align="name",
    default_rule: MatchRule = TRIMMED,
) -> DataFrame:
    """One verdict: failed_count = mismatched cells over all non-key columns.

    Row counts come from the inputs: a collapsed row stands for several
    rows and may meet several partners, so the pairs cannot give them.
    """
    pairs = keyed_pairs(source, target, keys, align)
    mismatched = reduce(
        lambda a, b: a + b,
        [F.when(pairs.match(j, default_rule), 0).otherwise(1) for j in range(len(pairs.value_names))],
        F.lit(0),
    )
    failed = pairs.frame.agg(F.sum(mismatched * F.col("_w")).alias("failed"))
    src_rows = source.agg(F.count(F.lit(1)).alias("src_rows"))
    tgt_rows = target.agg(F.count(F.lit(1)).alias("tgt_rows"))
    metrics = fold_metrics([failed, src_rows, tgt_rows])
    label = ",".join(parse_column_list(keys))
    v = Verdict("column_match", source_name, target_name, "src_rows", "tgt_rows", "failed", label)
    return verdicts_from_metrics(metrics, [v])


def mismatching_keys(
    source, target, keys, align="name", default_rule: MatchRule = TRIMMED, null_safe=False
) -> tuple[KeyedPairs, DataFrame]:
    """Distinct keys with any mismatching pair or on one side only."""
    pairs = keyed_pairs(source, target, keys, align, null_safe)
    any_mismatch = reduce(
        lambda a, b: a | b,
        [~pairs.match(j, default_rule) for j in range(len(pairs.value_names))],
        ~(F.col("_sp") & F.col("_tp")),
    )
    bad = pairs.frame.filter(any_mismatch).select(*pairs.key_columns()).distinct()
    return pairs, bad


def mismatch_drilldown(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    n: int = 10,
    align: str = "name",
    default_rule: MatchRule = TRIMMED,
) -> DataFrame:
    """Every source and target row of the n smallest mismatching keys, tagged by side.

    The n keys come from a bounded top-n (no global sort) and are broadcast
    into semi-joins, so the broadcast holds at most n rows.
    """
    s, t = align_pair(source, target, align)
    pairs, bad = mismatching_keys(s, t, keys, "name", default_rule)
    names = pairs.key_names
    chosen = F.broadcast(bad.orderBy(*[F.col(quote(k)).asc_nulls_first() for k in names]).limit(n))

    def rows_of(df: DataFrame, side: str) -> DataFrame:
        picked = df.join(chosen, names, "left_semi")
        return picked.select(F.lit(side).alias("side"), *[F.col(quote(c)) for c in df.columns])

    return rows_of(s, "source").unionByName(rows_of(t, "target"))


def mismatch_causes(cells: DataFrame) -> DataFrame:
    """Sort 'changed' cells into likely causes; one row per (column_name, cause).

    The first cause that applies wins: null_vs_value, null_token, whitespace,
    case, unicode_form (equal after NFC composition), format (equal after
    dropping everything but letters and digits), other. Only the changed
    cells reach the Arrow-batched NFC function.
    """
    changed = cells.filter(F.col("diff_type") == "changed")
    s, t = F.col("source_value"), F.col("target_value")

    def token(v: Column) -> Column:
        hit = v == F.lit("")
        for tok in SUBSTRING_TOKENS:
            hit = hit | v.contains(tok)
        return F.coalesce(hit, F.lit(False))

    ts, tt = F.trim(s), F.trim(t)
    letters = r"[^\p{L}\p{N}]"
    cause = (
        F.when(s.isNull() != t.isNull(), F.lit("null_vs_value"))
        .when(token(s) != token(t), F.lit("null_token"))
        .when(ts == tt, F.lit("whitespace"))
        .when(F.lower(ts) == F.lower(tt), F.lit("case"))
        .when(nfc(ts) == nfc(tt), F.lit("unicode_form"))
        .when(F.regexp_replace(s, letters, "") == F.regexp_replace(t, letters, ""), F.lit("format"))
        .otherwise(F.lit("other"))
    )
    return (
        changed.withColumn("cause", cause)
        .groupBy("column_name", "cause")
        .agg(F.count(F.lit(1)).alias("cell_count"))
    )


def shared_pair_measures(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    measures: Mapping[str, tuple[str, MatchRule]],
    null_one_side: Mapping[str, str] | None = None,
    align: str = "name",
) -> DataFrame:
    """Counts over pairs of rows sharing a key: measure, value.

    'shared_pairs' counts the pairs; each named measure counts the pairs
    whose column mismatches under its rule; each null_one_side measure
    counts the pairs where exactly one side of the column is NULL.
    """
    pairs = keyed_pairs(source, target, keys, align)
    shared = F.col("_sp") & F.col("_tp")
    aggs = [F.sum(F.when(shared, F.col("_w")).otherwise(0)).alias("shared_pairs")]
    for label, (column, rule) in measures.items():
        j = pairs.value_index(column)
        aggs.append(F.sum(F.when(shared & ~pairs.match(j, rule), F.col("_w")).otherwise(0)).alias(label))
    for label, column in (null_one_side or {}).items():
        j = pairs.value_index(column)
        one = F.col(f"_sv{j}").isNull() != F.col(f"_tv{j}").isNull()
        aggs.append(F.sum(F.when(shared & one, F.col("_w")).otherwise(0)).alias(label))
    stats = pairs.frame.agg(*aggs)
    labels = ["shared_pairs", *measures, *(null_one_side or {})]
    rows = [
        F.struct(F.lit(n).alias("measure"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("value"))
        for n in labels
    ]
    return stats.select(F.inline(F.array(*rows)))


def cell_diff_summary(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    align: str = "name",
    trim: bool = False,
) -> DataFrame:
    """Per non-key column: how many cells are changed, source_only and target_only.

    The counts cell_diff would give, computed from the weighted pairs in one
    aggregate, without producing the cell rows.
    """
    pairs = keyed_pairs(source, target, keys, align)
    rule = MatchRule(trim=trim)
    one_sided_s = ~F.col("_tp")
    one_sided_t = ~F.col("_sp")
    aggs = [
        F.sum(F.when(one_sided_s, F.col("_w")).otherwise(0)).alias("_so"),
        F.sum(F.when(one_sided_t, F.col("_w")).otherwise(0)).alias("_to"),
    ]
    for j in range(len(pairs.value_names)):
        changed = F.col("_sp") & F.col("_tp") & ~pairs.match(j, rule)
        aggs.append(F.sum(F.when(changed, F.col("_w")).otherwise(0)).alias(f"_c{j}"))
    stats = pairs.frame.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.col(f"_c{j}"), F.lit(0)).cast("long").alias("changed"),
            F.coalesce(F.col("_so"), F.lit(0)).cast("long").alias("source_only"),
            F.coalesce(F.col("_to"), F.lit(0)).cast("long").alias("target_only"),
        )
        for j, name in enumerate(pairs.value_names)
    ]
    return stats.select(F.inline(F.array(*rows)))
