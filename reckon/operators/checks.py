"""The seven pair checks, and a runner that fuses any subset of them.

Check            failed_count                                       sides
count_check      |source rows - target rows|                        both
duplicate_check  distinct key values on two or more target rows     target
uniqueness_check per column: distinct values on two or more rows     target
null_value_check per column: null-like target rows                  target
records_present_only_in_source  distinct source keys absent from the target
records_present_only_in_target  distinct target keys absent from the source
data_compare     sum over distinct whole rows of |source copies - target copies|

All checks reduce their input with partial (map-side) aggregation before
anything is shuffled: key checks shuffle one row per key and side, the
uniqueness check one row per distinct value, the row comparison one row per
distinct whole row. A hot key or a heavily repeated row therefore costs no
more shuffle than any other. Every number lands in one folded metrics row,
so all requested checks of a pair are one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.columns import joined_names, parse_column_list, quote, resolve
from reckon.functions.nulls import null_like
from reckon.functions.values import comparable
from reckon.operators.prepare import align_pair, harmonize, trim_columns
from reckon.operators.verdicts import Verdict, fold_metrics, verdicts_from_metrics

COUNT = "count_check"
DUPLICATE = "duplicate_check"
NULLS = "null_value_check"
UNIQUE = "uniqueness_check"
ONLY_SOURCE = "records_present_only_in_source"
ONLY_TARGET = "records_present_only_in_target"
DATA_COMPARE = "data_compare"

CHECK_NAMES = (COUNT, DUPLICATE, NULLS, UNIQUE, ONLY_SOURCE, ONLY_TARGET, DATA_COMPARE)
# Checks that need a key list, and checks that read the target alone.
KEYED_CHECKS = (DUPLICATE, ONLY_SOURCE, ONLY_TARGET, DATA_COMPARE)
TARGET_ONLY_CHECKS = (DUPLICATE, NULLS, UNIQUE)


def normalize_check(name: str) -> str:
    """Trim and lower-case a check name; raise on an unknown one."""
    norm = (name or "").strip().lower()
    if norm not in CHECK_NAMES:
        raise ValueError(f"unknown check {name!r}; known checks: {', '.join(CHECK_NAMES)}")
    return norm


def _as_list(value: str | Sequence[str] | None) -> list[str]:
    return parse_column_list(value)


def key_counts(
    df: DataFrame, keys: Sequence[str], prefix: str, flags: Mapping[str, Column] | None = None
) -> DataFrame:
    """Rows per key value, keys renamed to {prefix}0.., count to {prefix}n.

    For each of `flags`, a column of its name counts the key's rows where it holds.
    """
    cols = [F.col(quote(resolve(df, k))).alias(f"{prefix}{i}") for i, k in enumerate(keys)]
    flagged = [F.count_if(flag).alias(name) for name, flag in (flags or {}).items()]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(f"{prefix}n"), *flagged)


def key_join_condition(s: DataFrame, t: DataFrame, n_keys: int, null_safe: bool) -> Column:
    """Equality (or null-safe equality) of every key part of two key-count frames."""
    parts = []
    for i in range(n_keys):
        left, right = s[f"_s{i}"], t[f"_t{i}"]
        parts.append(left.eqNullSafe(right) if null_safe else left == right)
    return reduce(lambda a, b: a & b, parts)


def joined_key_counts(
    source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False,
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Full outer join of per-key row counts: _s0.., _sn, _t0.., _tn.

    `flags` are conditions on target rows, counted per key under their names.

    Each side is first reduced to one row per key value, so the join sees
    each key at most once per side however skewed the data is. With plain
    equality a NULL key (part) never matches; with null_safe it matches a
    NULL on the other side.
    """
    s_keys = source.select(*[F.col(quote(resolve(source, k))) for k in keys])
    t_keys = target.select(
        *[F.col(quote(resolve(target, k))) for k in keys], *[flag.alias(name) for name, flag in (flags or {}).items()]
    )
    s_keys, t_keys = harmonize(s_keys, t_keys, keys)
    s = key_counts(s_keys, keys, "_s")
    t = key_counts(t_keys, keys, "_t", {name: F.col(name) for name in flags or {}})
    return s.join(t, key_join_condition(s, t, len(keys), null_safe), "full_outer")


def key_metrics(
    source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False,
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Row counts, repeated target keys, one-sided keys and flagged target rows in one aggregate."""
    j = joined_key_counts(source, target, keys, null_safe, flags)
    return j.agg(
        F.sum("_sn").alias("src_rows"),
        F.sum("_tn").alias("tgt_rows"),
        F.count_if(F.col("_tn") > 1).alias("dup_keys"),
        F.count_if(F.col("_tn").isNull()).alias("only_src"),
        F.count_if(F.col("_sn").isNull()).alias("only_tgt"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in flags or {}],
    )


def target_key_metrics(
    target: DataFrame, keys: Sequence[str], flags: Mapping[str, Column] | None = None
) -> DataFrame:
    """Target row count, repeated keys and flagged rows, from one keyed aggregate."""
    t = key_counts(target, keys, "_t", flags)
    return t.agg(
        F.sum("_tn").alias("tgt_rows"), F.count_if(F.col("_tn") > 1).alias("dup_keys"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in flags or {}],
    )


def signed_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct whole row: _d = source copies - target copies, _sc, _tc.

    Both sides must already be aligned and harmonized. Columns are renamed
    to _c0.. so user names never clash with the helper columns. Grouping
    normalizes NaN and -0.0, so NaN equals NaN and -0.0 equals 0.0.
    """
    def tagged(df: DataFrame, weight: int) -> DataFrame:
        cols = [
            comparable(F.col(quote(f.name)), f.dataType).alias(f"_c{i}")
            for i, f in enumerate(df.schema.fields)
        ]
        return df.select(*cols, F.lit(weight).alias("_w"))

    signed = tagged(source, 1).unionByName(tagged(target, -1))
    groups = [c for c in signed.columns if c != "_w"]
    return signed.groupBy(*groups).agg(
        F.sum("_w").alias("_d"),
        F.count_if(F.col("_w") == 1).alias("_sc"),
        F.count_if(F.col("_w") == -1).alias("_tc"),
    )


def row_diff_metrics(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts of both sides and the bag difference size, in one aggregate."""
    g = signed_row_counts(source, target)
    return g.agg(
        F.sum(F.abs("_d")).alias("diff_rows"),
        F.sum("_sc").alias("src_rows"),
        F.sum("_tc").alias("tgt_rows"),
    )


def target_column_metrics(target: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Target row count and the count of rows where each flag holds, in one scan."""
    return target.agg(
        F.count(F.lit(1)).alias("tgt_rows"), *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    )


def repeated_value_counts(target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per listed column, each value's row count: _g (column index), _v0.., _n.

    One scan and one shuffle for all columns (grouping sets); partial
    aggregation collapses a hot value before the shuffle. NULLs of a column
    form one group.
    """
    cols = [
        comparable(F.col(quote(resolve(target, c))), target.schema[resolve(target, c)].dataType)
        .alias(f"_v{i}")
        for i, c in enumerate(columns)
    ]
    t = target.select(*cols)
    names = [f"_v{i}" for i in range(len(columns))]
    if len(columns) == 1:
        return t.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).withColumn("_g", F.lit(0))
    g = t.groupingSets([[n] for n in names], *names).agg(
        F.count(F.lit(1)).alias("_n"), *[F.grouping(n).alias(f"_gr{i}") for i, n in enumerate(names)]
    )
    which = reduce(
        lambda acc, i: F.when(F.col(f"_gr{i}") == 0, F.lit(i)).otherwise(acc),
        range(len(names)),
        F.lit(None).cast("int"),
    )
    return g.withColumn("_g", which).drop(*[f"_gr{i}" for i in range(len(names))])


def uniqueness_metrics(target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per listed column, the number of values on two or more rows."""
    g = repeated_value_counts(target, columns).filter(F.col("_n") > 1)
    return g.agg(
        *[F.count_if(F.col("_g") == i).alias(f"uniq_{i}") for i in range(len(columns))]
    )


def _dedupe(names: Sequence[str]) -> list[str]:
    out: list[str] = []
    for n in names:
        if n not in out:
            out.append(n)
    return out


def validate_pair(
    source: DataFrame | None,
    target: DataFrame,
    checks: Sequence[str],
    keys: str | Sequence[str] | None = None,
    null_columns: str | Sequence[str] | None = None,
    unique_columns: str | Sequence[str] | None = None,
    source_name: str | None = None,
    target_name: str | None = None,
    align: str = "name",
    null_rule: str = "substring",
    null_tokens: Sequence[str] | None = None,
    null_safe_keys: bool = False,
    compare_trimmed: bool = False,
    compare_check_type: str | None = None,
) -> DataFrame:
    """Run a set of checks on one pair and return their verdict rows, lazily.

    Duplicate, uniqueness and null checks read the target only. The key
    list names the pair's key (case-insensitive); it also labels pair
    verdicts. data_compare aligns columns by `align` ('name' or
    'position'); with compare_trimmed text is trimmed on both sides first.

    The target is read once for all checks on keys, null-like values and the
    uniqueness of the key column, once for the uniqueness of other columns,
    and once for data_compare.
    """
    wanted = _dedupe([normalize_check(c) for c in checks])
    key_list = _as_list(keys)
    null_list = _dedupe(_as_list(null_columns))
    unique_list = _dedupe(_as_list(unique_columns))
    key_label = joined_names(key_list)
    needs_source = any(c not in TARGET_ONLY_CHECKS for c in wanted)
    if needs_source and source is None:
        raise ValueError("these checks need a source dataset")
    for c in wanted:
        if c in KEYED_CHECKS and c != DATA_COMPARE and not key_list:
            raise ValueError(f"{c} needs a key list")
    if NULLS in wanted and not null_list:
        raise ValueError("null_value_check needs a null column list")
    if UNIQUE in wanted and not unique_list:
        raise ValueError("uniqueness_check needs a unique column list")

    parts: list[DataFrame] = []
    have: set[str] = set()
    flags = {}
    if NULLS in wanted:
        flags = {f"null_{i}": null_like(target, c, null_rule, null_tokens) for i, c in enumerate(null_list)}
    unique_metric = {c: f"uniq_{i}" for i, c in enumerate(unique_list)}
    if ONLY_SOURCE in wanted or ONLY_TARGET in wanted:
        parts.append(key_metrics(source, target, key_list, null_safe_keys, flags))
        have |= {"src_rows", "tgt_rows", "dup_keys", "only_src", "only_tgt", *flags}
        as_is = all(source.schema[resolve(source, k)].dataType == target.schema[resolve(target, k)].dataType for k in key_list)
    elif DUPLICATE in wanted:
        parts.append(target_key_metrics(target, key_list, flags))
        have |= {"tgt_rows", "dup_keys", *flags}
        as_is = True
    if "dup_keys" in have and as_is and len(key_list) == 1 and key_list[0] in unique_list:
        other = [c for c in unique_list if c != key_list[0]]
        unique_metric = {key_list[0]: "dup_keys"} | {c: f"uniq_{i}" for i, c in enumerate(other)}
    if DATA_COMPARE in wanted:
        s, t = align_pair(source, target, align)
        if compare_trimmed:
            s, t = trim_columns(s), trim_columns(t)
        parts.append(row_diff_metrics(s, t))
        have |= {"src_rows", "tgt_rows", "diff_rows"}
    if not have.issuperset({"tgt_rows", *flags}):
        parts.append(target_column_metrics(target, flags))
        have.add("tgt_rows")
    counted_alone = [c for c in unique_list if unique_metric[c] != "dup_keys"]
    if UNIQUE in wanted and counted_alone:
        parts.append(uniqueness_metrics(target, counted_alone))
    if COUNT in wanted and "src_rows" not in have:
        parts.append(source.agg(F.count(F.lit(1)).alias("src_rows")))
        have.add("src_rows")

    verdicts: list[Verdict] = []
    for c in wanted:
        if c == COUNT:
            verdicts.append(Verdict(c, source_name, target_name, "src_rows", "tgt_rows", "count_diff", key_label))
        elif c == DUPLICATE:
            verdicts.append(Verdict(c, None, target_name, None, "tgt_rows", "dup_keys", key_label))
        elif c == UNIQUE:
            verdicts += [
                Verdict(c, None, target_name, None, "tgt_rows", unique_metric[col], col)
                for col in unique_list
            ]
        elif c == NULLS:
            verdicts += [
                Verdict(c, None, target_name, None, "tgt_rows", f"null_{i}", col)
                for i, col in enumerate(null_list)
            ]
        elif c == ONLY_SOURCE:
            verdicts.append(Verdict(c, source_name, target_name, "src_rows", "tgt_rows", "only_src", key_label))
        elif c == ONLY_TARGET:
            verdicts.append(Verdict(c, source_name, target_name, "src_rows", "tgt_rows", "only_tgt", key_label))
        elif c == DATA_COMPARE:
            verdicts.append(
                Verdict(compare_check_type or c, source_name, target_name, "src_rows", "tgt_rows", "diff_rows", key_label)
            )

    metrics = fold_metrics(parts)
    if COUNT in wanted:
        metrics = metrics.withColumn(
            "count_diff",
            F.abs(F.coalesce(F.col("src_rows"), F.lit(0)) - F.coalesce(F.col("tgt_rows"), F.lit(0))),
        )
    return verdicts_from_metrics(metrics, verdicts)


def count_check(source, target, keys=None, source_name=None, target_name=None) -> DataFrame:
    """Row counts of both sides; failed_count is their absolute difference."""
    return validate_pair(source, target, [COUNT], keys, source_name=source_name, target_name=target_name)


def duplicate_check(target, keys, target_name=None) -> DataFrame:
    """failed_count: distinct key values on two or more target rows."""
    return validate_pair(None, target, [DUPLICATE], keys, target_name=target_name)


def uniqueness_check(target, columns, target_name=None) -> DataFrame:
    """Per column: distinct values on two or more rows (NULLs form one value)."""
    return validate_pair(None, target, [UNIQUE], unique_columns=columns, target_name=target_name)


def null_value_check(target, columns, target_name=None, rule="substring", tokens=None) -> DataFrame:
    """Per column: null-like rows, by the type-aware rule of reckon.functions.nulls."""
    return validate_pair(
        None, target, [NULLS], null_columns=columns, target_name=target_name,
        null_rule=rule, null_tokens=tokens,
    )


def records_only_in_source(source, target, keys, source_name=None, target_name=None, null_safe_keys=False) -> DataFrame:
    """Distinct source key values with no equal key in the target."""
    return validate_pair(
        source, target, [ONLY_SOURCE], keys, source_name=source_name,
        target_name=target_name, null_safe_keys=null_safe_keys,
    )


def records_only_in_target(source, target, keys, source_name=None, target_name=None, null_safe_keys=False) -> DataFrame:
    """Distinct target key values with no equal key in the source."""
    return validate_pair(
        source, target, [ONLY_TARGET], keys, source_name=source_name,
        target_name=target_name, null_safe_keys=null_safe_keys,
    )


def data_compare(
    source, target, keys=None, source_name=None, target_name=None, align="name",
    trimmed=False, check_type=None,
) -> DataFrame:
    """Whole-row bag comparison; failed_count = rows present more often on one side."""
    return validate_pair(
        source, target, [DATA_COMPARE], keys, source_name=source_name,
        target_name=target_name, align=align, compare_trimmed=trimmed,
        compare_check_type=check_type,
    )
