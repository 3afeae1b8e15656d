"""Reshaping a dataset before it is checked.

Trimming, renaming by position, lining up by name, reshaping with SQL, and
bringing both sides of a pair to common column types. All are narrow
projections: they add no shuffle and keep filters and column pruning free to
reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.columns import quote, resolve
from reckon.functions.values import as_text, common_type, is_text


def trim_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip outer spaces (U+0020) from text columns; other types stay as they are."""
    chosen = {c.lower() for c in columns} if columns is not None else None
    updates = {
        f.name: F.trim(F.col(quote(f.name)))
        for f in df.schema.fields
        if is_text(f.dataType) and (chosen is None or f.name.lower() in chosen)
    }
    return df.withColumns(updates) if updates else df


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give df the given column names by position; the counts must agree."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"cannot rename {len(df.columns)} columns by position to {len(names)} names"
        )
    return df.toDF(*names)


def project_rename(source: DataFrame, target: DataFrame) -> DataFrame:
    """The target with the source's column names, matched by position."""
    return rename_by_position(target, source.columns)


def _check_case_unique(df: DataFrame, side: str) -> None:
    seen: dict[str, str] = {}
    for c in df.columns:
        if c.lower() in seen:
            raise ValueError(f"{side} columns {seen[c.lower()]!r} and {c!r} differ only in case")
        seen[c.lower()] = c


def align_by_name(source: DataFrame, target: DataFrame) -> DataFrame:
    """The target's columns renamed to the source's spelling and put in its order.

    Names match case-insensitively. A column without a partner on the other
    side, or two columns of one side that differ only in case, raise.
    """
    _check_case_unique(source, "source")
    _check_case_unique(target, "target")
    by_lower = {c.lower(): c for c in target.columns}
    missing = [c for c in source.columns if c.lower() not in by_lower]
    extra = sorted(set(by_lower) - {c.lower() for c in source.columns})
    if missing or extra:
        raise ValueError(
            f"columns without a partner: source only {missing}, target only {extra}"
        )
    return target.select(
        *[F.col(quote(by_lower[c.lower()])).alias(c) for c in source.columns]
    )


def align(source: DataFrame, target: DataFrame, by: str = "name") -> DataFrame:
    """Line the target up with the source, by 'name' or by 'position'."""
    if by == "name":
        return align_by_name(source, target)
    if by == "position":
        return project_rename(source, target)
    raise ValueError(f"unknown alignment {by!r}")


def harmonize(
    source: DataFrame, target: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Cast same-named columns of both sides to the type they are compared in.

    Numbers widen to a common numeric type; other differing types become
    text (numbers in plain digits). Only `columns` (default: all source
    columns) are touched; both sides must carry them.
    """
    names = list(columns) if columns is not None else list(source.columns)
    s_updates, t_updates = {}, {}
    for name in names:
        s_name, t_name = resolve(source, name), resolve(target, name)
        s_type = source.schema[s_name].dataType
        t_type = target.schema[t_name].dataType
        if s_type == t_type:
            continue
        common = common_type(s_type, t_type)
        if common is None:
            s_updates[s_name] = as_text(F.col(quote(s_name)), s_type)
            t_updates[t_name] = as_text(F.col(quote(t_name)), t_type)
        else:
            if s_type != common:
                s_updates[s_name] = F.col(quote(s_name)).cast(common)
            if t_type != common:
                t_updates[t_name] = F.col(quote(t_name)).cast(common)
    if s_updates:
        source = source.withColumns(s_updates)
    if t_updates:
        target = target.withColumns(t_updates)
    return source, target


def align_pair(
    source: DataFrame, target: DataFrame, by: str = "name"
) -> tuple[DataFrame, DataFrame]:
    """Align the target with the source, then bring both to common types."""
    target = align(source, target, by)
    return harmonize(source, target)


def transform_sql(
    spark: SparkSession, df: DataFrame, sql_text: str, view_name: str = "src"
) -> DataFrame:
    """Reshape a dataset with Spark SQL that reads it under `view_name`.

    The query is analysed immediately, so later re-registrations of the
    same view name do not affect the returned DataFrame. Filters in the
    query still push down to the dataset's scan.
    """
    df.createOrReplaceTempView(view_name)
    return spark.sql(sql_text)
