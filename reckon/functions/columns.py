"""Column names: parsing user lists and resolving them case-insensitively."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Plan cells holding any of these mean "not set".
UNSET_MARKERS = ("", "na")


def is_unset(value: str | None) -> bool:
    """True for NULL, '' or 'NA' (any case, outer spaces ignored)."""
    return value is None or value.strip().lower() in UNSET_MARKERS


def parse_column_list(value: str | Sequence[str] | None) -> list[str]:
    """Split a comma-separated list into trimmed, lower-cased names.

    NULL, '' and 'NA' give an empty list; empty items are dropped.
    """
    if value is None:
        return []
    items = value.split(",") if isinstance(value, str) else list(value)
    names = []
    for item in items:
        if item is None or is_unset(item):
            continue
        names.append(item.strip().lower())
    return names


def quote(name: str) -> str:
    """Back-quote a column name so dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | None) -> str:
    """A Spark SQL string literal (or NULL) for a value, quotes and backslashes escaped."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve(df: DataFrame, name: str) -> str:
    """The df column whose name equals `name` case-insensitively."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    if len(matches) > 1:
        raise ValueError(f"column {name!r} is ambiguous: {matches}")
    return matches[0]


def resolve_all(df: DataFrame, names: Iterable[str]) -> list[str]:
    """resolve for several names."""
    return [resolve(df, n) for n in names]


def joined_names(names: Sequence[str]) -> str:
    """The key list as it appears in verdicts: lower-case, comma-joined."""
    return ",".join(n.lower() for n in names)
