"""Null-like predicates, chosen by column type.

A value is null-like when it is NULL. Floating columns also count NaN. Text
columns also count '' and, by default, any value that contains one of the
tokens below as a case-sensitive substring; with rule='exact' only whole
values equal to a token count. Other types (integers, booleans, dates,
structs, arrays, maps) count NULL only, so no check fails on a column's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import quote, resolve

# Tokens that mark a text value as null-like when the value contains them.
SUBSTRING_TOKENS = ("None", "NULL", "Null")
# Whole values that are null-like under the exact rule.
EXACT_TOKENS = ("", "None", "NULL", "Null")


def null_like_expr(
    column: Column,
    data_type: T.DataType,
    rule: str = "substring",
    tokens: Sequence[str] | None = None,
) -> Column:
    """Boolean Column, never NULL, true where the value is null-like."""
    if rule not in ("substring", "exact"):
        raise ValueError(f"unknown null rule {rule!r}")
    cond = column.isNull()
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        cond = cond | F.isnan(column)
    elif isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        if rule == "substring":
            toks = SUBSTRING_TOKENS if tokens is None else tuple(tokens)
            cond = cond | (column == F.lit(""))
            for tok in toks:
                cond = cond | column.contains(tok)
        else:
            toks = EXACT_TOKENS if tokens is None else tuple(tokens)
            cond = cond | column.isin(list(toks))
    return F.coalesce(cond, F.lit(False))


def null_like(
    df: DataFrame, name: str, rule: str = "substring", tokens: Sequence[str] | None = None
) -> Column:
    """null_like_expr for the df column called `name` (case-insensitive)."""
    real = resolve(df, name)
    return null_like_expr(F.col(quote(real)), df.schema[real].dataType, rule, tokens)


def sql_null_expr(column: Column, data_type: T.DataType) -> Column:
    """SQL NULL, plus NaN for floating columns."""
    cond = column.isNull()
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        cond = cond | F.isnan(column)
    return F.coalesce(cond, F.lit(False))
