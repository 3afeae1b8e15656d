"""Flattening nested data into flat rows that can be compared.

A struct column is removed and its fields are appended at the end, in field
order, named parent_field. An array column is replaced in place by one row
per element; an empty or NULL array keeps one row with NULL. Maps stay as
they are. The schema walk happens on the driver over metadata only; the data
work is narrow projections and generators, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import quote, resolve


def _check_new_names(existing: list[str], new: list[str]) -> None:
    taken = {c.lower() for c in existing}
    for n in new:
        if n.lower() in taken:
            raise ValueError(f"flattening would create {n!r}, which already exists")
        taken.add(n.lower())


def expand_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace struct column `name` by its fields, appended at the end as name_field."""
    real = resolve(df, name)
    dt = df.schema[real].dataType
    if not isinstance(dt, T.StructType):
        raise ValueError(f"{real!r} is not a struct column")
    rest = [c for c in df.columns if c != real]
    new = [f"{real}_{f.name}" for f in dt.fields]
    _check_new_names(rest, new)
    parent = F.col(quote(real))
    return df.select(
        *[F.col(quote(c)) for c in rest],
        *[parent.getField(f.name).alias(n) for f, n in zip(dt.fields, new)],
    )


def explode_array(df: DataFrame, name: str) -> DataFrame:
    """Replace array column `name` in place by one row per element (empty/NULL: one NULL row)."""
    real = resolve(df, name)
    if not isinstance(df.schema[real].dataType, T.ArrayType):
        raise ValueError(f"{real!r} is not an array column")
    return df.select(
        *[
            F.explode_outer(F.col(quote(c))).alias(c) if c == real else F.col(quote(c))
            for c in df.columns
        ]
    )


def flatten_struct(df: DataFrame) -> DataFrame:
    """Expand every top-level struct column, left to right, one level deep."""
    for f in [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]:
        df = expand_struct(df, f.name)
    return df


def flatten_array(df: DataFrame, name: str) -> DataFrame:
    """One row per element of one array column, in place and under the same name."""
    return explode_array(df, name)


def flatten_nested(df: DataFrame) -> DataFrame:
    """Repeat on the leftmost struct or array column until none is left.

    Sibling arrays multiply: a row with arrays of 2 and 3 elements gives 6
    rows. A generated name that equals an existing column raises.
    """
    while True:
        nested = [
            f for f in df.schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType))
        ]
        if not nested:
            return df
        first = nested[0]
        if isinstance(first.dataType, T.StructType):
            df = expand_struct(df, first.name)
        else:
            df = explode_array(df, first.name)
