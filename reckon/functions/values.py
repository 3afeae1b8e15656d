"""Value rules shared by every comparison: common types, text form, matching.

Numbers compare by value across widths (an int and a bigint, a decimal(10,0)
and a bigint). Values whose types cannot be widened compare as text, with
numbers written in plain digits. Maps compare by their sorted entries, so
entry order does not matter. Two NULLs match, one NULL does not, and NaN
matches NaN (Spark's null-safe equality already treats NaN as equal to NaN
and -0.0 as equal to 0.0).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL_DIGITS = {
    T.ByteType: 3,
    T.ShortType: 5,
    T.IntegerType: 10,
    T.LongType: 20,
}
_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def is_text(dt: T.DataType) -> bool:
    """True for string, varchar and char types."""
    return isinstance(dt, TEXT_TYPES)


def is_floating(dt: T.DataType) -> bool:
    """True for float and double."""
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_integral(dt: T.DataType) -> bool:
    """True for byte, short, int and bigint."""
    return type(dt) in _INTEGRAL_DIGITS


def is_numeric(dt: T.DataType) -> bool:
    """True for every numeric type."""
    return isinstance(dt, T.NumericType)


def _as_decimal(dt: T.DataType) -> tuple[int, int]:
    if isinstance(dt, T.DecimalType):
        return dt.precision, dt.scale
    return _INTEGRAL_DIGITS[type(dt)], 0


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type both sides are compared in; None means compare as text."""
    if a == b:
        return a
    if is_text(a) and is_text(b):
        return T.StringType()
    if is_numeric(a) and is_numeric(b):
        if is_floating(a) or is_floating(b):
            return T.DoubleType()
        if is_integral(a) and is_integral(b):
            order = max(_INTEGRAL_ORDER.index(type(a)), _INTEGRAL_ORDER.index(type(b)))
            return _INTEGRAL_ORDER[order]()
        pa, sa = _as_decimal(a)
        pb, sb = _as_decimal(b)
        scale = max(sa, sb)
        digits = max(pa - sa, pb - sb)
        return T.DecimalType(min(38, digits + scale), scale)
    return None


def as_text(column: Column, dt: T.DataType) -> Column:
    """A column's value as text; numbers in plain digits, nested values as JSON."""
    if is_text(dt):
        return column
    if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(column)
    return column.cast("string")


def has_map(dt: T.DataType) -> bool:
    """True when a map or a variant occurs anywhere in the type.

    Both are rejected by grouping and set operations, so comparisons use a
    normal form of them (see comparable).
    """
    if isinstance(dt, (T.MapType, T.VariantType)):
        return True
    if isinstance(dt, T.StructType):
        return any(has_map(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return has_map(dt.elementType)
    return False


def comparable(column: Column, dt: T.DataType) -> Column:
    """A form of the column that grouping, set operations and equality accept.

    Maps, at any depth, are turned into their entries sorted by key, so
    equal maps with a different entry order compare equal; variants are
    compared as their JSON text. Other types pass unchanged.
    """
    if not has_map(dt):
        return column
    if isinstance(dt, T.VariantType):
        return F.to_json(column)
    if isinstance(dt, T.MapType):
        values = F.transform_values(column, lambda _, v: comparable(v, dt.valueType))
        return F.array_sort(F.map_entries(values))
    if isinstance(dt, T.ArrayType):
        return F.transform(column, lambda x: comparable(x, dt.elementType))
    fields = [comparable(column.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]
    return F.when(column.isNull(), F.lit(None)).otherwise(F.struct(*fields))


@dataclass(frozen=True)
class MatchRule:
    """How one column's source and target values are judged equal.

    trim: remove outer spaces from text first.
    start, length: compare only this 1-based slice of the (trimmed) text.
    tolerance: numbers within this absolute, inclusive distance match.
    nulls_equal: whether two NULLs match (they do by default).
    """

    trim: bool = False
    start: int | None = None
    length: int | None = None
    tolerance: float | None = None
    nulls_equal: bool = True


def cells_match(s: Column, t: Column, dt: T.DataType, rule: MatchRule = MatchRule()) -> Column:
    """Boolean Column, never NULL: do the two values match under `rule`?"""
    both_null = s.isNull() & t.isNull()
    if is_text(dt):
        if rule.trim or rule.start is not None:
            s, t = F.trim(s), F.trim(t)
        if rule.start is not None:
            length = rule.length if rule.length is not None else 2**31 - 1
            s = F.substring(s, rule.start, length)
            t = F.substring(t, rule.start, length)
    s, t = comparable(s, dt), comparable(t, dt)
    same = s.eqNullSafe(t)
    if not rule.nulls_equal:
        same = same & ~both_null
    if rule.tolerance is not None and is_numeric(dt):
        within = F.abs(s - t) <= F.lit(rule.tolerance)
        same = same | F.coalesce(within, F.lit(False))
    return F.coalesce(same, F.lit(False))
