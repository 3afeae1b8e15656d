"""Finding which columns refer to which, across many tables at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.columns import quote

INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def discover_references(tables: dict[str, DataFrame], most_missing: float = 0.01) -> DataFrame:
    """Ordered pairs of columns of which the second holds nearly all values of the first.

    Returns table_name, column_name, ref_table, ref_column, value_count (distinct
    values of the first column) and missing_count (those that the second lacks),
    for pairs that miss at most the share `most_missing`. Integer columns of any
    width compare by value, text columns exactly, and an integer never equals
    text; other columns and NULLs are left out.

    Each table is read once. Every distinct value is mapped to the set of columns
    that hold it, and equal sets are counted together. All pairs follow from these
    counts, whose number hangs on the columns, not on the rows.
    """
    columns, parts = [], []
    for name, df in tables.items():
        found = []
        for field in df.schema:
            if isinstance(field.dataType, (*INTEGERS, T.StringType)):
                kind = "text:" if isinstance(field.dataType, T.StringType) else "number:"
                value = F.concat(F.lit(kind), F.col(quote(field.name)).cast("string"))
                found.append(F.struct(F.lit(len(columns)).alias("column"), value.alias("value")))
                columns.append((len(columns), name, field.name))
        if found:
            parts.append(df.select(F.explode(F.array(*found)).alias("one")).select("one.*").where("value IS NOT NULL").distinct())
    holders = reduce(DataFrame.unionByName, parts).groupBy("value").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    counts = holders.groupBy("columns").agg(F.count("*").alias("values"))
    pairs = counts.select("columns", "values", F.explode("columns").alias("one")).select("one", F.explode("columns").alias("other"), "values")
    shared = pairs.groupBy("one", "other").agg(F.sum("values").alias("shared"))
    totals = shared.where("one = other").select("one", F.col("shared").alias("value_count"))
    missing = F.col("value_count") - F.col("shared")
    near = shared.where("one != other").join(totals, "one").where(missing <= F.col("value_count") * F.lit(most_missing))
    names = next(iter(tables.values())).sparkSession.createDataFrame(columns, "id int, table string, column string")
    first = names.toDF("one", "table_name", "column_name")
    second = names.toDF("other", "ref_table", "ref_column")
    return near.join(F.broadcast(first), "one").join(F.broadcast(second), "other").select(
        "table_name", "column_name", "ref_table", "ref_column", "value_count", missing.alias("missing_count")
    )
