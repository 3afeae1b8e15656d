"""Jobs comparing orders with a delivered copy: did the table arrive intact, how did it drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.nulls import null_like
from reckon.functions.values import MatchRule
from reckon.operators import cells, checks
from reckon.operators.prepare import align_pair

KEY = "o_orderkey"


def arrival_check(source: DataFrame, target: DataFrame, source_name: str, target_name: str) -> DataFrame:
    """Count, missing keys, extra keys and whole-row comparison, in one job."""
    return checks.validate_pair(
        source, target,
        [checks.COUNT, checks.ONLY_SOURCE, checks.ONLY_TARGET, checks.DATA_COMPARE],
        KEY, source_name=source_name, target_name=target_name,
    )


def drift_report(source: DataFrame, target: DataFrame) -> DataFrame:
    """How a copy of orders drifted: changed prices and priorities, null-like values, bag differences."""
    pair = cells.shared_pair_measures(
        source, target, KEY,
        {
            "price_differs": ("o_totalprice", MatchRule()),
            "price_differs_over_half": ("o_totalprice", MatchRule(tolerance=0.5)),
            "priority_differs": ("o_orderpriority", MatchRule()),
            "priority_differs_trimmed": ("o_orderpriority", MatchRule(trim=True)),
            "priority_first_char_differs": ("o_orderpriority", MatchRule(trim=True, start=1, length=1)),
        },
        {"priority_null_one_side": "o_orderpriority"},
    )
    counts = target.agg(
        F.count_if(null_like(target, "o_orderpriority")).alias("s"),
        F.count_if(null_like(target, "o_orderpriority", rule="exact")).alias("e"),
    )
    nulls = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("null_like_priority").alias("measure"), F.col("s").cast("long").alias("value")),
                F.struct(F.lit("null_like_priority_exact").alias("measure"), F.col("e").cast("long").alias("value")),
            )
        )
    )
    diff = checks.signed_row_counts(*align_pair(source, target)).agg(
        F.coalesce(F.sum(F.greatest(F.col("_d"), F.lit(0))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.greatest(-F.col("_d"), F.lit(0))), F.lit(0)).alias("t"),
    )
    bags = diff.select(
        F.inline(
            F.array(
                F.struct(F.lit("source_minus_target").alias("measure"), F.col("s").cast("long").alias("value")),
                F.struct(F.lit("target_minus_source").alias("measure"), F.col("t").cast("long").alias("value")),
            )
        )
    )
    return pair.unionByName(nulls).unionByName(bags)
