"""Comparisons along an order, such as time, that no key or partition can stall.

Everything here rests on `running`, an aggregate over all rows of a key up to each
row. A window function would bring all rows of a key into one task. `running` cuts
every key into ranges, aggregates each range, and carries the totals of the earlier
ranges into the next one as one extra row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.columns import quote

DISTRIBUTION_RANGES = 64


def running(
    rows: DataFrame, keys: Sequence[str], order: str, ranges: Column, totals: dict[str, str],
    total: Callable[[Column], Column], backward: bool = False, strict: bool = False,
) -> DataFrame:
    """`rows` with running totals per key; `totals` maps new columns to those they add up.

    `total` is an aggregate that merges, such as F.sum, F.min or F.max. It covers
    the rows up to each one by `order`, equal values included; with `strict` it
    ends before the row, and with `backward` it starts from the end. `ranges`
    cuts the rows of a key into parts and never falls as `order` rises. NULL is the
    lowest value.
    """
    along = F.desc if backward else F.asc
    names = [quote(k) for k in keys]
    dealt = rows.withColumns({"_range": ranges, "_carried": F.lit(False)})
    parts = dealt.groupBy(*names, "_range").agg(*(total(F.col(c)).alias(c) for c in totals.values()))
    earlier = Window.partitionBy(*names).orderBy(along("_range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*names, "_range", *(total(F.col(c)).over(earlier).alias(c) for c in totals.values()), F.lit(True).alias("_carried"))
    within = Window.partitionBy(*names, "_range").orderBy(F.desc("_carried"), along(order))
    if strict:
        within = within.rowsBetween(Window.unboundedPreceding, -1)
    every = dealt.unionByName(carried, allowMissingColumns=True)
    found = every.withColumns({name: total(F.col(c)).over(within) for name, c in totals.items()})
    return found.where("NOT _carried").drop("_range", "_carried")


def asof_reconcile(
    history: DataFrame, snapshots: DataFrame, keys: Sequence[str], value: str, time: str, snapshot_time: str,
) -> DataFrame:
    """Snapshots checked against the history they came from.

    Adds source_time, the latest `time` of a history row of the same keys at or
    before `snapshot_time`, and status: 'no_source' without one, 'match' if a
    history row of that time has an equal `value`, else 'differs'. NULL equals
    NULL and NaN equals NaN in values; NULL keys and times match nothing. Every
    snapshot stays, repeated ones too. Keys are cut by day, so one busy key is
    dealt to many tasks.
    """
    known = history.select(*keys, F.col(time).alias("_at"), F.col(value).alias("_value")).dropna(subset=[*keys, "_at"])
    marks = known.select(*keys, "_at", F.col("_at").alias("_known")).distinct()
    points = snapshots.withColumns({"_at": F.col(snapshot_time), "_snapshot": F.lit(True)})
    found = running(
        points.unionByName(marks, allowMissingColumns=True), keys, "_at", F.to_date("_at"), {"source_time": "_known"}, F.max,
    ).where("_snapshot").drop("_at", "_known", "_snapshot")
    entries = known.distinct().select(*(F.col(k).alias(f"_{k}") for k in keys), "_at", "_value", F.lit(True).alias("_equal"))
    same = (F.col("source_time") == F.col("_at")) & F.col(value).eqNullSafe(F.col("_value"))
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    status = F.when(F.col("source_time").isNull(), "no_source").when(F.col("_equal"), "match").otherwise("differs")
    return found.join(entries, same, "left").select(*snapshots.columns, "source_time", status.alias("status"))


def validity_problems(periods: DataFrame, keys: Sequence[str], starts: str, ends: str) -> DataFrame:
    """Overlaps and gaps in the validity periods of each key: problem, starts, ends.

    A period holds from `starts` until just before `ends`, or for ever if that is
    NULL. An overlap is a longest stretch in which two or more periods hold, a
    gap one between the first start and the last end in which none does. Periods
    that touch give neither. Rows without a key or start, and periods that do not
    end after they start, are left out; repeated rows are separate periods.
    """
    valid = periods.dropna(subset=[*keys, starts]).where(F.col(ends).isNull() | (F.col(ends) > F.col(starts)))
    opened = valid.select(*keys, F.col(starts).alias("at"), F.lit(1).alias("change"))
    closed = valid.where(F.col(ends).isNotNull()).select(*keys, F.col(ends).alias("at"), F.lit(-1).alias("change"))
    changes = opened.unionByName(closed).groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change != 0")
    held = running(changes, keys, "at", F.to_date("at"), {"held": "change"}, F.sum)

    def state(count: Column) -> Column:
        return F.when(count == 0, "gap").when(count > 1, "overlap").otherwise("one")

    turns = held.withColumn("problem", state(F.col("held"))).where(F.col("problem") != state(F.col("held") - F.col("change")))
    turns = running(turns, keys, "at", F.to_date("at"), {"ends": "at"}, F.min, backward=True, strict=True)
    found = turns.where("problem = 'overlap' OR problem = 'gap' AND ends IS NOT NULL")
    return found.select(*keys, "problem", F.col("at").alias("starts"), "ends")


def unmatched_within(rows: DataFrame, keys: Sequence[str], delay: Column) -> DataFrame:
    """Rows of (side, keys, time) that no row of the other side matches.

    A 'source' and a 'target' row match if their keys are equal and the target's
    time lies from the source's time to `delay` later, both ends included. NULL
    keys and times match nothing.
    """
    sides = {f"_{side}": F.when(F.col("side") == side, F.col("time")) for side in ("source", "target")}
    day = F.to_date("time")
    found = running(rows.withColumns(sides), keys, "time", day, {"_before": "_source"}, F.max)
    found = running(found, keys, "time", day, {"_after": "_target"}, F.min, backward=True)
    near = F.when(F.col("side") == "source", F.col("_after") <= F.col("time") + delay).otherwise(F.col("time") <= F.col("_before") + delay)
    for k in keys:
        near &= F.col(k).isNotNull()
    return found.where(~F.coalesce(near, F.lit(False))).select(rows.columns)


def distribution_gaps(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the distribution of each numeric column moved, and at which value.

    For each column: source_values and target_values, which count neither NULL nor
    NaN; max_gap, the largest difference between the shares of source and target
    values at or below any value; and at_value, the smallest value that has it.
    Gaps are compared as exact fractions. Without values on a side both are
    NULL; equal distributions have no at_value.
    """
    both = None
    for side, df in (("source", source), ("target", target)):
        each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("double").alias("value")) for c in columns)))
        values = df.select(each.alias("one")).select("one.*").where("value IS NOT NULL AND NOT isnan(value)")
        counts = values.select("column_name", "value", *(F.lit(int(side == s)).alias(s) for s in ("source", "target")))
        both = counts if both is None else both.unionByName(counts)
    counts = both.groupBy("column_name", "value").agg(F.sum("source").alias("source"), F.sum("target").alias("target"))
    # A sketch of the values tells where to cut them into ranges of like size. Sketches
    # are random, so the few cuts are fixed here before several steps rely on them.
    at = F.array(*(F.lit(i / DISTRIBUTION_RANGES) for i in range(1, DISTRIBUTION_RANGES)))
    cuts = counts.groupBy("column_name").agg(
        F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("value"), at).alias("cuts"),
        F.sum("source").alias("source_values"), F.sum("target").alias("target_values"),
    )
    spark = source.sparkSession
    cuts = F.broadcast(spark.createDataFrame(cuts.collect(), cuts.schema))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    placed = counts.join(cuts, "column_name").withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    summed = running(placed, ["column_name"], "value", F.col("part"), {"source_below": "source", "target_below": "target"}, F.sum)
    exact = "decimal(19,0)"
    gap = F.abs(F.col("source_below").cast(exact) * F.col("target_values").cast(exact) - F.col("target_below").cast(exact) * F.col("source_values").cast(exact))
    most = summed.groupBy("column_name").agg(
        F.max("source_values").alias("source_values"), F.max("target_values").alias("target_values"),
        F.max(F.struct(gap.alias("gap"), (-F.col("value")).alias("less"))).alias("most"),
    )
    share = F.col("most.gap").cast("double") / (F.col("source_values").cast("double") * F.col("target_values"))
    filled = (F.col("source_values") > 0) & (F.col("target_values") > 0)
    return names.join(most, "column_name", "left").select(
        "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("source_values", "target_values")),
        F.when(filled, share).alias("max_gap"), F.when(filled & (F.col("most.gap") > 0), 0 - F.col("most.less")).alias("at_value"),
    )
