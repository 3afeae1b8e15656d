"""Texts a few edits apart, and records that such texts show to be the same.

Not all pairs are compared. A text is cut into k + 3 parts of equal length. Each
of k edits changes one part at most, so three parts stand unchanged in the other
text, moved by no more characters than parts were left out before them. Texts
meet where they share the length and three parts. Half a text is seldom shared
by chance, so the groups that meet stay small. Texts of few characters have
parts too short for that; they meet on what is left after up to k deletions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.columns import parse_column_list, quote, resolve
from reckon.functions.values import as_text
from reckon.operators.prepare import harmonize

KEPT = 3
MOST_EDITS = 3


def _left_after_deletions(text: Column, most: int) -> Column:
    """Every text that up to `most` deletions leave."""
    without_one = lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))),
    )
    left = F.array(text)
    for _ in range(most):
        left = F.array_union(left, F.flatten(F.transform(left, without_one)))
    return left


def _layouts(edits: int, moved: bool) -> list[list[int]]:
    """Where three unchanged parts may stand: how much longer the text is, then each part's number and shift.

    Edits that fall into one part count for its neighbours, so a gap of n parts
    left out moves what follows by n characters at most.
    """
    found = []
    for parts in combinations(range(edits + KEPT), KEPT):
        gaps = [b - a - 1 for a, b in zip((-1, *parts), (*parts, edits + KEPT))]
        for moves in product(*(range(-gap, gap + 1) if moved else [0] for gap in gaps)):
            shifts = [sum(moves[: i + 1]) for i in range(KEPT)]
            found.append([sum(moves), *(n for pair in zip(parts, shifts) for n in pair)])
    return found


def _sketch(text: Column) -> Column:
    """64 bits, of which an edit changes four at most: whether an odd number of letter pairs fell on each."""
    bit = lambda i: F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.substring(text, i, F.lit(2))), F.lit(64)).cast("int")
    )
    bits = F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0).cast("long"), lambda bits, i: bits.bitwiseXOR(bit(i)))
    # Never NULL, or Spark would build it once more for every row it reads, only to test for NULL.
    return F.coalesce(bits, F.lit(0).cast("long"))


def _meeting_points(texts: DataFrame, edits: int, moved: bool) -> DataFrame:
    """(point, id, sketch): texts within `edits` edits share a point if one side is `moved` and the other is not."""
    shortest = 4 * (edits + 1)
    rows = texts.select("text", F.xxhash64("text").alias("id"), _sketch(F.col("text")).alias("sketch"))
    layouts = F.lit(_layouts(edits, moved)).cast("array<array<int>>")
    laid = rows.withColumn("at", F.explode(layouts)).withColumn("size", F.length("text") - F.col("at")[0])
    start = lambda part: F.floor(F.col("size") * part / (edits + KEPT)).cast("int")
    hashed = [F.col("size")]
    for i in range(1, 2 * KEPT, 2):
        part, shift = F.col("at")[i], F.col("at")[i + 1]
        hashed += [part, F.substring("text", start(part) + shift + 1, start(part + 1) - start(part))]
    long = laid.where(F.col("size") >= shortest).select(F.xxhash64(*hashed).alias("point"), "id", "sketch")
    short = rows.where(F.length("text") < shortest + (edits if moved else 0))
    left = F.transform(_left_after_deletions(F.col("text"), edits), lambda t: F.xxhash64(t))
    return long.unionAll(short.select(F.explode(F.array_distinct(left)).alias("point"), "id", "sketch"))


def near_texts(left: DataFrame, right: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """left, right and distance: all pairs of distinct texts at most `edits` edits apart.

    Both tables need a column text; NULL texts take no part. An edit inserts,
    deletes or replaces one character (code point). For three edits, a text has
    20 meeting points on the right and 316 on the left, so the smaller table
    belongs on the left. Only hashes meet; the texts are looked up for pairs whose
    sketches agree. A group that is large all the same is split by Spark's skew
    join, since neither side is collected.
    """
    if not 0 <= edits <= MOST_EDITS:
        raise ValueError(f"edits must be from 0 to {MOST_EDITS}")
    sides = {
        name: side.select("text").where("text IS NOT NULL").distinct() for name, side in (("left", left), ("right", right))
    }
    a, b = (
        _meeting_points(side, edits, name == "left").withColumnsRenamed({"id": f"{name}_id", "sketch": f"{name}_sketch"})
        for name, side in sides.items()
    )
    alike = F.bit_count(F.col("left_sketch").bitwiseXOR(F.col("right_sketch"))) <= 4 * edits
    met = a.join(b.hint("merge"), "point").where(alike).select("left_id", "right_id").distinct()
    for name, side in sides.items():
        met = met.join(side.select(F.xxhash64("text").alias(f"{name}_id"), F.col("text").alias(name)), f"{name}_id")
    return met.select("left", "right", F.levenshtein("left", "right", edits).alias("distance")).where("distance >= 0")


def trace_extra_records(
    source: DataFrame, target: DataFrame, key: str, columns: str | Sequence[str], edits: int = MOST_EDITS
) -> DataFrame:
    """Source records whose content nearly equals that of target records with an unknown key.

    Output: the key, source_{key}, and distance, the smallest between rows of
    both. The content is the text of `columns`, NULL as '', joined by spaces,
    in lower case. Every source key within `edits` edits is listed; a target
    key without one is not. Source rows with a NULL key take no part.
    """
    key = resolve(target, key)
    s, t = harmonize(source.withColumnRenamed(resolve(source, key), key), target, [key])

    def contents(df: DataFrame, name: str) -> DataFrame:
        fields = [resolve(df, c) for c in parse_column_list(columns)]
        texts = [F.coalesce(as_text(F.col(quote(c)), df.schema[c].dataType), F.lit("")) for c in fields]
        return df.select(F.col(quote(key)).alias(name), F.lower(F.concat_ws(" ", *texts)).alias("text")).distinct()

    known = contents(s, "source_key").where("source_key IS NOT NULL")
    extra = contents(t, "key")
    extra = extra.join(known.select(F.col("source_key").alias("key")).distinct(), "key", "left_anti")
    near = near_texts(extra, known, edits)
    found = extra.join(near, extra["text"] == near["left"]).drop("text").join(known, F.col("right") == known["text"])
    return found.groupBy(F.col("key").alias(key), F.col("source_key").alias(f"source_{key}")).agg(
        F.min("distance").alias("distance")
    )
