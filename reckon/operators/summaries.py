"""Key differences of two systems from small summaries of their keys.

A summary is an invertible Bloom lookup table. Each distinct key falls into three
cells; a cell keeps the number of its keys, their exclusive-or, and that of their
checksums. Subtracting the summaries of two sides cancels all common keys. A cell
with one key left names it, and taking that key out of its other cells frees
further ones. The size of a summary follows the number of differences allowed for,
not the number of keys.

Keys are dealt by hash to buckets, each a small table of its own, so buckets are
decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.columns import quote
from reckon.session import run_folder

CELLS = 1 << 10  # of each of the three parts of a bucket
BUCKET_KEYS = 1250  # a bucket can hold about twice as many


def key_summary(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """bucket, cell, keys, key_xor and check_xor of the distinct non-NULL values of an integer key."""
    digest = F.md5(F.col("key").cast("string"))
    check, place = (F.conv(F.substring(digest, at, 15), 16, 10).cast("long") for at in (1, 17))
    keys = df.select(F.col(quote(key)).cast("long").alias("key")).where("key IS NOT NULL").distinct()
    keys = keys.withColumns({"check": check, "place": place})
    within = F.expr(f"place div {buckets}")
    cells = F.array(*(F.pmod(F.shiftright(within, 10 * i), F.lit(CELLS)) + i * CELLS for i in range(3)))
    return (
        keys.select(F.pmod("place", F.lit(buckets)).alias("bucket"), F.explode(cells).alias("cell"), "key", "check")
        .groupBy("bucket", "cell")
        .agg(F.count("*").alias("keys"), F.bit_xor("key").alias("key_xor"), F.bit_xor("check").alias("check_xor"))
    )


def _hashes(key: int, buckets: int) -> tuple[int, list[int]]:
    """Checksum and cells of a key, as in `key_summary`."""
    digest = md5(str(key).encode()).hexdigest()
    within = int(digest[16:31], 16) // buckets
    return int(digest[:15], 16), [(within >> 10 * i) % CELLS + i * CELLS for i in range(3)]


def _peeled(cells: dict[int, list[int]], buckets: int) -> Iterator[tuple[int | None, str | None]]:
    """(key, side) of all keys in a bucket's differences; (None, None) if some stay hidden."""
    waiting = list(cells)
    while waiting:
        keys, key, check = cells[waiting.pop()]
        if abs(keys) != 1:
            continue
        expected, places = _hashes(key, buckets)
        if expected != check or any(p not in cells for p in places):
            continue
        yield key, "source" if keys == 1 else "target"
        for place in places:
            cell = cells[place]
            cell[:] = cell[0] - keys, cell[1] ^ key, cell[2] ^ check
            waiting.append(place)
    if any(any(cell) for cell in cells.values()):
        yield None, None


def decode_difference(source: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """key and side of the keys that one of two summaries lacks.

    A row of NULLs stands for each bucket whose differences are too many to list.
    """
    target = target.select("bucket", "cell", (-F.col("keys")).alias("keys"), "key_xor", "check_xor")
    cells = source.unionByName(target).groupBy("bucket", "cell").agg(
        F.sum("keys").alias("keys"), F.bit_xor("key_xor").alias("key_xor"), F.bit_xor("check_xor").alias("check_xor")
    )
    changed = F.max((F.col("keys") != 0) | (F.col("key_xor") != 0) | (F.col("check_xor") != 0))
    cells = cells.join(cells.groupBy("bucket").agg(changed.alias("changed")).where("changed"), "bucket").drop("changed")

    def decode(bucket: pd.DataFrame) -> pd.DataFrame:
        columns = (bucket[c].tolist() for c in ("keys", "key_xor", "check_xor"))
        found = list(_peeled(dict(zip(bucket["cell"].tolist(), map(list, zip(*columns)))), buckets))
        keys = pd.array([key for key, _ in found], dtype="Int64")
        return pd.DataFrame({"key": keys, "side": [side for _, side in found]})

    return cells.groupBy("bucket").applyInPandas(decode, "key long, side string")


def summary_key_difference(source: DataFrame, target: DataFrame, key: str, differences: int = 10_000) -> DataFrame:
    """The keys that only one side holds, with `side` 'source' or 'target'.

    Each side writes a summary with room for about `differences` keys; only the
    summaries are compared. If they are too small, both are written anew with
    four times the room, so the list is always whole. NULL keys are left out,
    repeated ones count once.
    """
    spark = source.sparkSession
    while True:
        buckets = -(-differences // BUCKET_KEYS)
        folder = run_folder(spark, "key-summaries")
        for side, df in (("source", source), ("target", target)):
            key_summary(df, key, buckets).write.parquet(f"{folder}/{side}")
        sides = (spark.read.parquet(f"{folder}/{side}") for side in ("source", "target"))
        decode_difference(*sides, buckets).write.parquet(f"{folder}/difference")
        found = spark.read.parquet(f"{folder}/difference")
        if found.where("side IS NULL").isEmpty():
            return found.withColumnRenamed("key", key)
        differences *= 4
