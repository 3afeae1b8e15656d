"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Two fingerprints that differ in few bits are found by meeting
in the middle: each one sends out every variant of itself within half the
allowed distance, and two that are near enough send out a common one.

Over whole fingerprints, a distance of 4 takes 2081 variants of each. Over
halves it takes 66 for the same links: of 4 differing bits at most 2 lie in
one of the halves, so the variants of that half within 1 bit meet. What meets
there is checked over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.blocks import text_blocks
from reckon.llm.components import connected_components, stored

BITS = 64


def fingerprint_of(text: bytes, words: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text over its shingles of `words` words."""
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]).tolist()
    starts = [0, *ends]
    last = ends[words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a : b - 1], seed) for a, b in zip(starts, last)])
    votes = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), signed=True)


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a text column as a long; 0 for a text without words or NULL.

    A-Z are lower-cased, words are what ASCII white space separates, and a
    text of fewer words than a shingle is one shingle.
    """

    @F.arrow_udf("long")
    def voted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint_of(t, words) for block in text_blocks(batch) for t in block], pa.int64())

    return voted(text)


def variant_masks(distance: int, parts: int) -> list[tuple[int, int, int]]:
    """(part, bits of the part, bits to flip) of all variants to send out."""
    width = BITS // parts
    radius = -(-(distance // parts) // 2)
    signed = lambda bits: bits - (1 << BITS) if bits >> (BITS - 1) else bits
    return [
        (part, signed(((1 << width) - 1) << part * width), signed(sum(1 << part * width + b for b in flipped)))
        for part in range(parts)
        for size in range(radius + 1)
        for flipped in combinations(range(width), size)
    ]


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit numbers, the sign bit included."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what chains of near values connect, one a value.

    A value that is reached is not compared again, so a crowd of values near
    each other takes few comparisons.
    """
    while len(values) > 1:
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            value = reached.pop()
            near = differing_bits(values, value) <= distance
            for other in values[near]:
                yield int(value), int(other)
                reached.append(other)
            values = values[~near]


def near_links(fingerprints: DataFrame, distance: int, parts: int = 2) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints near each other."""
    masks = F.array(*[F.struct(*map(F.lit, mask)) for mask in variant_masks(distance, parts)])
    variants = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("mask.col1").alias("part"),
        F.col("fingerprint").bitwiseAND(F.col("mask.col2")).bitwiseXOR(F.col("mask.col3")).alias("variant"),
        "fingerprint",
    )

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([rest, rows], axis=1)
            changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            done = changes[-1] if len(changes) else 0
            yield links_of(rows[2, :done], changes)
            rest = rows[:, done:]
        yield links_of(rest[2], np.array([rest.shape[1]]))

    def links_of(values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        sizes = ends - starts
        pair = starts[sizes == 2]
        pair = pair[differing_bits(values[pair], values[pair + 1]) <= distance]
        more = [
            link for start, end in zip(starts[sizes > 2], ends[sizes > 2])
            for link in spanning_links(values[start:end], distance)
        ]
        found = np.concatenate([np.stack([values[pair], values[pair + 1]], axis=1), np.array(more, np.int64).reshape(-1, 2)])
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (
        variants.repartition("part", "variant").sortWithinPartitions("part", "variant")
        .mapInArrow(met, "a long, b long").distinct()
    )


def components(spark: SparkSession, distinct: DataFrame, distance: int, parts: int) -> DataFrame:
    """Distinct fingerprints with `component`, the same for all that near ones join."""
    joined = connected_components(spark, near_links(distinct, distance, parts)).withColumnRenamed("node", "fingerprint")
    return distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = 4, distance: int = 4, parts: int = 2,
) -> DataFrame:
    """doc_id, fingerprint (long) and component_id for each document.

    Documents belong together when a chain of fingerprints, each at most
    `distance` bits from the next, joins them; component_id is their smallest
    doc_id. Equal fingerprints are compared once, however many documents share
    them. Every row of a repeated doc_id is kept. Other columns are not read.
    With `parts` = 1 the variants are those of the whole fingerprint.
    """
    marked = stored(spark, documents.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "simhash")
    groups = components(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), distance, parts)
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(
        groups.join(named, "component").select("fingerprint", "component_id"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    spark: SparkSession, documents: DataFrame, words: int = 4, distance: int = 4, parts: int = 2,
) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    It is the row with the smallest doc_id, then with the smallest hash of its
    text; rows without a doc_id come last. Different texts stay, also where
    they share a doc_id or have none.
    """
    text_hash = F.xxhash64("text")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_hash.alias("text_hash"))
    marked = documents.select(order.alias("row"), fingerprint(F.col("text"), words).alias("fingerprint"))
    distinct = stored(spark, marked.groupBy("fingerprint").agg(F.min("row").alias("row")), "simhash")
    first = components(spark, distinct, distance, parts).groupBy("component").agg(F.min("row").alias("row"))
    first = first.select(F.col("row.doc_id").alias("first_id"), F.col("row.text_hash").alias("first_hash"))
    same = documents["doc_id"].eqNullSafe(first["first_id"]) & (F.xxhash64(documents["text"]) == first["first_hash"])
    return documents.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
