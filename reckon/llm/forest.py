"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its five-word shingles, and its signature the smallest
hash of the set under each of many hash functions. The forest holds all signatures
in several orders, each starting at another hash. Sets whose signatures share a
prefix stand next to each other and make up a region. A region ends where the
prefix grows by a hash, so it is as deep as it must be to stay small: shallow where
documents differ, deep where many resemble each other.

All pairs in a region whose signatures agree well enough, and which no links join
yet, are confirmed on the full sets; neighbours in the order go first. Where a
region had to go deeper, pairs may have been parted, so what the links left outside
of its main group is compared with all of the shallow region, in tiles of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.blocks import each_row, joined, row_batches, text_blocks
from reckon.llm.components import connected_components, stored
from reckon.llm.passages import MULTIPLIER, mixed, range_hashes

HASHES = 64
ORDERS = 6
DEPTHS = (2, 4, 8, 16, 32, 64)
REGION_SETS = 2000
# Signatures of sets that are just alike enough agree less often than this once in 10,000 times.
AGREEMENT_SLACK = 4.0
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


def shingle_sets(block: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of all texts, and where each text begins."""
    data, text_ends = joined(block)
    space = SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(~space & np.concatenate([space[1:], [True]])) + 1
    hashes = range_hashes(BYTE_VALUES[data], starts, ends)
    text = np.searchsorted(text_ends, starts, "right") - 1
    begin = np.searchsorted(text, np.arange(len(block) + 1))
    count = np.diff(begin)
    shingles = hashes.copy()
    for i in range(1, words):
        shingles[:-i] = shingles[:-i] * np.uint64(MULTIPLIER) + hashes[i:]
    whole = np.arange(len(hashes)) + words <= begin[text + 1]
    short = np.flatnonzero((count > 0) & (count < words))
    shingles = np.concatenate([mixed(shingles[whole]), range_hashes(hashes, begin[short], begin[short + 1])])
    text = np.concatenate([text[whole], short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def signatures(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """32 bits of the smallest hash of each set, for each hash function; no set is empty."""
    least = [np.minimum.reduceat(mixed(shingles, salt), begin) if len(begin) else shingles for salt in range(1, HASHES + 1)]
    return np.stack([mixed(values) for values in least], axis=1).astype(np.uint32)


def marked(text: Column, words: int) -> Column:
    """set_id, n_shingles and signature of each text; set_id is NULL without words."""

    @F.arrow_udf("set_id binary, n_shingles long, signature binary")
    def marks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            ids, sizes, signed = [], [], []
            for block in text_blocks(batch):
                shingles, begin = shingle_sets(block, words)
                size = np.diff(begin)
                rows = iter(signatures(shingles, begin[:-1][size > 0]))
                for start, end in zip(begin[:-1], begin[1:]):
                    ids.append(xxhash.xxh3_128_digest(shingles[start:end].tobytes()) if end > start else None)
                    signed.append(next(rows).tobytes() if end > start else None)
                sizes.append(size)
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), pa.array(signed, pa.binary())],
                ["set_id", "n_shingles", "signature"],
            )

    return marks(text)


def regions(spark: SparkSession, sets: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """(order, place, set_id) of sets that share a prefix with others.

    The first table has regions of up to `most` sets, as shallow as that allows.
    The second one has the shallowest regions that were larger, if there are any.
    """
    orders = F.explode(F.array(*map(F.lit, range(ORDERS)))).alias("order")
    rows = sets.select(orders, "set_id", "signature")
    found, crowds = [], None
    for depth in DEPTHS:
        turned = F.concat("signature", "signature")
        place = F.substring(turned, F.col("order") * (4 * DEPTHS[0]) + 1, F.lit(4 * depth))
        placed = rows.select("order", place.alias("place"), "set_id")
        often = stored(spark, placed.groupBy("order", "place").agg(F.count("*").alias("sets")).where("sets > 1"), "regions")
        placed = placed.join(often, ["order", "place"])
        if depth == DEPTHS[-1]:
            part = F.pmod(F.hash("set_id"), F.ceil(F.col("sets") / most).cast("int"))
            found.append(placed.select("order", F.concat("place", part.cast("string").cast("binary")).alias("place"), "set_id"))
            break
        found.append(placed.where(F.col("sets") <= most).drop("sets"))
        if often.where(F.col("sets") > most).isEmpty():
            break
        large = stored(spark, placed.where(F.col("sets") > most).drop("sets"), "crowds")
        crowds = crowds or large
        rows = large.drop("place").join(sets, "set_id").select("order", "set_id", "signature")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every, crowds


def tiles(crowds: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """(order, place, set_id, label): what lies outside the main group of a crowd, with all of it."""
    region = ["order", "place"]
    named = crowds.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    sizes = named.groupBy(*region, "label").agg(F.count("*").alias("sets"))
    sizes = sizes.groupBy(region).agg(F.max_by("label", F.struct("sets", "label")).alias("home"), F.sum("sets").alias("sets"), F.max("sets").alias("main"))
    half = max(1, most // 2)
    rows = named.join(sizes.where("sets > main"), region)
    across, down = F.ceil((F.col("sets") - F.col("main")) / half).cast("int"), F.ceil(F.col("sets") / half).cast("int")

    def dealt(own: Column, other: Column, own_first: bool) -> Column:
        at = F.pmod(F.hash("set_id"), own)
        return F.explode(F.transform(F.sequence(F.lit(0), other - 1), lambda i: F.concat_ws("/", *((at, i) if own_first else (i, at)))))

    left = rows.where("label != home").withColumn("tile", dealt(across, down, True))
    full = rows.withColumn("tile", dealt(down, across, False))
    placed = F.concat("place", F.col("tile").cast("binary")).alias("place")
    return left.unionByName(full).select("order", placed, "set_id", "label").distinct()


def in_regions(rows: DataFrame, function, schema: pa.Schema, types: str) -> DataFrame:
    """`function` over the columns of each region, which stands whole in a task."""

    def called(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for region, group in groupby(each_row(batches, 100), key=lambda row: row[:2]):
            yield from function(region, *zip(*(row[2:] for row in group)))

    return (
        rows.repartition("order", "place").sortWithinPartitions("order", "place")
        .mapInArrow(lambda batches: row_batches(called(batches), schema), types)
    )


def agreeing(signature: np.ndarray, sizes: np.ndarray, labels: np.ndarray, i: int, similarity: float) -> np.ndarray:
    """Whether each set may be alike enough to set i, which no links join to it yet."""
    least = similarity - AGREEMENT_SLACK * (similarity * (1 - similarity) / HASHES) ** 0.5
    near = (labels != labels[i]) & (np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i]) - 1e-6)
    at = np.flatnonzero(near)
    near[at] = (signature[at] == signature[i]).sum(axis=1) >= least * HASHES
    return near


def close_links(spark: SparkSession, documents: DataFrame, sets: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that join all sets of a region that are alike enough.

    `rows` has order, place, set_id and label; equal labels are joined already.
    """
    similarity = percent / 100
    schema = pa.schema([("order", pa.int32()), ("place", pa.binary()), ("set_id", pa.binary()), ("label", pa.binary())])

    def codes(labels: tuple[bytes, ...]) -> np.ndarray:
        places = {label: i for i, label in enumerate(labels)}
        return np.array([places[label] for label in labels])

    def with_partner(region, ids, labels, sizes, signed) -> Iterator[tuple]:
        signature = np.frombuffer(b"".join(signed), np.uint32).reshape(len(ids), HASHES)
        sizes, places = np.array(sizes), codes(labels)
        for i in range(len(ids)):
            if agreeing(signature, sizes, places, i, similarity).any():
                yield *region, ids[i], labels[i]

    narrow = rows.join(sets.select("set_id", "n_shingles", "signature"), "set_id")
    near = in_regions(
        narrow.select("order", "place", "set_id", "label", "n_shingles", "signature"), with_partner, schema,
        "order int, place binary, set_id binary, label binary",
    )
    near = near.groupBy("set_id").agg(F.collect_list(F.struct("order", "place", "label")).alias("regions"))
    wanted = near.join(sets, "set_id").select("set_id", "signature", "regions", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))

    @F.arrow_udf("binary")
    def full_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = []
            for block in text_blocks(batch):
                shingles, begin = shingle_sets(block, words)
                found += [shingles[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
            yield pa.array(found, pa.binary())

    # Sizes change with the input, so the way to join does not hang on them.
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = texts["doc_id"].eqNullSafe(F.col("first_id")) & (texts["text_hash"] == F.col("first_hash"))
    full = texts.join(wanted.hint("merge"), same).select("set_id", "signature", "regions", full_sets("text").alias("shingles"))
    full = full.select("set_id", "signature", "shingles", F.explode("regions").alias("region"))

    def confirmed(region, ids, labels, signed, shingles) -> Iterator[tuple]:
        order = sorted(range(len(ids)), key=lambda i: signed[i][8 * region[0] :] + signed[i])
        ids, labels = [ids[i] for i in order], codes(tuple(labels[i] for i in order))
        signature = np.frombuffer(b"".join(signed[i] for i in order), np.uint32).reshape(len(ids), HASHES)
        sets = [np.frombuffer(shingles[i], np.uint64) for i in order]
        sizes = np.array([len(s) for s in sets])

        def link(i: int, j: int) -> Iterator[tuple]:
            a, b = sets[i], sets[j]
            at = np.minimum(np.searchsorted(a, b), len(a) - 1)
            shared = int((a[at] == b).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                labels[labels == labels[j]] = labels[i]
                yield ids[i], ids[j]

        for i in range(1, len(ids)):
            if labels[i - 1] != labels[i]:
                yield from link(i - 1, i)
        for i in range(len(ids)):
            for j in np.flatnonzero(agreeing(signature, sizes, labels, i, similarity)[:i]):
                if labels[i] != labels[j]:
                    yield from link(i, int(j))

    full = full.select("region.order", "region.place", "set_id", "region.label", "signature", "shingles")
    return in_regions(full, confirmed, pa.schema([("a", pa.binary()), ("b", pa.binary())]), "a binary, b binary")


def similar_documents(
    spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80, region_sets: int = REGION_SETS,
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    Documents are linked if they share `percent` of all shingles that the two
    hold, and a component is what links join. component_id is its smallest
    doc_id; `kept` is true in that document. A-Z are lower-cased and words are what
    ASCII white space separates. A text of fewer words than a shingle is one
    shingle; texts without words, and NULL, have none and are linked with nothing.
    Equal sets are compared once. Every row of a repeated doc_id is kept, and
    rows without a doc_id name no component unless it has no other. Of the
    documents, doc_id and text are read.

    A region has up to `region_sets` sets, which a task compares in memory. At a
    similarity of 0.85 a pair misses all common regions once in 2000 times.
    """
    marks = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), marked(F.col("text"), words).alias("mark"))
    marks = stored(spark, marks.select("doc_id", "text_hash", "mark.*"), "signatures")
    sets = stored(
        spark,
        marks.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("first_id"),
            F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"),
        ), "sets",
    )
    small, crowds = regions(spark, sets, region_sets)
    links = stored(spark, close_links(spark, documents, sets, small.withColumn("label", F.col("set_id")), words, percent), "links")
    groups = connected_components(spark, links).toDF("set_id", "label")
    if crowds is not None:
        rows = stored(spark, tiles(crowds, groups, region_sets), "tiles")
        links = links.unionByName(close_links(spark, documents, sets, rows, words, percent))
        groups = connected_components(spark, links).toDF("set_id", "label")
    named = sets.select("set_id", "first_id").join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "label").select("set_id", "component_id")
    found = marks.join(named, "set_id", "left").withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
