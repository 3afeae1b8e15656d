"""Passages that repeat across documents, found by MinHash of paragraphs.

A paragraph is a line, or several in a row that have under five words each, as
in lists and verse. Long ones are also cut where the words themselves say
so: at each word whose hash is the least among its neighbours. A passage that
stands inside different lines is then cut alike in all of them. Lines are also
compared whole, so one changed word does not hide them. Equal parts
form a class at once. Parts that share one of a few minimal hashes of their
five-word shingles and whose sketches agree are compared by exact Jaccard
similarity, and links of 0.8 or more join their classes. Shingles are built only
for one copy of each part that may have a partner. Runs of repeated parts make up
a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.blocks import each_row, joined, row_batches, text_blocks
from reckon.llm.components import connected_components, stored

SHINGLE = 5
REACH = 8
SKETCH_BITS = 64
SKETCH_FACTORS = np.random.default_rng(7).integers(1, 2**63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Parts that share a minimal hash are compared in groups of up to so many; more are dealt to pairs of groups.
GROUP_PARTS = 40_000
MULTIPLIER = 0x9E3779B97F4A7C15
HIGHEST = np.uint64(2**64 - 1)


def hashes_needed(similarity: float, recall: float) -> int:
    """How many minimal hashes make a pair of this similarity meet with `recall`."""
    return ceil(log(1 - recall) / log(1 - similarity))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of MULTIPLIER and of its inverse, modulo 2^64."""
    both = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def byte_values() -> np.ndarray:
    """A random value for each byte; upper case counts as lower, ASCII marks not at all."""
    values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    for mark in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
        values[mark] = 0
    return values


BYTE_VALUES = byte_values()


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    values = (values ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    return values * np.uint64(0x94D049BB133111EB)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of values, wherever the range lies."""
    ahead, back = powers(1 << max(21, len(values).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * ahead[: len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def least_around(values: np.ndarray, reach: int) -> np.ndarray:
    """Whether each value is the least within `reach` (a power of two) on both sides."""
    padded = np.concatenate([np.full(reach, HIGHEST), values, np.full(reach, HIGHEST)])
    least, width = padded, 1
    while width < 2 * reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], padded[2 * reach :])
    return values == least


def line_starts(text: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Whether each word starts a line; neighbouring lines under SHINGLE words are one."""
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    begin = np.flatnonzero(first)
    short = np.diff(np.append(begin, len(text))) < SHINGLE
    goes_on = short[1:] & short[:-1] & (text[begin[1:]] == text[begin[:-1]])
    first[begin[1:][goes_on]] = False
    return first


def spaced(cut: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The cuts; where they follow each other in a line within SHINGLE words, every fifth."""
    at = np.flatnonzero(cut)
    order = np.arange(len(at))
    far = (np.diff(at, prepend=-SHINGLE) >= SHINGLE) | (np.diff(np.cumsum(first)[at], prepend=0) > 0)
    kept = np.zeros(len(cut), bool)
    kept[at[(order - np.maximum.accumulate(np.where(far, order, 0))) % SHINGLE == 0]] = True
    return kept


def sketches(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One bit of each of SKETCH_BITS minimal hashes of every set, as a number.

    Shingle hashes are random already, so a factor for each bit orders them anew.
    """
    found = np.zeros(len(begin), np.uint64)
    for bit, factor in enumerate(SKETCH_FACTORS if len(begin) else []):
        least = np.minimum.reduceat(shingles * factor, begin)
        found |= (mixed(least) & np.uint64(1)) << np.uint64(bit)
    return found


def parts_of(block: list[bytes], hashes: int, sketched: bool = False) -> dict[str, np.ndarray]:
    """The parts of all texts: text number, place in it, words, hashes, shingles."""
    data, text_ends = joined(block)
    space = data <= 32
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(~space & np.concatenate([space[1:], [True]])) + 1
    words = range_hashes(BYTE_VALUES[data], starts, ends)
    text = np.searchsorted(text_ends, starts, "right") - 1
    line = np.cumsum(data == 10)[starts]
    first = line_starts(text, line)
    before = np.concatenate([words[:1], words[:-1]])
    cut = first | spaced(least_around(mixed(before * np.uint64(3) + words), REACH), first)
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(words))
    line_begin = np.flatnonzero(first)
    line_end = np.append(line_begin[1:], len(words))
    several = np.diff(np.searchsorted(begin, np.append(line_begin, len(words)))) > 1
    whole = np.repeat([False, True], [len(begin), several.sum()])
    begin, end = np.append(begin, line_begin[several]), np.append(end, line_end[several])
    kept = end - begin >= SHINGLE
    begin, end, whole = begin[kept], end[kept], whole[kept]
    shingles = words.copy()
    for i in range(1, SHINGLE):
        shingles[:-i] = shingles[:-i] * np.uint64(MULTIPLIER) + words[i:]
    shingles = mixed(shingles)
    sizes = end - begin - SHINGLE + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    inside = shingles[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)]
    least = [
        np.minimum.reduceat(mixed(inside, salt), offsets[:-1]) if len(begin) else inside
        for salt in range(1, hashes + 1)
    ]
    characters = np.cumsum(np.concatenate([[0], (data & 0xC0) != 0x80]))
    origin = characters[text_ends[text[begin]]]
    before = np.searchsorted(text, text[begin], "left")
    return {
        "text": text[begin], "start": characters[starts[begin]] - origin, "end": characters[ends[end - 1]] - origin,
        "first": begin - before, "last": end - before, "whole": whole, "part": range_hashes(words, begin, end), "offsets": offsets, "shingles": inside,
        "sketch": sketches(inside, offsets[:-1]) if sketched else None,
        **{f"least{i}": values for i, values in enumerate(least)},
    }


def parts(documents: DataFrame, hashes: int, columns: str, wanted: bool = False) -> DataFrame:
    """The named columns of every part of five words or more of all texts.

    With `wanted`, only parts that stand in the column `wanted` of any row.

    doc_id and text_hash tell the document, start and end are code points,
    first and last count words (last exclusive). `whole` marks lines that are
    cut into other parts too. `part` is the hash of its words, least0 and so on
    are its minimal hashes, `shingles` are the hashes of its shingles, and
    `sketch` holds a bit of each of further minimal hashes.
    """
    kinds = {
        "doc_id": ("long", pa.int64()), "text_hash": ("long", pa.int64()), "whole": ("int", pa.int32()),
        "start": ("int", pa.int32()), "end": ("int", pa.int32()), "first": ("int", pa.int32()), "last": ("int", pa.int32()),
        "part": ("long", pa.int64()), "sketch": ("long", pa.int64()), "shingles": ("array<long>", pa.list_(pa.int64())),
        **{f"least{i}": ("long", pa.int64()) for i in range(hashes)},
    }
    names = columns.split()
    schema = pa.schema([(name, kinds[name][1]) for name in names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            chosen = np.unique(batch.column(3).flatten().to_numpy(zero_copy_only=False)) if wanted else None
            for block in text_blocks(batch.column(2), 1 << 20):
                found = parts_of(block, hashes, "sketch" in names)
                rows = pa.array(found["text"] + at)
                made = {name: batch.column(i).take(rows) for i, name in enumerate(("doc_id", "text_hash"))}
                for name in names:
                    if name == "shingles":
                        made[name] = pa.ListArray.from_arrays(found["offsets"], found["shingles"].view(np.int64))
                    elif name not in made:
                        values = found[name]
                        made[name] = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int32))
                rows = pa.RecordBatch.from_arrays([made[name] for name in names], schema=schema)
                yield rows.filter(pa.array(np.isin(found["part"].view(np.int64), chosen))) if wanted else rows
                at += len(block)

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text", *["wanted"] * wanted)
    return texts.mapInArrow(cut, ", ".join(f"{name} {kinds[name][0]}" for name in names))


def grouped(function, columns: int):
    """`function` of Arrow batches sorted by their first two columns, which gets whole groups.

    It receives all rows as one array of numbers, and where each group begins
    and ends.
    """

    def called(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((columns, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([rest, rows], axis=1)
            starts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            if len(starts):
                yield function(rows[:, : starts[-1]], np.append(0, starts[:-1]), starts)
                rest = rows[:, starts[-1] :]
            else:
                rest = rows
        if rest.shape[1]:
            yield function(rest, np.array([0]), np.array([rest.shape[1]]))

    return called


def with_partners(classes: DataFrame, hashes: int, similarity: float) -> DataFrame:
    """(hash, value, part, one, other): parts with a partner that shares a minimal hash.

    The sketches of partners agree as well as those of parts that are just alike
    enough, with four standard deviations to spare. `one` and `other` are the two
    groups that meet; they are 0 unless more than GROUP_PARTS parts share a hash.
    """
    differ = (1 - similarity) / 2
    most = int(SKETCH_BITS * differ + 4 * (SKETCH_BITS * differ * (1 - differ)) ** 0.5)
    meeting = F.explode(F.array(*[F.struct(F.lit(i).alias("hash"), F.col(f"least{i}").alias("value")) for i in range(hashes)]))
    met = classes.select(meeting.alias("met"), "part", "sketch").select("met.*", "part", "sketch")
    names = ["hash", "value", "part", "group", "groups"]

    def near(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        sketch = rows[3].view(np.uint64)
        sizes = ends - starts
        kept, group, groups = np.zeros(rows.shape[1], bool), np.zeros(rows.shape[1], np.int64), np.ones(rows.shape[1], np.int64)
        two = starts[sizes == 2]
        two = two[np.bitwise_count(sketch[two] ^ sketch[two + 1]) <= most]
        kept[two] = kept[two + 1] = True
        for start, end in zip(starts[sizes > 2], ends[sizes > 2]):
            own = sketch[start:end]
            if len(own) > GROUP_PARTS:
                kept[start:end], groups[start:end] = True, -(-len(own) // GROUP_PARTS)
                group[start:end] = np.arange(len(own)) % groups[start]
                continue
            step = max(1, 4_000_000 // len(own))
            for i in range(0, len(own), step):
                kept[start + i : min(end, start + i + step)] = (np.bitwise_count(own[i : i + step, None] ^ own) <= most).sum(axis=1) > 1
        found = [*rows[:3], group, groups]
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in found], names)

    sorted_rows = met.repartition("hash", "value").sortWithinPartitions("hash", "value")
    found = sorted_rows.mapInArrow(grouped(near, 4), ", ".join(f"{n} long" for n in names))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("with")
    return found.select("hash", "value", "part", "group", other).select(
        "hash", "value", "part", F.least("group", "with").alias("one"), F.greatest("group", "with").alias("other")
    )


def alike_few(sets: dict[int, list[int]], similarity: float) -> Iterator[tuple[int, int]]:
    """Links of all sets that are alike enough, for a handful of sets."""
    for (a, one), (b, other) in combinations([(part, set(own)) for part, own in sets.items()], 2):
        shared = len(one & other)
        if shared >= similarity * (len(one) + len(other) - shared) - 1e-9:
            yield a, b


def alike(parts_: list[int], sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all sets that are alike enough; shared shingles are counted by an index."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(number, kind="stable")]
    ends = np.cumsum(np.bincount(number))
    own = np.split(number, np.cumsum([len(s) for s in sets])[:-1])
    sizes, label = np.array([len(s) for s in sets]), np.arange(len(sets))
    for i, shingles in enumerate(own):
        shared = np.bincount(np.concatenate([holders[(ends[n - 1] if n else 0) : ends[n]] for n in shingles.tolist()]), minlength=len(sets))
        near = shared >= similarity * (sizes + sizes[i] - shared) - 1e-9
        for j in np.flatnonzero(near & (label != label[i])).tolist():
            if label[j] != label[i]:
                yield parts_[i], parts_[j]
                label[label == label[j]] = label[i]


def near_parts(documents: DataFrame, classes: DataFrame, hashes: int, similarity: float) -> DataFrame:
    """(a, b): links that join all parts that share a minimal hash and are alike enough.

    `classes` has part, first_id (a document that holds it), sketch and the
    minimal hashes. Only documents that hold a part with a possible partner give
    shingles, and each part gives them once.
    """
    pairs = stored(documents.sparkSession, with_partners(classes, hashes, similarity), "near-parts")
    held = classes.select("part", "first_id").join(pairs.select("part").distinct(), "part")
    held = held.groupBy("first_id").agg(F.collect_list("part").alias("wanted"))
    # Sizes change with the input, so the way to join does not hang on them.
    texts = documents.select("doc_id", "text").join(held.hint("merge"), F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = parts(texts, hashes, "part shingles", wanted=True).groupBy("part").agg(F.array_distinct(F.first("shingles")).alias("own"))
    group = ["hash", "value", "one", "other"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, key=lambda row: row[:4]):
            found = dict(row[4:] for row in members)
            if len(found) <= 8:
                yield from alike_few(found, similarity)
            else:
                yield from alike(list(found), [np.array(own, np.int64) for own in found.values()], similarity)

    rows = pairs.join(sets, "part").select(*group, "part", "own")
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        lambda batches: row_batches(links(each_row(batches)), schema), "a long, b long"
    )


def repeated_passages(
    spark: SparkSession, documents: DataFrame, similarity: float = 0.8, recall: float = 0.95, least_words: int = 16,
) -> DataFrame:
    """Passages of `least_words` words or more that other documents hold too.

    Returns doc_id, text_hash, start, end (code points, end exclusive), words,
    clusters and kept. `clusters` are the classes of its parts, the same
    wherever they stand. `kept` is true in the smallest doc_id that has them
    outside of lines that go as a whole.
    Repeats within one document only, and rows that repeat a doc_id, are no
    repeats. A NULL text has no passage. Of `documents`, doc_id and text are
    read.
    """
    hashes = hashes_needed(similarity, recall)
    least = [f"least{i}" for i in range(hashes)]
    classes = stored(
        spark,
        parts(documents, hashes, " ".join(["doc_id", "part", "sketch", *least])).groupBy("part")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), *(F.min(c).alias(c) for c in ["sketch", *least])),
        "parts",
    )
    joined_parts = connected_components(spark, near_parts(documents, classes, hashes, similarity)).toDF("part", "cluster")
    bounds = classes.select("part", "first_id", "last_id")
    near = bounds.join(joined_parts, "part")
    ends = near.groupBy("cluster").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    near = near.select("part", "cluster").join(ends, "cluster").select("part", "cluster", "first_id", "last_id")
    exact = bounds.join(joined_parts, "part", "left_anti").select("part", F.col("part").alias("cluster"), "first_id", "last_id")
    repeated = near.union(exact).where("first_id != last_id").drop("last_id")
    places = parts(documents, hashes, "doc_id text_hash start end first last whole part").join(repeated, "part")
    # What lies in a line that goes as a whole is kept elsewhere.
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("first", F.desc("whole")).rowsBetween(Window.unboundedPreceding, 0)
    gone = F.max(F.when((F.col("whole") == 1) & (F.col("doc_id") != F.col("first_id")), F.col("last"))).over(earlier)
    places = stored(spark, places.withColumn("gone", F.coalesce(gone >= F.col("last"), F.lit(False))).drop("first_id"), "places")
    left = places.where("NOT gone").groupBy("cluster").agg(F.min("doc_id").alias("first_id"))
    places = places.join(left, "cluster", "left").withColumn("kept", ~F.col("gone") & (F.col("doc_id") == F.col("first_id")))
    # Up to four words between repeated parts are no part of their own and go with them.
    in_order = Window.partitionBy("doc_id", "text_hash", "kept").orderBy("first", F.desc("last"))
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - reached >= SHINGLE, F.lit(True)).cast("int")
    return (
        places.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "kept", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last") - F.min("first")).alias("words"),
             F.collect_set("cluster").alias("clusters"))
        .where(F.col("words") >= least_words)
        .select("doc_id", "text_hash", "start", "end", "words", "clusters", "kept")
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given (start, end) spans, which do not overlap."""
    ordered = F.array_sort(spans)
    starts = F.concat(F.array(F.lit(0)), F.transform(ordered, lambda s: s["end"]))
    ends = F.concat(F.transform(ordered, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: text.substr(a + 1, b - a))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
