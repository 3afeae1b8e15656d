"""How the vocabulary of each source departs from others of its language.

Every task folds whole documents into stripes: for each term of a language, the
number of documents that hold it and its count in each source. Stripes that
outgrow a fixed size are passed on and merged by term later. The merged stripe of
a term holds all that its share of every divergence needs, so divergences are
summed straight from the stripes.

All numbers are integers. A term's smoothed rate is p = 1 + floor(10^9 (count + 1)
/ (N + V)), with N the terms counted in the group and V the kept terms of the
language. The divergence of p from q is floor((p - q)^2 / q).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.blocks import each_row, row_batches, text_slices
from reckon.llm.components import stored

# Letters and all bytes beyond ASCII make up terms; A-Z are lower-cased.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()
HELD_TERMS = 700_000
RATE_SCALE = 10**9
BLOCK_CELLS = 1 << 20


def rates(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed rates of counts, exact for totals up to 9 * 10^13."""
    whole = totals + terms
    high, rest = np.divmod((counts + 1) * 10**5, whole)
    return 1 + high * 10**4 + rest * 10**4 // whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def merged_stripes(batch: pa.RecordBatch, least_documents: int) -> pa.RecordBatch:
    """The stripes of a batch sorted by lang and term, merged by these.

    Terms in fewer than `least_documents` documents are left out, but for the
    last one, which may go on in another batch.
    """
    def starts() -> np.ndarray:
        changes = [pc.not_equal(c.slice(1), c.slice(0, len(batch) - 1)).to_numpy(zero_copy_only=False) for c in batch.columns[:2]]
        return np.flatnonzero(np.append(True, changes[0] | changes[1]))

    first = starts()
    kept = np.add.reduceat(batch.column(2).to_numpy(), first) >= least_documents
    kept[-1] = True
    batch = batch.filter(pa.array(np.repeat(kept, np.diff(np.append(first, len(batch))))))
    first = starts()
    term = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(batch))))
    names = batch.column(3).flatten().dictionary_encode()
    cells = term[pc.list_parent_indices(batch.column(3)).to_numpy()] * len(names.dictionary) + names.indices.to_numpy()
    order = np.argsort(cells, kind="stable")
    cells, at = np.unique(cells[order], return_index=True)
    counts = np.add.reduceat(batch.column(4).flatten().to_numpy()[order], at)
    ends = pa.array(np.searchsorted(cells // len(names.dictionary), np.arange(len(first) + 1)), pa.int32())
    sources = names.dictionary.take(pa.array(cells % len(names.dictionary)))
    return pa.RecordBatch.from_arrays([
        *(c.take(pa.array(first)) for c in batch.columns[:2]),
        pa.array(np.add.reduceat(batch.column(2).to_numpy(), first)),
        pa.ListArray.from_arrays(ends, sources, type=batch.column(3).type),
        pa.ListArray.from_arrays(ends, pa.array(counts), type=batch.column(4).type),
    ], schema=batch.schema)


def stripes(documents: DataFrame, least_documents: int) -> DataFrame:
    """lang, term, documents, sources, counts: a row for each term that enough documents hold."""
    types = "lang string, term string, documents long, sources array<string>, counts array<long>"
    schema = pa.schema([
        ("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()),
        ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
    ])

    def spilled(held: dict[str, dict[str, tuple[Counter, Counter]]]) -> Iterator[pa.RecordBatch]:
        for lang, sources in held.items():
            merged = pa.concat_tables(
                pa.table({
                    "term": pa.array(list(counts), pa.binary()), "documents": pa.array([documents[term] for term in counts], pa.int64()),
                    "sources": pa.repeat(source, len(counts)), "counts": pa.array(list(counts.values()), pa.int64()),
                })
                for source, (documents, counts) in sources.items()
            )
            merged = merged.group_by("term", use_threads=False).aggregate([("documents", "sum"), ("sources", "list"), ("counts", "list")])
            for batch in merged.combine_chunks().to_batches(max_chunksize=10_000):
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, len(batch)), batch["term"].cast(pa.string()), batch["documents_sum"], batch["sources_list"], batch["counts_list"],
                ], schema=schema)

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: defaultdict(lambda: (Counter(), Counter())))
        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for part in text_slices(batch.column(2)):
                for text, (lang, source) in zip(part.cast(pa.large_binary()).to_pylist(), groups):
                    words = text.translate(TERM_BYTES).split()
                    documents, counts = held[lang][source]
                    documents.update(set(words))
                    counts.update(words)
                if sum(len(counts) for sources in held.values() for _, counts in sources.values()) > HELD_TERMS:
                    yield from spilled(held)
                    held.clear()
        yield from spilled(held)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One stripe for each term; the last of a batch waits for the next batch, merged so far."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                done = merged_stripes(pa.concat_batches([*waiting, batch]), least_documents)
                waiting = [done.slice(len(done) - 1)]
                yield done.slice(0, len(done) - 1)
        yield from (last.filter(pc.greater_equal(last.column(2), least_documents)) for last in waiting)

    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (
        texts.mapInArrow(folded, types)
        .repartition("lang", "term").sortWithinPartitions("lang", "term")
        .mapInArrow(merged, types)
    )


def source_divergences(
    spark: SparkSession, documents: DataFrame, least_documents: int = 3, most_terms: int = 200,
) -> DataFrame:
    """lang, source, part, item, value and rank for each source of each language.

    Part `pair` has the divergence from every other source of the language,
    summed over all its kept terms. Part `term` has the terms that the source
    uses more than its language does, the `most_terms` furthest. Ranks start at
    1 with the highest value; ties go by item. A term is kept if
    `least_documents` documents of the language hold it; each row is a document.
    A NULL text, language or source is ''. A source without terms still has its
    pairs, and a language with one source has none. Of `documents`, lang, source
    and text are read.

    The driver and every task hold one number for each source of each language:
    the result has a row for each pair of them.
    """
    kept = stored(spark, stripes(documents, least_documents), "stripes")
    vocabulary = {r.lang: r.terms for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one"))
    totals = totals.groupBy("lang", F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("total"))
    groups = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.join(totals, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sizes[r.lang][r.source] = r.total or 0
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def diverging(rows: Iterator[tuple]) -> Iterator[tuple]:
        pairs: dict[str, np.ndarray] = {}
        best: dict[tuple[str, str], list[tuple[int, str]]] = defaultdict(list)
        for lang, group in groupby(rows, key=lambda row: row[0]):
            names, terms = list(sizes[lang]), vocabulary[lang]
            places = {name: i for i, name in enumerate(names)}
            total = np.array(list(sizes[lang].values()), np.int64)
            sums = pairs.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
            block: list[tuple[str, list[str], list[int]]] = []

            def summed() -> None:
                counts = np.zeros((len(block), len(names)), np.int64)
                for row, (_, sources, numbers) in zip(counts, block):
                    row[[places[s] for s in sources]] = numbers
                p = rates(counts, total, terms)
                q = rates(counts.sum(axis=1), total.sum(), terms)[:, None]
                for i in range(len(names)):
                    sums[i] += divergence(p[:, i : i + 1], p).sum(axis=0)
                more = np.where((counts > 0) & (p > q), divergence(p, q), -1)
                for values, source in zip(more.T, names):
                    least = np.partition(values, -most_terms)[-most_terms] if len(values) > most_terms else 0
                    found = best[lang, source]
                    found += [(-int(values[t]), block[t][0]) for t in np.flatnonzero(values >= max(least, 0))]
                    if len(found) > 2 * most_terms:
                        found[:] = nsmallest(most_terms, found)
                block.clear()

            for _, term, _, sources, numbers in group:
                block.append((term, sources, numbers))
                if len(block) * len(names) >= BLOCK_CELLS:
                    summed()
            summed()
        for lang, sums in pairs.items():
            names = list(sizes[lang])
            yield from ((lang, a, "pair", b, int(sums[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j)
        for (lang, source), found in best.items():
            yield from ((lang, source, "term", term, -value) for value, term in nsmallest(most_terms, found))

    parts = kept.mapInArrow(
        lambda batches: row_batches(diverging(each_row(batches)), schema),
        "lang string, source string, part string, item string, value long",
    )
    # Languages without a kept term have pairs too; each has the value 0.
    other = groups.withColumnRenamed("source", "item")
    none = groups.join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = parts.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
