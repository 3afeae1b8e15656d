"""Nearest vectors by exact block products.

Vectors are scaled to length 1 and rounded to 8-bit codes. A block of queries
meets a block of candidates in one matrix product of codes, which gives every
cosine with a known error bound. Only pairs that the bound can't rule out are
computed again, in double precision on the original vectors. A heap for each
query keeps the nearest. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.blocks import record_batch

PAIRS_AT_ONCE = 1 << 16


@dataclass
class Block:
    """Vectors with their ids, 8-bit codes, scales and rounding errors."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        unit = self.vectors / self.lengths[:, None]
        self.scales = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(unit - self.codes * self.scales[:, None], axis=1)


def without_spare_copies(block: Block, count: int) -> Block:
    """At most count + 1 equal vectors each: larger ids can't be among the nearest."""
    order = np.lexsort((block.ids, *block.vectors.T))
    same = (block.vectors[order][1:] == block.vectors[order][:-1]).all(axis=1)
    starts = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
    kept = order[np.arange(len(order)) - starts <= count]
    return Block(block.ids[kept], block.vectors[kept])


def nearest_in_tile(queries: Block, candidates: Block, count: int) -> Iterator[tuple[int, float, int]]:
    """(query row, cosine, id) of pairs that may be among the `count` nearest."""
    # Products of codes are whole numbers far below 2^53, so they are exact.
    products = queries.codes.astype(np.float64) @ candidates.codes.astype(np.float64).T
    near = products * queries.scales[:, None] * candidates.scales
    bound = queries.errors[:, None] * (1 + candidates.errors) + candidates.errors + 1e-9
    own = queries.ids[:, None] == candidates.ids
    lower = np.where(own, -np.inf, near - bound)
    if lower.shape[1] > count:
        least = np.partition(lower, -count, axis=1)[:, -count, None]
        rows, columns = np.nonzero((near + bound >= least) & ~own)
    else:
        rows, columns = np.nonzero(~own)
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        q, c = rows[at : at + PAIRS_AT_ONCE], columns[at : at + PAIRS_AT_ONCE]
        dots = (queries.vectors[q] * candidates.vectors[c]).sum(axis=1)
        cosines = dots / (queries.lengths[q] * candidates.lengths[c])
        yield from zip(q.tolist(), cosines.tolist(), candidates.ids[c].tolist())


def block(table: pa.Table) -> Block:
    """The rows (vec_id, embedding) of a group; all embeddings are equally long."""
    values = table.column("embedding").combine_chunks()
    return Block(table.column("vec_id").to_numpy(), values.flatten().to_numpy().reshape(len(table), -1))


def usable(table: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) that have a direction, and their length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
        .distinct().withColumn("length", F.size("embedding"))
    )


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, size: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score: the `count` nearest of each query.

    Both tables need vec_id and embedding. Score is the cosine of the original
    vectors in double precision; equal scores go to the smaller vec_id. A query
    is no candidate for itself. Vectors that are NULL, zero, or hold a NULL or
    non-finite component take no part, and neither does a NULL vec_id; rows
    that repeat a vec_id with the same vector count once. Only vectors of
    equal length are compared.

    Queries and candidates are dealt into blocks of about `size` rows, and
    each pair of blocks is a group of its own, so no task needs more than two
    blocks at a time.
    """
    of_queries, of_candidates = (-(-table.count() // size) or 1 for table in (queries, vectors))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own)
        return usable(table).select("*", number, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
        heaps: dict[int, list[tuple[float, int]]] = {}
        if len(asked) and len(offered):
            queries = block(asked)
            for row, score, vec_id in nearest_in_tile(queries, without_spare_copies(block(offered), count), count):
                keep_nearest(heaps.setdefault(int(queries.ids[row]), []), (score, -vec_id), count)
        return table_of(heaps)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query_id, score, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
                keep_nearest(heaps.setdefault(query_id, []), (score, -vec_id), count)
        rows = [
            (query_id, rank, -vec_id, score)
            for query_id, heap in heaps.items() for rank, (score, vec_id) in enumerate(sorted(heap, reverse=True), 1)
        ]
        yield record_batch(rows, pa.schema(
            [("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.float64())]
        ))

    keys = ["length", "query_block", "candidate_block"]
    asked = dealt(queries, "query_block", of_queries, "candidate_block", of_candidates)
    offered = dealt(vectors, "candidate_block", of_candidates, "query_block", of_queries).select(asked.columns)
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(tile, "query_id long, score double, vec_id long")
    return found.repartition("query_id").mapInArrow(merged, "query_id long, rank int, vec_id long, score double")


def keep_nearest(heap: list[tuple[float, int]], item: tuple[float, int], count: int) -> None:
    """Add an item to a heap of the `count` largest."""
    if len(heap) < count:
        heapq.heappush(heap, item)
    elif item > heap[0]:
        heapq.heapreplace(heap, item)


def table_of(heaps: dict[int, list[tuple[float, int]]]) -> pa.Table:
    """(query_id, score, vec_id) of everything on the heaps."""
    rows = [(query_id, score, -vec_id) for query_id, heap in heaps.items() for score, vec_id in heap]
    schema = pa.schema([("query_id", pa.int64()), ("score", pa.float64()), ("vec_id", pa.int64())])
    return pa.Table.from_batches([record_batch(rows, schema)])
