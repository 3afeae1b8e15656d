"""Helpers for functions that receive text columns as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about `limit` bytes; NULL is ''.

    One text longer than the limit makes a slice of its own, so memory
    follows the limit and the longest text, not the batch.
    """
    texts = texts.fill_null("")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield texts.slice(at, end - at)
        at = end


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The slices as lists of UTF-8 texts."""
    for part in text_slices(texts, limit):
        yield part.cast(pa.large_binary()).to_pylist()


def joined(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a block in one array, and where each text starts and ends.

    A space stands after each text, so no word reaches into the next one.
    """
    data = np.frombuffer(b" ".join([*block, b""]), np.uint8)
    ends = np.cumsum([0] + [len(t) + 1 for t in block])
    return data, ends


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows of plain values as an Arrow batch."""
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def each_row(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[tuple]:
    """The rows of all batches, of which `size` at a time become Python values."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, size).columns))


def row_batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of plain values as Arrow batches of about `limit` bytes."""
    ready, size = [], 0
    for row in rows:
        ready.append(row)
        size += 50 + sum(len(value) for value in row if isinstance(value, (str, bytes, list)))
        if size > limit:
            yield record_batch(ready, schema)
            ready, size = [], 0
    yield record_batch(ready, schema)
