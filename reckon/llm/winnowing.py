"""Document fingerprints by winnowing, and their likeness to other texts.

Every run of `gram` characters is hashed. In every window of hashes the least
one is kept, the rightmost if several are equal, with its position. Texts
that share a passage of gram + window - 1 characters share a kept hash. The
first windows grow from one hash, so texts that start with the same `gram`
characters share one too, however short they are.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 16
LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes and their positions; `gram` and `window` are powers of two.

    A text shorter than a gram has one hash, of all of it; '' has none.
    """
    if len(text) < gram:
        whole = [zlib.crc32(text.encode("utf-8", "surrogatepass"))] if text else []
        return np.array(whole, np.uint32), np.zeros(len(whole), np.int32)
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes += np.uint64(1)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    base, width = 0xD6E8FEB86659FD93, 1
    while width < gram:  # from grams of one width to grams of twice that width
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        base, width = base * base % 2**64, 2 * width
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    least = (hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64))  # later ones are smaller
    width, window = 1, min(window, len(least))
    growing = np.minimum.accumulate(least[: window - 1])
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    least = np.concatenate([growing, least])
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), (LOW - (kept & LOW)).astype(np.int32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes as a part of all distinct ones; 1 for two empty texts."""
    first, second = set(a.tolist()), set(b.tolist())
    both = len(first | second)
    return len(first & second) / both if both else 1.0


def with_half_of(text: str, other: str) -> str:
    """`text` with its last half replaced by as much of the start of `other`."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def ordered_runs(documents: DataFrame, runs: int) -> DataFrame:
    """doc_id, text, run and ahead: documents dealt into runs of ascending doc_id.

    Each run also holds, marked `ahead`, the first document of the next run,
    and the last run that of the first. Runs are cut at doc_ids chosen by a
    hash, about 32 for each run, which only evens out their sizes.
    """
    ids = documents.select("doc_id")
    total, first = ids.agg(F.count("*"), F.min("doc_id")).first()
    step = max(1, total // (32 * runs))
    marks = ids.where((F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)).distinct().orderBy("doc_id").collect()
    bounds = np.array(sorted({first, *(r.doc_id for r in marks[16::32])} - {None}), np.int64)
    last = max(0, len(bounds) - 1)

    @F.arrow_udf("int")
    def run_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False), "right") - 1
        return pa.array(np.maximum(found, 0), pa.int32())

    placed = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    placed = placed.withColumn("run", run_of("doc_id"))
    here = F.struct("run", F.lit(False).alias("ahead"))
    before = F.when(F.col("run") == 0, F.lit(last)).otherwise(F.col("run") - 1)
    starts = F.get(F.array(*map(F.lit, bounds.tolist())), F.col("run")) if len(bounds) else F.lit(None)
    begins = F.col("doc_id").isNull() | (F.col("doc_id") == starts)
    places = F.when(begins, F.array(here, F.struct(before.alias("run"), F.lit(True).alias("ahead")))).otherwise(F.array(here))
    return placed.select("doc_id", "text", F.inline(places))


FINGERPRINTED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, positions array<int>, "
    "edited_fingerprint binary, near_edited double, near_next double"
)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of its edited text, and likenesses.

    The edited text is the document with its last half replaced by the start
    of the next document in ascending doc_id; the last is followed by the
    first. Under 16 characters, half a text is shorter than a gram, and
    near_edited may be 0. A NULL text is ''. Rows that repeat a doc_id follow each other in
    the order of their texts' hashes; a NULL doc_id comes first. Fingerprints
    are 32-bit hashes, most significant byte first, in order of `positions`.
    Texts travel once, to the run of their neighbours.
    """
    spark = documents.sparkSession
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()),
        ("positions", pa.list_(pa.int32())), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ])

    def row(doc_id: int, text: str, own: tuple, following: str, next_hashes: np.ndarray) -> tuple:
        edited = with_half_of(text, following)
        hashes, positions = own
        edited_hashes = winnow(edited)[0]
        return (
            doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            hashes.astype(">u4").tobytes(), positions, edited_hashes.astype(">u4").tobytes(),
            likeness(hashes, edited_hashes), likeness(hashes, next_hashes),
        )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = []
                for run, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns)):
                    kept = winnow(text)
                    if before and before[0] == run and not before[1]:
                        rows.append(row(*before[2:], text, kept[0]))
                    before = run, ahead, doc_id, text, kept
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(schema), schema)], schema=schema
                )

    placed = ordered_runs(documents, runs)
    return (
        placed.repartition("run").sortWithinPartitions("run", "ahead", "doc_id", F.xxhash64("text"))
        .select("run", "ahead", "doc_id", "text").mapInArrow(compared, FINGERPRINTED)
    )
