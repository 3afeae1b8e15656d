"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

The pieces that fit a text form a lattice. A forward Viterbi pass gives the
best score up to every position. Those scores are exact estimates for an
A-star search that runs backward over the lattice and so meets the
segmentations in order of score. No piece reaches over the start of a word,
so each word is searched once and the texts combine the results.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.blocks import record_batch, text_slices

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}\\n]*|\\n|[^{SPACE}\\n]+")
UNKNOWN_PENALTY = 10.0


class PieceLattice:
    """Segmentation with the pieces, scores and byte pieces of a model."""

    def __init__(self, model: bytes, kept: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        usual = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.pieces = {vocabulary.id_to_piece(i): (vocabulary.get_score(i), i) for i in usual}
        self.bytes = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.texts = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        # A tree of characters: each node has a piece's score and ids, if one ends there, and its children.
        self.tree: dict[str, tuple] = {}
        for piece in sorted(self.pieces, key=len):
            node = self.tree
            for character in piece[:-1]:
                node = node.setdefault(character, (float("-inf"), (), {}))[2]
            score, i = self.pieces[piece]
            node[piece[-1]] = (score, (i,), {})
        self.longest = max(map(len, self.pieces))
        self.unknown = min((s for s, _ in self.pieces.values() if s > -1e8), default=0.0) - UNKNOWN_PENALTY
        self.kept = kept
        self.known: dict[str, tuple[bytes, float, float]] = {}

    def spelt(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in character.encode())

    def edges(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """(start, score, ids) of the pieces that end at a position."""
        for start in range(max(0, end - self.longest), end):
            found = self.pieces.get(word[start:end])
            if found:
                yield start, found[0], (found[1],)
            elif start == end - 1:
                yield start, self.unknown, self.spelt(word[start])

    def forward(self, word: str) -> tuple[list[float], list[float], list[tuple[int, tuple[int, ...]]]]:
        """Best score up to each position, its lead over the next way, and its last piece."""
        size = len(word)
        best, second = [float("-inf")] * (size + 1), [float("-inf")] * (size + 1)
        last: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        best[0] = 0.0
        tree = self.tree
        for start, character in enumerate(word):
            before = best[start]
            found = tree.get(character)
            end = start + 1
            if not (found and found[1]):
                score = before + self.unknown
                if score > best[end]:
                    best[end], second[end], last[end] = score, best[end], (start, self.spelt(character))
                elif score > second[end]:
                    second[end] = score
            while found:
                score, ids, children = found
                if ids:
                    score += before
                    if score > best[end]:
                        best[end], second[end], last[end] = score, best[end], (start, ids)
                    elif score > second[end]:
                        second[end] = score
                if end == size or not children:
                    break
                found = children.get(word[end])
                end += 1
        return best, [a - b for a, b in zip(best, second)], last

    def best(self, word: str) -> tuple[bytes, float, float]:
        """Ids of the best segmentation, its score, and its lead over the second."""
        best, lead, last = self.forward(word)
        parts, at, gap = [], len(word), float("inf")
        while at:
            gap = min(gap, lead[at])
            at, ids = last[at]
            parts.append(ids)
        flat = [i for ids in reversed(parts) for i in ids]
        return struct.pack(f"<{len(flat)}I", *flat), best[-1], gap

    def n_best(self, word: str, count: int) -> list[tuple[float, bytes]]:
        """The `count` best segmentations of a word, by backward A-star search."""
        best = self.forward(word)[0]
        found: list[tuple[float, bytes]] = []
        waiting = [(-best[-1], 0, len(word), 0.0, ())]
        number = 0
        while waiting and len(found) < count:
            _, _, at, behind, ids = heapq.heappop(waiting)
            if at == 0:
                found.append((behind, struct.pack(f"<{len(ids)}I", *ids)))
                continue
            for start, score, new in self.edges(word, at):
                number += 1
                heapq.heappush(waiting, (-(best[start] + score + behind), number, start, score + behind, new + ids))
        return found

    def encode(self, text: str, count: int = 1) -> list[tuple[float, bytes]]:
        """(score, ids) of the `count` best segmentations of a text, best first.

        Only the count - 1 words with the narrowest leads can differ from
        their best segmentation: any other change scores less than theirs.
        """
        if not text:
            return [(0.0, b"")]
        if len(self.known) > self.kept:
            self.known = {}
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.best(word)
        parts, scores, leads = zip(*map(known.__getitem__, words))
        total = sum(scores)
        ways: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for i in heapq.nsmallest(count - 1, range(len(words)), key=leads.__getitem__):
            others = [(score - scores[i], {i: ids}) for score, ids in self.n_best(words[i], count)[1:]]
            both = [(a + b, x | y) for a, x in ways for b, y in [(0.0, {}), *others]]
            ways = heapq.nlargest(count, both, key=lambda way: way[0])
        return [
            (total + change, b"".join([new.get(i, p) for i, p in enumerate(parts)] if new else parts))
            for change, new in ways
        ]

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        texts = self.texts
        return b"".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()])[1:].decode()


@lru_cache(maxsize=1)
def piece_lattice(model: bytes) -> PieceLattice:
    """The lattice of this Python worker, kept between its tasks."""
    return PieceLattice(model)


def segment_documents(documents: DataFrame, model_file: str, count: int = 3) -> DataFrame:
    """doc_id, rank, score, ids and restored: the `count` best segmentations.

    Every document has rank 1; a text with fewer segmentations has fewer rows.
    `ids` are little-endian unsigned 32-bit numbers. `restored` tells whether
    they decode to the text again. A NULL text is '', which has one empty
    segmentation. Characters without a piece are spelt in bytes. Of the
    documents, doc_id and text are read.
    """
    model = Path(model_file).read_bytes()
    schema = pa.schema([
        ("doc_id", pa.int64()), ("rank", pa.int32()), ("score", pa.float64()), ("ids", pa.binary()), ("restored", pa.bool_()),
    ])

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for part in text_slices(batch.column(1)):
                yield record_batch([
                    (doc_id, rank, score, ids, lattice.decode(ids) == text)
                    for text, doc_id in zip(part.to_pylist(), doc_ids)
                    for rank, (score, ids) in enumerate(lattice.encode(text, count), 1)
                ], schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        segmented, "doc_id long, rank int, score double, ids binary, restored boolean"
    )
