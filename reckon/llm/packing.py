"""Packing of tokenised documents into training sequences of one length.

Documents are tokenised, an end token is added, and whatever is longer than a
sequence is first cut into full ones. The remainders of many documents at a
time are placed by best-fit decreasing: longest first, each into the open
sequence with the least room that still holds it. A segment tree over the
remaining room finds that sequence in a few steps. Sequences that stay far
from full are cut at powers of two, which need no padding.

Every task packs the documents it reads, so nothing is shuffled, and a task
holds the tokens of `pool` remainders at most.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.blocks import record_batch, text_slices

ID_BYTES = 4
BLOCK_BYTES = 1 << 20
PACKED = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer:
    """Token ids of whole texts, by looking up their words.

    Made for tokenizers that lower-case, drop white space and take a run of
    punctuation after a letter as a token sequence of its own. The ids of a
    text are then those of its words in a row, and a word that ends in
    punctuation has the ids of both parts. About `kept` words are remembered:
    those that came up last, so common ones stay.
    """

    PUNCTUATION = ".,;:!?%&*$#"

    def __init__(self, definition: str, kept: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kept = kept
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        # Upper case matters to the names of special tokens alone.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        by_text = pc.ascii_split_whitespace(lowered)
        words = by_text.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // ID_BYTES
        starts = np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        each = sizes[order]
        ends = np.cumsum(each)
        places = np.repeat((starts[order] - ends + each).astype(np.int32), each)
        places += np.arange(len(places), dtype=np.int32)
        flat = np.frombuffer(b"".join(ids), "<u4")[places]
        bounds = np.concatenate([[0], ends])[np.asarray(by_text.offsets) - by_text.offsets[0].as_py()]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.kept // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        if earlier:
            known.update((word, earlier[word]) for word in words if word in earlier and word not in known)
        new = {word: word.rstrip(self.PUNCTUATION) for word in words if word not in known}
        whole = {word for word, stem in new.items() if len(stem) in (0, len(word)) or not stem.lower()[-1].isalpha()}
        ended = [(word, stem, word[len(stem) :]) for word, stem in new.items() if word not in whole]
        whole.update(stem for _, stem, _ in ended)
        whole.update(end for _, _, end in ended)
        whole = {word for word in whole if word not in known}
        # Plain small letters pass the steps before the merges unchanged.
        plain = [word for word in whole if word.isascii() and word.isalpha() and word.islower()]
        merge = self.tokenizer.model.tokenize
        for word in plain:
            ids = [token.id for token in merge(word)]
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        other = list(whole.difference(plain))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            ids = found.ids
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, stem, end in ended:
            known[word] = known[stem] + known[end]
        return [known[word] for word in words]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, kept: int) -> WordTokenizer:
    """The tokenizer of this Python worker, kept between its tasks."""
    return WordTokenizer(definition, kept)


class OpenSequences:
    """Open sequences by remaining room, found by a segment tree.

    A leaf holds the sequences with exactly that much room; an inner node
    tells whether any leaf below it holds one.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.at: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.at.setdefault(room, []).append(sequence)
        node = self.leaves + room
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least `length`, removed."""
        node = self.leaves + length
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger below the same parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.at[room].pop()
        if not self.at[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of the given lengths, grouped into sequences of `capacity`."""
    sequences: list[list[int]] = []
    open_ones = OpenSequences(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_ones.take_tightest(lengths[i])
        if found is None:
            found = capacity, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(i)
        if room > lengths[i]:
            open_ones.add(room - lengths[i], sequence)
    return sequences


def cut_at_powers_of_two(lengths: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """Parts (item, start, length) of a sequence, as sequences of 2^k tokens."""
    left = sum(lengths)
    item = start = 0
    while left:
        size = room = 1 << (left.bit_length() - 1)
        parts = []
        while room:
            length = min(room, lengths[item] - start)
            parts.append((item, start, length))
            room -= length
            start += length
            if start == lengths[item]:
                item, start = item + 1, 0
        yield parts
        left -= size


def pack(
    documents: Iterator[tuple[int, bytes]], capacity: int, pool: int, loose: int,
) -> Iterator[list[tuple[int, int, bytes, int]]]:
    """Sequences of pieces (doc_id, start, ids, tokens of the document)."""
    width = capacity * ID_BYTES
    rest: list[tuple[int, int, bytes, int]] = []

    def placed() -> Iterator[list[tuple[int, int, bytes, int]]]:
        for group in best_fit_decreasing([len(r[2]) // ID_BYTES for r in rest], capacity):
            pieces = [rest[i] for i in group]
            lengths = [len(p[2]) // ID_BYTES for p in pieces]
            if capacity - sum(lengths) <= loose:
                yield pieces
                continue
            for parts in cut_at_powers_of_two(lengths):
                yield [
                    (pieces[i][0], pieces[i][1] + at, pieces[i][2][at * ID_BYTES : (at + n) * ID_BYTES], pieces[i][3])
                    for i, at, n in parts
                ]

    for doc_id, ids in documents:
        tokens = len(ids) // ID_BYTES
        full = len(ids) - len(ids) % width
        for at in range(0, full, width):
            yield [(doc_id, at // ID_BYTES, ids[at : at + width], tokens)]
        if full < len(ids):
            rest.append((doc_id, full // ID_BYTES, ids[full:], tokens))
        if len(rest) == pool:
            yield from placed()
            rest = []
    yield from placed()


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, pool: int = 8192,
    loose: int = 64, kept_words: int = 1_000_000,
) -> DataFrame:
    """One row for each piece of a document in a packed sequence.

    `documents` needs doc_id and text; other columns are not read. A NULL or
    empty text is its end token alone. A repeated row is a document of its
    own. `ids` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; `start` counts the document's ids before it, `offset` the ids
    before it in its sequence. Only sequences that lack `loose` tokens or
    fewer are left to be padded. Each Python worker remembers the ids of about
    `kept_words` words, also after its task; fewer take less memory and more time.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(ID_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition, kept_words)

        def tokenised() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                ids = iter(batch.column(0).to_pylist())
                for block in text_slices(batch.column(1), BLOCK_BYTES):
                    for encoded in tokenizer.encode(block):
                        yield next(ids), encoded.tobytes() + end

        schema = pa.schema([
            ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ])
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for sequence in pack(tokenised(), capacity, pool, loose):
            offset = 0
            for doc_id, start, ids, tokens in sequence:
                length = len(ids) // ID_BYTES
                rows.append((doc_id, start, length, ids, tokens, sequence_id, offset))
                offset += length
            sequence_id += 1
            if len(rows) >= 1000:
                yield record_batch(rows, schema)
                rows = []
        yield record_batch(rows, schema)
        # The worker lives on, and later steps need the memory.
        pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(packed, PACKED)
