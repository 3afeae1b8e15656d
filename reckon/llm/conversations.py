"""Repair of the turn structure of chat conversations.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. The cheapest edits that lead there are the
shortest path through a small graph: its nodes are (turns read, role of the last
turn kept), its edges keep, relabel or delete the next turn, or put in an empty
one. Each path has one integer as its weight. The high digits add up the cost,
and each edge writes the letter of its edit into the next low digit, so the
smallest integer is the cheapest repair and, among those, the first by letters.
Digits that a path does not use stay zero, below every letter.

Long conversations are searched in blocks of turns. At the end of a block every
role keeps its best path, and their order goes on as one digit, so integers stay
short and the result is that of a single search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.blocks import each_row, row_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 64
DIGIT = 3  # bits
LETTERS = " DIKR"
# The role that may follow each role; "" is the start. A system turn may start too.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
INSERT, RELABEL, DELETE, TRUNCATED = 3, 3, 4, 3
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class Search:
    """The best edits so far for each role that the last turn kept can have."""

    def __init__(self):
        self.paths = {"": (0, 0, None)}  # role: (cost, place among the paths, edits)

    def read(self, turns: list[tuple[str, str]], last: bool = False) -> None:
        """Extend the paths by a block of (role letter, fault) turns."""
        width = 3 * len(turns) + 3  # two inserts before each turn and at the end, and the place
        # role: (weight, digits used, role before the block)
        at = {r: (cost << width * DIGIT | place << (width - 1) * DIGIT, 1, r) for r, (cost, place, _) in self.paths.items()}

        def edge(path: tuple[int, int, str], letter: str, cost: int) -> tuple[int, int, str]:
            weight, used, origin = path
            digit = LETTERS.index(letter) << (width - 1 - used) * DIGIT
            return weight + (cost << width * DIGIT) + digit, used + 1, origin

        def with_inserts(paths: dict[str, tuple[int, int, str]]) -> dict[str, tuple[int, int, str]]:
            paths = dict(paths)
            for _ in range(2):
                for role, path in list(paths.items()):
                    new, way = NEXT_ROLE[role], edge(path, "I", INSERT)
                    paths[new] = min(paths.get(new, way), way)
            return paths

        for role, fault in turns:
            after: dict[str, tuple[int, int, str]] = {}
            for before, path in with_inserts(at).items():
                ways = [(before, edge(path, "D", DELETE))]
                if fault not in ("blank", "duplicate"):
                    new, extra = NEXT_ROLE[before], TRUNCATED if fault else 0
                    ways.append((new, edge(path, "R", RELABEL + extra)))
                    if role == new or (role == "s" and before == ""):
                        ways.append((role, edge(path, "K", extra)))
                for new, way in ways:
                    after[new] = min(after.get(new, way), way)
            at = after
        if last:
            ends = with_inserts(at)
            at = {"": min(ends[role] for role in ("", "a") if role in ends)}
        letters = (1 << width * DIGIT) - 1
        places = sorted(weight & letters for weight, _, _ in at.values())
        self.paths = {
            role: (
                weight >> width * DIGIT, places.index(weight & letters),
                (self.paths[origin][2], "".join(LETTERS[weight >> (width - 1 - i) * DIGIT & 7] for i in range(1, used))),
            )
            for role, (weight, used, origin) in at.items()
        }

    def end(self, turns: list[tuple[str, str]]) -> tuple[int, str]:
        """Cost and letters of the cheapest repair, with these turns as the last ones."""
        self.read(turns, last=True)
        cost, _, edits = self.paths[""]
        parts = []
        while edits:
            edits, part = edits
            parts.append(part)
        return cost, "".join(reversed(parts))


def ordered_turns(turns: DataFrame, *more: Column) -> DataFrame:
    """conv_id, turn, role and text_key, which put turns in order, and more columns."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text).alias("text_key"), *more,
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, faults by kind, cost and audit.

    Turns are read by `turn`, those without a number first; equal numbers go by
    role and text. A turn has one fault at most: blank text, a role and text
    that stood earlier, or an end without `.`, `!` or `?`. `gaps` counts the
    numbers missing between the first and the last, `illegal` the neighbours
    that a sound conversation does not have. `audit` has a letter for each
    edit: D delete, I insert, K keep, R relabel. Blank and repeated turns are
    always deleted. A NULL role or text is a space, and a role counts by its
    first letter. NULL conv_ids are one conversation; without turns there is no
    row. Other columns are not read.
    """
    ending = F.right(F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(ending == "", "blank").when(ending.isin(".", "!", "?"), "").otherwise("truncated")
    rows = ordered_turns(turns, fault.alias("fault"))
    # A row without a fault stands just before the first turn of each role and text.
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("first")
    first = rows.groupBy("conv_id", "role", "text_key").agg(earliest)
    first = first.select("conv_id", "first.turn", "role", "text_key", F.lit(None).cast("string").alias("fault"))
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("cost", pa.int64()), ("audit", pa.string())])

    def planned(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            counts = dict.fromkeys(COUNTS, 0)
            search, block, before, new = Search(), [], None, False
            numbers, lowest, highest = 0, None, None
            for _, turn, role, _, fault in group:
                if fault is None:
                    new = True
                    continue
                if fault != "blank" and not new:
                    fault = "duplicate"
                new = False
                if turn is not None and turn != highest:
                    numbers, lowest, highest = numbers + 1, turn if lowest is None else lowest, turn
                if fault:
                    counts[fault] += 1
                if before is not None and before + role[:1] not in LEGAL_NEIGHBOURS:
                    counts["illegal"] += 1
                before = role[:1]
                block.append((before, fault))
                if len(block) == BLOCK_TURNS:
                    search.read(block)
                    block = []
            counts["gaps"] = highest - lowest + 1 - numbers if numbers else 0
            yield conv_id, *counts.values(), *search.end(block)

    return (
        first.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_key", "fault")
        .mapInArrow(lambda batches: row_batches(planned(each_row(batches)), schema), ", ".join(f"{c} long" for c in ["conv_id", *COUNTS, "cost"]) + ", audit string")
    )


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position, edit, role, text.

    `plans` is what `plan_repairs` returns for the same turns. All turns of a
    conversation follow each other by position in one partition. They pass
    through a task one after another and are never held together.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    none = F.lit(None)
    first = plans.select(
        "conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text_key"), F.col("audit").alias("text"),
    )
    rows = first.unionByName(ordered_turns(turns, F.coalesce("text", F.lit(" ")).alias("text")))

    def edited(group: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, _, _, _, audit = next(group)
        state, position = "", 0
        for edit in audit:
            if edit != "I":
                _, _, role, _, text = next(group)
            if edit == "D":
                continue
            if edit == "K":
                state = role[:1]
            else:
                state = NEXT_ROLE[state]
                role, text = ROLE_NAMES[state], "" if edit == "I" else text
            yield conv_id, position, edit, role, text
            position += 1

    def applied(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[0]):
            yield from edited(group)

    # Only the plan's own row has no role, so it comes first.
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("role").isNotNull(), "turn", "role", "text_key")
        .mapInArrow(lambda batches: row_batches(applied(each_row(batches)), schema), "conv_id long, position long, edit string, role string, text string")
    )
