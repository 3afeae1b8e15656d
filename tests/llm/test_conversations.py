"""Repair of conversations, against an exhaustive search. All chat turns here are made up."""

import heapq
import random

import pytest

from reckon.llm.conversations import Search, apply_repairs, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def searched(turns):
    """(cost, letters) by trying edits in order of cost and letters."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 3, letters + "I", i, new))
        if i == len(turns):
            continue
        role, fault = turns[i]
        heapq.heappush(waiting, (cost + 4, letters + "D", i + 1, last))
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault == "truncated" else 0
            heapq.heappush(waiting, (cost + 3 + extra, letters + "R", i + 1, new))
            if role == new or role == "s" and last == "":
                heapq.heappush(waiting, (cost + extra, letters + "K", i + 1, role))


@pytest.mark.parametrize("block", [1, 2, 5, 64])
def test_search_equals_exhaustive_one(block):
    draw = random.Random(block)
    for _ in range(400):
        turns = [
            (draw.choice("uuaas "), draw.choice(["", "", "", "truncated", "blank", "duplicate"]))
            for _ in range(draw.randrange(14))
        ]
        search, rest = Search(), turns
        while len(rest) >= block:
            search.read(rest[:block])
            rest = rest[block:]
        assert search.end(rest) == searched(turns)


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    found = {r.conv_id: r for r in plans.collect()}
    texts = {}
    for r in sorted(apply_repairs(turns, plans).collect(), key=lambda r: (r.conv_id or -1, r.position)):
        texts.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return found, texts


def test_faults_and_repaired_texts(spark):
    found, texts = repaired(spark, [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 0, "user", "One.", "x"), (2, 0, "user", "One.", "x"), (2, 3, "assistant", "Two", "x"),
        (3, 0, "user", " \n", "x"),
        (4, None, None, "No role.", "x"), (4, 5, "assistant", None, "x"), (None, 1, "user", "No id.", "x"),
    ])
    assert found[1].audit == "KKK" and found[1].cost == 0 and found[1].illegal == 0
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal) == (2, 1, 1, 1)
    assert (found[2].cost, found[2].audit) == (7, "KDK")
    assert (found[3].blank, found[3].cost, found[3].audit) == (1, 4, "D") and 3 not in texts
    assert texts[1] == [("K", "system", "Be kind."), ("K", "user", "Hello?"), ("K", "assistant", "Hi.")]
    assert found[4].gaps == 0 and found[4].blank == 1
    assert texts[None] == [("K", "user", "No id."), ("I", "assistant", "")]


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." + "x" * (i % 9) + ".", "x") for i in range(2000)]
    found, texts = repaired(spark, rows + rows[:1])
    assert found[7].audit == "KD" + "K" * 1999 and found[7].duplicate == 1
    assert [t for _, _, t in texts[7]] == [r[3] for r in rows]
    assert repaired(spark, []) == ({}, {})
