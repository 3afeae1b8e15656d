"""Similar documents, against a comparison of all pairs of small tables."""

import random
from itertools import combinations

import pytest

from reckon.llm.forest import similar_documents

SCHEMA = "doc_id long, text string, set_id string, label string"


def compared(rows, percent):
    """{(doc_id, n_shingles, component_id, kept)} by comparing all pairs."""
    sets = []
    for _, text, _, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    found = []
    for (doc_id, *_), shingles, g in zip(rows, sets, group):
        ids = [r[0] for r, other in zip(rows, group) if other == g and r[0] is not None]
        least = min(ids, default=None) if shingles else doc_id
        found.append((doc_id, len(shingles), least, doc_id == least))
    return sorted(found, key=str)


def texts(seed, copies):
    """Made-up texts: unrelated ones, and copies of one text with a few words changed."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    base = draw.choices(words, k=150)
    rows = []
    for i in range(copies):
        text = list(base)
        for _ in range(draw.choice([0, 1, 1, 2, 3, 4, 6])):
            text[draw.randrange(150)] = draw.choice(words)
        rows.append((1000 - i, " ".join(text), "x", "y"))
    return rows + [(2000 + i, " ".join(draw.choices(words, k=60)), "x", "y") for i in range(30)]


@pytest.mark.parametrize("region_sets", [2000, 20])
def test_components_equal_all_pairs(spark, region_sets):
    odd = [
        (1, None, "x", "y"), (2, "", "x", "y"), (3, " \n\t", "x", "y"), (4, "One two", "x", "y"), (5, "one\vTWO ", "x", "y"),
        (6, "É é", "x", "y"), (7, "é é", "x", "y"), (None, "one two", "x", "y"), (None, "no other text", "x", "y"),
        (8, "long " * 30_000, "x", "y"), (9, "long " * 20_000 + "end", "x", "y"), (4, "One two", "x", "y"), (4, "a b c d e f", "x", "y"),
    ]
    rows = texts(region_sets, 90) + odd
    found = similar_documents(spark, spark.createDataFrame(rows, SCHEMA), percent=85, region_sets=region_sets)
    assert sorted((tuple(r) for r in found.collect()), key=str) == compared(rows, 85)


def test_empty_table(spark):
    assert similar_documents(spark, spark.createDataFrame([], SCHEMA)).collect() == []
