"""Near texts and traced records against a comparison of all pairs, on made-up rows."""

import random

import pytest

from reckon.operators.near_texts import _meeting_points, near_texts, trace_extra_records


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "🙂"]) + text[at + rng.randrange(2):]
    return text


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "text string")


@pytest.mark.parametrize("edits", [0, 1, 3])
def test_all_near_pairs_are_found(spark, edits):
    rng = random.Random(edits)
    left = ["", "a", "abc", None, "aaaa", "a" * 40, "ab" * 30, "é" * 16]
    left += ["".join(rng.choices("abé ", k=rng.randrange(40))) for _ in range(60)]
    right = [edited(rng, text or "", rng.randrange(5)) for text in left for _ in range(2)] + [None, ""]
    found = [tuple(r) for r in near_texts(texts(spark, left), texts(spark, right), edits).collect()]
    pairs = [(a, b) for a in set(left) - {None} for b in set(right) - {None}]
    assert sorted(found) == sorted((a, b, distance(a, b)) for a, b in pairs if distance(a, b) <= edits)


def test_few_texts_meet_by_chance_even_if_made_of_the_same_syllables(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices(["ard", "bé", "sø", "nex"], k=3))
    left, right = ([" ".join(word() for _ in range(5)) for _ in range(1000)] for _ in range(2))
    points = [_meeting_points(texts(spark, side).distinct(), 3, moved) for side, moved in ((left, True), (right, False))]
    assert points[0].join(points[1].select("point"), "point").count() < 2000


def test_long_texts_and_no_texts(spark):
    long = "x" * 5000
    found = near_texts(texts(spark, [long]), texts(spark, [long + "yz", long + "wxyz"]))
    assert [(len(r.right), r.distance) for r in found.collect()] == [(5002, 2)]
    assert near_texts(texts(spark, []), texts(spark, [long])).count() == 0
    with pytest.raises(ValueError, match="edits"):
        near_texts(texts(spark, []), texts(spark, []), 4)


def test_extra_records_are_traced_to_every_near_source_key(spark):
    schema = "id {}, name string, city string"
    source = spark.createDataFrame(
        [("1", "Ann Archer", "Oslo"), ("2", "ann archer", "Olso"), ("2", "far away", None), ("3", "Bo", None),
         (None, "Ann Archer", "Oslo"), ("4", "Somebody Else", "Rome")], schema.format("string"),
    )
    target = spark.createDataFrame(
        [(1, "Ann Archer", "Oslo"), (7, "nn archer", "OSLO"), (7, "nn archer", "OSLO"), (8, "Bo", ""), (9, "zzzzzzzzz", "")],
        schema.format("int"),
    )
    found = trace_extra_records(source, target, "id", "name,city")
    assert found.columns == ["id", "source_id", "distance"]
    assert sorted((int(a), int(b), d) for a, b, d in found.collect()) == [(7, 1, 1), (7, 2, 3), (8, 3, 0)]
