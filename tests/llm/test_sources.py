"""Divergences of sources, against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

from reckon.llm import sources
from reckon.llm.sources import source_divergences

SCHEMA = "doc_id long, text string, lang string, source string, term string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(rows, least, most):
    """The expected rows, from dictionaries of all counts."""
    held, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, _ in rows:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        held[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    expected = set()
    for lang, groups in counts.items():
        terms = [t for t, n in held[lang].items() if n >= least]
        groups = dict(groups)
        everywhere = sum(groups.values(), Counter())

        def rates(found):
            total = sum(found[t] for t in terms)
            return {t: 1 + 10**9 * (found[t] + 1) // (total + len(terms)) for t in terms}

        usual, own = rates(everywhere), {source: rates(found) for source, found in groups.items()}
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), o) for o, q in own.items() if o != source]
            words = [(-((p[t] - usual[t]) ** 2 // usual[t]), t) for t in terms if groups[source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:most])):
                expected |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return expected


def found(spark, rows, least=3, most=200):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in source_divergences(spark, df, least, most).collect()]
    assert len(set(got)) == len(got)
    return set(got)


def documents(seed):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "é", "zu", "ÀB", "q_") for b in ("x", "Y", "ß", "9k", "-")]
    rows = [
        (i, " ".join(draw.choices(words, k=draw.randrange(30))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None]), "x")
        for i in range(120)
    ]
    return [*rows, *rows[:5], (None, None, "fr", "a", "x"), (1, "", "fr", "b", "x"), (2, "one two", "it", "a", "x"), (3, "word " * 50_000, "en", "a", "x")]


def test_equals_plain_counts(spark):
    rows = documents(1)
    assert found(spark, rows) == counted(rows, 3, 200)
    assert found(spark, rows, least=1, most=3) == counted(rows, 1, 3)


def test_small_stripes_and_blocks_change_nothing(spark, monkeypatch):
    rows = documents(2)
    expected = counted(rows, 3, 200)
    monkeypatch.setattr(sources, "HELD_TERMS", 5)
    monkeypatch.setattr(sources, "BLOCK_CELLS", 7)
    assert found(spark, rows) == expected


def test_empty_table(spark):
    assert found(spark, []) == set()


def test_terms_that_go_on_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(sources, "HELD_TERMS", 5)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        rows = documents(4)
        assert found(spark, rows) == counted(rows, 3, 200)
    finally:
        spark.conf.set(size, before)
