"""Operators on texts against brute-force versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from reckon.llm import jobs, language, packing, passages, pieces, pii, simhash, toxicity, winnowing

ODD_TEXTS = [None, "", " \n\t", "a", "é ﬀ 漢字\x00", "same text here", "same text here", "x " * 3000, "word " * 20 + "\n" + "y" * 5000]


def sentence(random_, words, count):
    return " ".join(random_.choice(words) for _ in range(count))


@pytest.fixture(scope="module")
def words():
    random_ = random.Random(4)
    return ["".join(random_.choice("abcdefghij") for _ in range(5)) for _ in range(2000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with repeated rows, and columns whose names operators use themselves."""
    rows = [(i, t, "en", "x") for i, t in enumerate(ODD_TEXTS)] + [(1, "", "en", "x"), (None, "no id", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, start string")
    return frame.withColumn("score", F.lit(1)).withColumn("fingerprint", F.lit("z"))


def operators(spark, docs):
    model = language.train([("the cat sat", "en"), ("le chat est", "fr")] * 4, epochs=1)
    terms = toxicity.ToxicityModel({"same": 9.0}, 0.1, -2.0, 1.0)
    yield docs.select(language.identify(F.col("text"), model))
    yield docs.select(toxicity.toxicity(F.col("text"), terms))
    yield docs.select(pii.personal_spans(F.col("text")))
    yield simhash.near_duplicates(spark, docs)
    yield winnowing.fingerprint_documents(docs)


def test_odd_rows_and_empty_tables(spark, odd):
    for found in operators(spark, odd):
        assert found.count() == len(ODD_TEXTS) + 2
    for found in operators(spark, odd.limit(0)):
        assert found.count() == 0
    assert passages.repeated_passages(spark, odd).where("words < 16").count() == 0
    assert passages.repeated_passages(spark, odd.limit(0)).count() == 0


def test_language_of_unseen_texts():
    random_ = random.Random(1)
    words = {"en": "the of and thing that with ing".split(), "de": "der und ich ung keit über mit".split()}
    snippets = [(sentence(random_, words[k], 20), k) for k in words for _ in range(100)]
    model = language.train(snippets, epochs=4)
    texts = [(sentence(random_, words[k], n), k) for k in words for n in (5, 40, 400)]
    found = model.document_probabilities([t.encode() for t, _ in texts])
    assert [model.languages[i] for i in found.argmax(axis=1)] == [k for _, k in texts]
    assert np.allclose(found.sum(axis=1), 1)


def test_gradients_match_differences():
    random_ = np.random.default_rng(0)
    model = language.train([("abc", "a"), ("xyz", "b")], hidden=3, epochs=1)
    steps, labels = random_.integers(97, 103, (6, 4)).astype(np.uint8), np.array([0, 1, 0, 1])

    def loss():
        p = model.position_probabilities(steps)
        return -np.log(p[:, labels, np.arange(4)]).mean()

    found = language._batch_gradients(model, steps, labels)[1]
    weight = model.forward.recurrent
    for at in [(0, 0), (4, 1), (8, 2)]:
        kept = weight[at]
        weight[at] = kept + 0.01
        above = loss()
        weight[at] = kept - 0.01
        slope = (above - loss()) / 0.02
        weight[at] = kept
        assert abs(slope - found[at]) < 2e-3


def test_packing_keeps_every_token(spark, odd):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    pieces_ = packing.pack_documents(odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(ODD_TEXTS):
        own = pieces_[pieces_.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces_.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64


def test_word_tokenizer_equals_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    random_ = random.Random(10)
    parts = [*"aBKéÉİßΣ漢ﬁ🙂", *" \n\t\x0b\x1c\x85\xa0\u0301\u200b\x00", *".,!?$#@_-'’12", "<|endoftext|>", "<|", "|>", "'LL", " The "]
    texts = ["".join(random_.choice(parts) for _ in range(random_.randrange(12))) for _ in range(5000)]
    found = packing.WordTokenizer(tokenizer.to_str()).encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_tokenizer_forgets_rare_words_first():
    from pathlib import Path

    tokenizer = packing.WordTokenizer(Path(jobs.tokenizer_file(jobs.WORD_TOKENIZER)).read_text(encoding="utf-8"), kept=400)
    for i in range(20):
        tokenizer.encode(pa.array(["common " + " ".join(f"rare{i}x{j}" for j in range(100))]))
        assert "common" in tokenizer.known
        assert len(tokenizer.known) + len(tokenizer.earlier) <= 400 + 2 * 101
    assert "rare0x0" not in tokenizer.known | tokenizer.earlier


def test_cutting_a_short_text_takes_little_memory():
    passages.powers.cache_clear()
    tracemalloc.start()
    try:
        passages.parts_of([b"one two three four five six seven"], 2)
        assert tracemalloc.get_traced_memory()[0] < 40 << 20
    finally:
        tracemalloc.stop()


def test_best_fit_decreasing_takes_the_tightest():
    random_ = random.Random(2)
    lengths = [random_.randrange(1, 100) for _ in range(500)]
    rooms, expected = [], []
    for i in sorted(range(500), key=lambda i: (-lengths[i], i)):
        fitting = [r for r in rooms if r >= lengths[i]]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        expected.append(room)
    found = packing.best_fit_decreasing(lengths, 100)
    assert sorted(100 - sum(lengths[i] for i in s) for s in found) == sorted(rooms)
    assert sorted(i for s in found for i in s) == list(range(500))


def test_segmentations_are_the_best_ones():
    with open(jobs.tokenizer_file(jobs.PIECE_MODEL), "rb") as file:
        lattice = pieces.PieceLattice(file.read())

    def scores(word):
        if not word:
            return [0.0]
        return [a + score for start, score, _ in lattice.edges(word, len(word)) for a in scores(word[:start])]

    for text in ["the cat", " a  b\nxz é漢", "Thand ofe", "\n"]:
        found = lattice.encode(text, 5)
        every = sorted(scores(pieces.SPACE + text.replace(" ", pieces.SPACE)), reverse=True)
        assert [round(s, 6) for s, _ in found] == [round(s, 6) for s in every[:5]]
        assert all(lattice.decode(ids) == text for _, ids in found)


def test_passages_inside_other_lines(spark, words):
    random_ = random.Random(3)
    shared = [sentence(random_, words, 70) for _ in range(20)]
    rows = [(i, f"{sentence(random_, words, 40)} {shared[i % 20]} {sentence(random_, words, 30)}") for i in range(60)]
    rows += [(100 + i, sentence(random_, words, 140)) for i in range(60)]
    edited = shared[0].split()
    rows.append((300, " ".join(edited[:35] + ["changed"] + edited[36:])))
    found = passages.repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert set(found.doc_id) == {*range(60), 300}
    texts = dict(rows)
    for doc_id, start, end in zip(found.doc_id, found.start, found.end):
        span = texts[doc_id][start:end].split()  # parts of similarity 0.8 may differ in a fifth of their words
        assert len(set(span) - {*shared[doc_id % 20].split(), "changed"}) <= 0.2 * len(span)


def test_a_paragraph_with_one_changed_word_is_found_whole(spark, words):
    random_ = random.Random(14)
    rows = []
    for i in range(20):
        own = sentence(random_, words, 51).split()
        rows += [(i, " ".join(own)), (100 + i, "\n".join([sentence(random_, words, 20), " ".join([*own[:25], "changed", *own[26:]]), sentence(random_, words, 20)]))]
    found = passages.repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).where("NOT kept").collect()
    texts = dict(rows)
    whole = [r for r in found if texts[r.doc_id][r.start : r.end] == texts[r.doc_id].split("\n")[1]]
    assert len(whole) >= 18 and len(found) <= 20  # two minimal hashes let 96% of such pairs meet


def test_passages_of_short_lines_and_repeated_words(spark, words):
    random_ = random.Random(13)
    menu = "\n".join(sentence(random_, words, 1 + i % 4) for i in range(40))
    chorus = "la di da " * 30
    rows = [(2 * i + j, f"{sentence(random_, words, 3)}\n{shared}\n{sentence(random_, words, 2)}") for i in range(2) for j, shared in enumerate([menu, chorus])]
    rows.append((9, "\n".join(sentence(random_, words, 3) for _ in range(30))))
    found = passages.repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert set(found.doc_id) == {0, 1, 2, 3}
    assert found.groupby("doc_id").words.sum().min() >= 60


def test_alike_parts_meet_beside_unrelated_ones(spark, words):
    random_ = random.Random(12)
    pairs = []
    for i in range(40):  # all hold one phrase; two of each number are alike
        own = [f"w{i}x{random_.choice(words)}" for _ in range(30)]
        pairs += [(2 * i, " ".join(["all", "of", "them", "hold", "this", *own])), (2 * i + 1, " ".join(["all", "of", "them", "hold", "this", *own, "end"]))]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    found = passages.parts(docs, 1, "doc_id part sketch shingles").where(F.size("shingles") > 0)
    one_line = found.groupBy("part").agg(F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch"), F.first("shingles").alias("shingles"))
    classes = one_line.select("part", "first_id", "sketch", F.lit(1).cast("long").alias("least0"))  # as if the phrase were the least of all
    sets = {r.part: set(r.shingles) for r in one_line.collect()}
    near = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    links = {(min(r), max(r)) for r in passages.near_parts(docs, classes, 1, 0.8).collect()}
    group = {part: part for part in sets}
    for a, b in sorted(links) * 3:  # alike parts need not be linked directly, but must be joined
        group[a] = group[b] = min(group[a], group[b])
    assert len(near) > 10 and links <= near and all(group[a] == group[b] for a, b in near)


def test_many_lines_of_one_template(spark, words, monkeypatch):
    """Alike lines are found among many that share most of their words but are not alike enough."""
    random_ = random.Random(15)
    template = sentence(random_, words, 40).split()
    rows = []
    for i in range(1500):
        line = list(template)
        for at in (5, 20, 34):
            line[at] = f"n{i}x{at}"
        rows.append((i, " ".join(line)))
    rows += [(5000 + i, f"{text} end") for i, text in rows[:20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for group in (40_000, 400):
        monkeypatch.setattr(passages, "GROUP_PARTS", group)
        found = {r.doc_id for r in passages.repeated_passages(spark, docs, least_words=40).collect()}
        assert found == {*range(20), *range(5000, 5020)}


def test_least_around():
    values = np.random.default_rng(1).integers(0, 50, 300).astype(np.uint64)
    found = passages.least_around(values, 8)
    assert all(found[i] == (values[i] == values[max(0, i - 8) : i + 9].min()) for i in range(300))


def test_winnowing_keeps_the_rightmost_least():
    random_ = random.Random(5)
    text = "".join(random_.choice("ab") for _ in range(400)) + "a" * 200
    hashes, positions = winnowing.winnow(text, 4, 8)
    by_gram = {}
    for h, p in zip(hashes.tolist(), positions.tolist()):
        assert by_gram.setdefault(text[p : p + 4], h) == h
    kept = set(positions.tolist())
    assert all(kept & set(range(i, i + 8)) for i in range(len(text) - 4 - 8 + 2))
    assert len(kept & set(range(400, 589))) > 180  # of equal ones the rightmost, window by window


def test_fingerprints_follow_the_next_document(spark, words):
    random_ = random.Random(6)
    texts = {7 * i: sentence(random_, words, random_.randrange(1, 90)) for i in range(300)}
    found = winnowing.fingerprint_documents(
        spark.createDataFrame(random_.sample(list(texts.items()), 300), "doc_id long, text string").repartition(5)
    ).toPandas().set_index("doc_id")
    ids = sorted(texts)
    for own, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[own], len(texts[own]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert found.edited_sha256[own] == hashlib.sha256(edited.encode()).hexdigest()


def test_short_texts_are_like_their_edited_text(spark, words):
    random_ = random.Random(15)
    rows = [(i, sentence(random_, words, 40)[: 16 + i % 180]) for i in range(720)]
    found = winnowing.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert found.near_edited.min() > 0
    assert (found.near_edited > found.near_next).all()


def test_toxic_segments_are_the_best_ones():
    random_ = random.Random(7)
    model = toxicity.ToxicityModel({"a": 3.0171, "b": 1.1037, "c": 0.4191}, 0.51)
    for _ in range(200):
        words_ = [random_.choice("abcdefg") for _ in range(25)]
        scores = [model.terms.get(w, math.log(0.49)) for w in words_]

        def maximal(start, end):  # by definition: the best range, then both sides of it
            ranges = [(sum(scores[i:j]), i - j, -i) for i in range(start, end) for j in range(i + 1, end + 1)]
            best = max(((s, size, i) for s, size, i in ranges if s > 1e-9), default=None, key=lambda r: (round(r[0], 9), r[1], r[2]))
            if best is None:
                return []
            i = -best[2]
            j = i - best[1]
            return [*maximal(start, i), round(best[0], 6), *maximal(j, end)]

        assert [round(s, 6) for _, _, s in model.segments(words_)] == maximal(0, 25)


def test_every_surprising_word_is_a_term(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    listed = lambda kind: " ".join(f"{kind}{i}".translate(letters) for i in range(51_000))
    rows = [(listed("x"), 1, 4), (listed("y"), 0, 36)]
    labelled = spark.createDataFrame(rows, "text string, toxic int, copies int").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    assert len(toxicity.learn_terms(spark, labelled.select("text", "toxic")).terms) == 51_000


def test_toxicity_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    counts = jobs.toxic_documents(spark, tables).where("held_out").join(labels, "doc_id").groupBy("predicted", "toxic").count()
    found = {(r.predicted, r.toxic): r["count"] for r in counts.collect()}
    assert found[1, 1] > 0.9 * (found[1, 1] + found[0, 1]) and found.get((1, 0), 0) <= 0.05 * found[1, 1]


def test_patterns_match_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    random_ = random.Random(8)
    for _ in range(20000):
        text = "".join(random_.choice("a1@.._-+ 2@a.") for _ in range(random_.randrange(25)))
        assert list(pii.emails(text)) == [m.span() for m in email.finditer(text)]
        assert [m.span() for m in pii.IP.finditer(text)] == [m.span() for m in address.finditer(text)]


def test_the_field_adds_what_patterns_miss(spark):
    text = "call (784) 555-9263 or +1 (784) 555-9264 in 2020, version 5.6"  # invented numbers
    row = spark.createDataFrame([(text,)], "text string").withColumn("s", pii.personal_spans(F.col("text")))
    spans, masked = row.select("s", pii.masked(F.col("text"), F.col("s"))).first()
    assert [(text[s.start : s.end], s.kind, s.by_pattern) for s in spans] == [
        ("(784) 555-9263", "phone", False), ("+1 (784) 555-9264", "phone", True),
    ]
    assert masked == "call <phone> or <phone> in 2020, version 5.6"


def test_many_spans_are_masked_in_one_pass(spark):
    line = "write to someone@example.org or\n"  # invented address
    rows = [(1, line * 20_000), (2, None), (3, ""), (4, "nothing here")]
    found = spark.createDataFrame(rows, "id int, text string").withColumn("s", pii.personal_spans(F.col("text")))
    texts = dict(found.select("id", pii.masked(F.col("text"), F.col("s"))).collect())
    assert texts == {1: "write to <email> or\n" * 20_000, 2: None, 3: "", 4: "nothing here"}


def test_overlapping_spans_are_covered_by_the_first():
    spans = [{"start": 2, "end": 6, "kind": "card"}, {"start": 3, "end": 8, "kind": "phone"}, {"start": 8, "end": 9, "kind": "ip"}]
    assert pii.masked_text("a 123456 b", spans) == "a <card><ip>b"


def test_words_are_seen_to_their_end():
    start = "x-" * 40
    assert pii.shape(start + "12") != pii.shape(start + "123")


@pytest.mark.parametrize("text", [  # invented numbers
    "212-555-0119\n646-555-0100", "(212) 555-0142\n(415) 555-0126\n(646) 555-0100", "+1 212-555-0119\n646-555-0100", "555-0187\n555-0102\n555-0133",
])
def test_each_number_of_a_list_is_found(text):
    spans = pii.find_spans([text], pii.trained_field())[0]
    assert [(text[a:b], pii.KINDS[kind]) for a, b, kind, _ in spans] == [(line, "phone") for line in text.split("\n")]


@pytest.mark.parametrize("parts", [1, 2])
def test_near_fingerprints_are_linked(spark, parts):
    random_ = random.Random(9)
    values = [random_.getrandbits(64) for _ in range(12)]
    for _ in range(60):
        bits = random_.sample(range(64), random_.randrange(1, 7))
        values.append(random_.choice(values) ^ sum(1 << b for b in bits))
    signed = sorted({v - (v >> 63 << 64) for v in values})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, parts).collect()

    def groups(pairs):
        of = {v: v for v in signed}
        for _ in signed:
            for a, b in pairs:
                of[a] = of[b] = min(of[a], of[b])
        return of

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_simhash_of_a_text():
    text = "One two\tthree FOUR five"
    shingles = ["one two three four", "two three four five"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 2)
    assert simhash.fingerprint_of(text.encode(), 4) % 2**64 == expected
    assert simhash.fingerprint_of(b" \n", 4) == 0


def test_fingerprints_that_differ_in_the_highest_bit(spark):
    pair = [0x799105063924CC8B, 0xF99105263924CC8B - (1 << 64)]
    for parts in (1, 2):
        links = simhash.near_links(spark.createDataFrame([(v,) for v in pair], "fingerprint long"), 4, parts).collect()
        assert {frozenset(r) for r in links} == {frozenset(pair)}


def test_groups_of_near_duplicates_equal_all_pairs(spark, words):
    random_ = random.Random(12)
    rows, base = [], [sentence(random_, words, 300).split() for _ in range(6)]
    for i in range(90):
        text = list(random_.choice(base))
        for _ in range(random_.choice([0, 1, 2, 5])):
            text[random_.randrange(300)] = random_.choice(words)
        rows.append((500 - i, " ".join(text), "x"))
    rows += [(1, None, "x"), (2, "", "x"), rows[0]]
    found = simhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    prints = {i: simhash.fingerprint_of((text or "").encode(), 4) % 2**64 for i, text, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(found) == len(rows) and {r.doc_id: r.component_id for r in found} == group


def test_long_toxic_texts_are_scanned_and_ranked():
    model = toxicity.ToxicityModel({"a": 3.0, "b": 1.0}, 0.3)
    scores = [model.evidence(" ".join(["a b c d e f"] * n)) for n in (20, 200, 100_000)]
    assert scores == sorted(scores) and len(set(scores)) == 3
