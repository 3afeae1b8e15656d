"""Vectors, archives, components and the pipeline. All rows are made up for the tests."""

import hashlib
import os
import random

import corpus_pipeline
import numpy as np
import pyarrow as pa
from reckon.llm import neighbours, warc
from reckon.llm.components import connected_components


def test_nearest_vectors_are_exact(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.standard_normal((300, 12)).round(2)
    vectors[100:160] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (None, [1.0] * 12), (904, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 5 = 0"), 5, size=64).collect()
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    expected = []
    for q in range(0, 300, 5):
        cosines = (vectors * vectors[q]).sum(axis=1) / (lengths[q] * lengths)
        best = sorted((-c, i) for i, c in enumerate(cosines) if i != q)[:5]
        expected += [(q, rank, i) for rank, (_, i) in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == expected
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_archives_give_every_page_back(spark):
    random_ = random.Random(2)
    html = ["<p>" + "".join(random_.choice("abc é\r\n") for _ in range(n)) for n in (1500, 1500, 10, 998, 40000)] + ["", None]
    rows = [(i, None if i % 9 == 0 else f"http://example.com/a b{i}", random_.choice(html)) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    archives = warc.write_archives(pages, archive_bytes=2000)
    found = {tuple(r) for r in warc.read_archives(archives).collect()}
    payloads = {i: (h or "").encode() for i, _, h in rows}
    last = {p: i for i, p in sorted(payloads.items())}
    assert found == {
        (i, len(p), hashlib.sha1(p).hexdigest(), *(("revisit", last[p]) if len(p) >= 1000 and last[p] != i else ("response", None)))
        for i, p in payloads.items()
    }
    assert archives.groupBy().sum("records").first()[0] == 400
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 300)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == (
        {(i, 100) for i in range(100, 161)} | {(i, 5) for i in [5, *range(200, 300)]} | {(8, 8), (9, 8)}
    )


def test_pipeline_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns = docs.columns
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, odd_dir), name)
        assert docs.columns == columns
        assert 0.85 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_gives_workers_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('some text ', 1000) AS text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    before = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    spark.conf.unset(corpus_pipeline.BATCH_BYTES)
    try:
        for _, stage in corpus_pipeline.STAGES[-2:]:
            stage(spark, texts, "")
        assert max(r.size for r in texts.mapInArrow(sizes, "size long").collect()) <= 5 << 20
        spark.conf.set(corpus_pipeline.BATCH_BYTES, 1 << 20)
        corpus_pipeline.pack_sequences(spark, texts, "")
        assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == str(1 << 20)
    finally:
        spark.conf.set(corpus_pipeline.BATCH_BYTES, before)


def test_near_duplicates_go_by_text_not_by_id(spark):
    random_ = random.Random(3)
    texts = [" ".join(str(random_.randrange(10**6)) for _ in range(40)) for _ in range(30)]
    rows = [(None, t, i) for i, t in enumerate(texts[:20])] + [(7, t, i) for i, t in enumerate(texts[20:], 20)]
    copies = [(None, texts[0], 0), (3, texts[1], 1), (7, texts[25], 25), (9, texts[25], 25)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, number long").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.number for r in found) == list(range(30))
    assert {r.number: r.doc_id for r in found} == {i: 3 if i == 1 else None if i < 20 else 7 for i in range(30)}
