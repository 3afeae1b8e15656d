"""The corpus operators applied to a folder of tables.

Each job takes (spark, tables_dir), reads whole tables, and reduces what its
operator returns to the columns that a report or a comparison needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.jobs import read_table
from reckon.llm import (
    forest, language, neighbours, packing, passages, pieces, pii, simhash, sources, toxicity, warc, winnowing,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def hex64(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.train(language.sample_snippets(documents.where(~held_out())))
    found = documents.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, named by their smallest id."""
    found = simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", hex64(F.col("fingerprint")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how near the edited and next text are."""
    found = winnowing.fingerprint_documents(read_table(spark, tables_dir, "documents"))
    for name in ("fingerprint", "edited_fingerprint"):
        found = found.withColumn(name, F.lower(F.hex(name)))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = toxicity.label_sample(read_table(spark, tables_dir, "labels").where(~held_out()))
    labelled = documents.join(F.broadcast(labels), "doc_id").select("text", "toxic")
    model = toxicity.calibrate(labelled, toxicity.learn_terms(spark, labelled))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = read_table(spark, tables_dir, "documents").select("doc_id", pii.personal_spans(F.col("text")).alias("all"))
    found = found.withColumn("usual", F.filter("all", lambda s: s["by_pattern"]))
    kinds = F.transform("usual", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(places(F.col("usual")), 256).alias("base_sha256"), places(F.col("all")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document into pieces."""
    found = pieces.segment_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return found.select(
        "doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"), "restored",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.read_archives(warc.write_archives(read_table(spark, tables_dir, "pages")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, and the document that keeps each."""
    return passages.repeated_passages(spark, read_table(spark, tables_dir, "documents")).drop("text_hash")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85% of their shingles, and the one to keep of each group."""
    return forest.similar_documents(spark, read_table(spark, tables_dir, "documents"), percent=85)


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vocabulary of every source departs from others of its language."""
    return sources.source_divergences(spark, read_table(spark, tables_dir, "documents"))
