"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. `run`
writes what a stage returns to the shared folder and hands the written table
to the next one, so a stage that fails can start again from files. All stages
but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.jobs import read_table
from reckon.llm import language, packing, passages, pii, simhash
from reckon.llm.components import stored
from reckon.llm.jobs import WORD_TOKENIZER, tokenizer_file

LEAST_CONFIDENCE = 0.4
KEPT_WORDS = 300_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_batches(spark: SparkSession) -> None:
    """Let Python workers get texts in batches of 4 MB, unless the session sets a size.

    Spark and the worker of each task both hold a batch, which otherwise has
    10,000 texts. The setting stays, since a stage's rows are computed by whoever
    writes them.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, 4 << 20)


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of `docs`, with the text of another column and its length."""
    changed = {"text": F.col(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(changed).drop(text)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; the network learns from their labels.

    Texts without letters and texts that fit no learnt language go. Without
    any labelled document nothing can be judged, and all stay.
    """
    with_small_batches(spark)
    model = language.train(language.sample_snippets(docs))
    if model is None:
        return docs
    return docs.where(language.identify(F.col("text"), model)["score"] >= LEAST_CONFIDENCE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    with_small_batches(spark)
    return simhash.without_near_duplicates(spark, docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; passages that an earlier document holds are cut out."""
    with_small_batches(spark)
    repeated = (
        passages.repeated_passages(spark, docs).where("NOT kept")
        .groupBy(F.col("doc_id").alias("spans_id"), F.col("text_hash").alias("spans_hash"))
        .agg(F.collect_list(F.struct("start", "end")).alias("repeated_spans"))
    )
    same = (docs["doc_id"] == repeated["spans_id"]) & (F.xxhash64(docs["text"]) == repeated["spans_hash"])
    spans = F.coalesce("repeated_spans", F.array().cast("array<struct<start: int, end: int>>"))
    marked = docs.join(repeated, same, "left").withColumn("text_left", passages.without_spans(docs["text"], spans))
    return with_text(marked, "text_left").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents; personal data is replaced by the name of its kind."""
    with_small_batches(spark)
    marked = docs.withColumn("personal_spans", pii.personal_spans(F.col("text")))
    masked = marked.withColumn("text_masked", pii.masked(F.col("text"), F.col("personal_spans")))
    return with_text(masked, "text_masked").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as token ids, in sequences of 4096."""
    with_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), kept_words=KEPT_WORDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name)
    return docs
