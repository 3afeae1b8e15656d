"""Toxic passages by maximum-scoring segments of word log-odds.

Each word has the log-odds of a toxic passage against clean text, under
Dirichlet priors. Terms are the words that toxic documents hold more often than
chance explains; any other word counts a little against a passage. A
linear scan finds every segment that scores as high as it can. A term's score is
the log of d * q / p: d is the share of terms in a toxic passage, q the term's
share of them, and p its rate in clean text. Terms of score s or more thus have a
rate of d * exp(-s) at most in clean text, and by extreme-value statistics chance
gives about n * d * exp(-s) segments of that score in n words. The evidence of a
segment is s - ln(n * d). A logistic curve turns a document's summed evidence into
the probability of its label.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.blocks import text_slices
from reckon.llm.components import stored

WORD = re.compile(r"[^\W\d_]+")
STEPS = 10


@dataclass
class ToxicityModel:
    """Log-odds of the terms, their share in toxic passages, and the logistic curve."""

    terms: dict[str, float]
    density: float
    intercept: float = 0.0
    slope: float = 0.0

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """(first word, end, score) of all maximal-scoring segments, in order.

        Each segment remembers the last earlier one that begins lower, so the
        search for it skips all between, and the scan takes linear time.
        """
        found: list[tuple[int, int, float, float, int]] = []
        total, at, other = 0.0, 0, math.log(1 - self.density)
        for i, word in enumerate(words):
            score = self.terms.get(word)
            if score is None:
                continue
            total += (i - at) * other
            left, total, at, start = total, total + score, i + 1, i
            while True:  # merge with the last segment that begins lower and ends lower
                j = len(found) - 1
                while j >= 0 and found[j][2] >= left:
                    j = found[j][4]
                if j < 0 or found[j][3] >= total:
                    break
                start, left = found[j][0], found[j][2]
                del found[j:]
            found.append((start, i + 1, left, total, j))
        return [(start, end, right - left) for start, end, left, right, _ in found]

    def evidence(self, text: str) -> float:
        """Summed evidence of the segments that chance would hardly give."""
        words = WORD.findall(text)
        if self.terms.keys().isdisjoint(words):
            return 0.0
        chance = math.log(max(1.0, len(words) * self.density))
        return sum(max(0.0, score - chance) for _, _, score in self.segments(words))


def label_sample(labels: DataFrame, rows: int = 40_000) -> DataFrame:
    """About `rows` rows of (doc_id, toxic), chosen by a hash of doc_id; all, if there are fewer.

    More labels make the model little better, but would have to be joined with
    all texts by a shuffle. A doc_id with several labels is toxic if one says so.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def learn_terms(
    spark: SparkSession, labelled: DataFrame, density: float = 0.1, surprise: float = 4.0,
) -> ToxicityModel:
    """Terms and log-odds from all rows of (text, toxic), a bounded sample.

    A word counts once a document. `density` is the share of terms in a toxic
    passage. A word is a term if its split between toxic and clean documents
    lies `surprise` standard deviations from chance (the signed root of its
    deviance).
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = stored(
        spark,
        labelled.where("toxic IS NOT NULL").select(F.explode(words).alias("word"), F.col("toxic").cast("long").alias("toxic"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
        "words",
    )
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return ToxicityModel({}, density)
    both = F.col("toxic") + F.col("clean")

    def excess(seen: str, share: float) -> Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (both * share))).otherwise(0.0)

    share = toxic / (toxic + clean)
    surest = (
        counts.where(F.col("toxic") > both * share)
        .withColumn("surprise", F.sqrt(2 * (excess("toxic", share) + excess("clean", 1 - share))))
        .where(F.col("surprise") >= surprise).orderBy(F.desc("surprise"), "word").collect()
    )
    # Dirichlet priors: one document's worth of each word, spread as in all documents.
    smoothed = {
        r.word: ((r.toxic + share) / (toxic + 1), (r.clean + 1 - share) / (clean + 1)) for r in surest
    }
    total = sum(often for often, _ in smoothed.values())
    terms = {word: math.log(density * often / total / usual) for word, (often, usual) in smoothed.items()}
    return ToxicityModel({word: odds for word, odds in terms.items() if odds > 0}, density)


def evidence(text: Column, model: ToxicityModel) -> Column:
    """Evidence of toxic passages in the whole text; 0 for NULL and ''."""

    @F.arrow_udf("double")
    def summed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.evidence(t) for part in text_slices(batch) for t in part.to_pylist()], pa.float64())

    return summed(F.lower(text))


def calibrate(labelled: DataFrame, model: ToxicityModel, rounds: int = 50) -> ToxicityModel:
    """The model with a logistic curve fitted to all rows of (text, toxic).

    Evidence is counted in tenths. The driver receives a sum for each value, at
    most one for each row of the sample.
    """
    step = F.round(evidence(F.col("text"), model) * STEPS)
    sums = (
        labelled.where("toxic IS NOT NULL").select(step.alias("step"), "toxic")
        .groupBy("step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).collect()
    )
    x = np.array([[1.0, r.step / STEPS] for r in sums]).reshape(-1, 2)
    toxic, rows = np.array([float(r.toxic) for r in sums]), np.array([float(r.rows) for r in sums])
    fitted = np.zeros(2)
    for _ in range(rounds):  # Newton's method; the small penalty keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (toxic - rows * p) - 0.1 * fitted
        fitted = fitted + np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + 0.1 * np.eye(2), slope)
    return ToxicityModel(model.terms, model.density, *fitted.tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is labelled toxic; 0 if the model has no terms."""
    if not model.terms:
        return F.lit(0.0)
    return 1 / (1 + F.exp(-(model.intercept + model.slope * evidence(text, model))))
