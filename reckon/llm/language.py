"""Language identification with a small recurrent network over bytes.

A bidirectional gated recurrent network reads lower-cased UTF-8 in windows,
gives every byte position a probability for each language, and a document the
mean over its positions. The network is trained here, with numpy, by
backpropagation through time on a bounded sample of labelled snippets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.llm.blocks import text_blocks

WINDOW = 128
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteRecurrence:
    """One direction of the network; arrays are (features, windows).

    `inputs` holds the update, reset and candidate parts for each byte value,
    `recurrent` their weights on the previous state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    def states(self, steps: np.ndarray, trace: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of `steps` (time, windows)."""
        size = self.recurrent.shape[1]
        h = np.zeros((size, steps.shape[1]), np.float32)
        by_byte = np.ascontiguousarray(self.inputs.T)
        for row in steps:
            x = np.ascontiguousarray(by_byte.take(row, axis=0, mode="clip").T)
            u = self.recurrent @ h
            gates = _sigmoid(x[: 2 * size] + u[: 2 * size])
            update, reset = gates[:size], gates[size:]
            new = np.tanh(x[2 * size :] + reset * u[2 * size :])
            if trace is not None:
                trace.append((h, update, reset, new, u[2 * size :]))
            h = new + update * (h - new)
            yield h

    def gradients(self, steps: np.ndarray, trace: list, from_above: np.ndarray) -> list[np.ndarray]:
        """Gradients of `inputs` and `recurrent`, by going back through time."""
        size = self.recurrent.shape[1]
        recurrent = np.zeros_like(self.recurrent)
        at_input = np.empty((3 * size, *steps.shape), np.float32)
        back = np.zeros_like(trace[0][0])
        for t in range(len(steps) - 1, -1, -1):
            before, update, reset, new, u = trace[t]
            dh = from_above[t] + back
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (before - new) * update * (1 - update)
            d_reset = d_new * u * reset * (1 - reset)
            at_input[:, t] = np.concatenate([d_update, d_reset, d_new])
            at_state = np.concatenate([d_update, d_reset, d_new * reset])
            recurrent += at_state @ before.T
            back = dh * update + self.recurrent.T @ at_state
        flat, rows = steps.ravel(), at_input.reshape(3 * size, -1)
        inputs = np.stack([np.bincount(flat, row, 256) for row in rows]).astype(np.float32)
        return [inputs, recurrent]


@dataclass
class LanguageModel:
    """Languages, the two directions, and the weights that label a position."""

    languages: list[str]
    forward: ByteRecurrence
    backward: ByteRecurrence
    output: np.ndarray
    bias: np.ndarray

    def position_probabilities(self, steps: np.ndarray) -> np.ndarray:
        """(time, languages, windows) for bytes given as (time, windows)."""
        size = self.forward.recurrent.shape[1]
        scores = np.empty((len(steps), len(self.languages), steps.shape[1]), np.float32)
        for t, h in enumerate(self.forward.states(steps)):
            scores[t] = self.output[:, :size] @ h + self.bias
        for t, h in enumerate(self.backward.states(steps[::-1])):
            scores[-1 - t] += self.output[:, size:] @ h
        return _softmax(scores)

    def document_probabilities(self, texts: list[bytes], batch: int = 2048) -> np.ndarray:
        """Mean position probabilities, one row for each text; all bytes count."""
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        steps = np.zeros(counts.sum() * WINDOW, np.uint8)
        starts = np.concatenate([[0], np.cumsum(counts)])
        for text, start in zip(texts, starts):
            steps[start * WINDOW : start * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
        windows = steps.reshape(-1, WINDOW)
        sums = np.zeros((len(windows) + 1, len(self.languages)))
        for at in range(0, len(windows), batch):
            part = np.ascontiguousarray(windows[at : at + batch].T)
            kept = (part != 0).astype(np.float32)
            found = self.position_probabilities(part) * kept[:, None, :]
            sums[at + 1 : at + 1 + part.shape[1]] = found.sum(axis=0).T
        totals = np.cumsum(sums, axis=0)
        pooled = totals[starts[1:]] - totals[starts[:-1]]
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(
    snippets: list[tuple[str, str]], hidden: int = 8, epochs: int = 8, batch: int = 96,
    rate: float = 0.015, seed: int = 7,
) -> LanguageModel | None:
    """Fit the network on (text, language) pairs; None without any pair.

    Only the first WINDOW bytes of a snippet are read, so callers pass
    snippets cut from all parts of their documents.
    """
    snippets = sorted(s for s in snippets if s[0])
    if not snippets:
        return None
    languages = sorted({language for _, language in snippets})
    steps = np.zeros((len(snippets), WINDOW), np.uint8)
    for row, (text, _) in zip(steps, snippets):
        data = text.lower().encode()[:WINDOW]
        row[: len(data)] = np.frombuffer(data, np.uint8)
    labels = np.array([languages.index(language) for _, language in snippets])
    random = np.random.default_rng(seed)

    def weights(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    model = LanguageModel(
        languages,
        *(ByteRecurrence(weights(3 * hidden, 256, scale=0.3), weights(3 * hidden, hidden, scale=0.3)) for _ in "fb"),
        weights(len(languages), 2 * hidden, scale=0.3), np.zeros((len(languages), 1), np.float32),
    )
    learned = [
        model.forward.inputs, model.forward.recurrent, model.backward.inputs,
        model.backward.recurrent, model.output, model.bias,
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in learned]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            step += 1
            chosen = order[at : at + batch]
            found = _batch_gradients(model, np.ascontiguousarray(steps[chosen].T), labels[chosen])
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weight, gradient, (mean, square) in zip(learned, found, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                weight -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model


def _batch_gradients(model: LanguageModel, steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions of a batch."""
    ahead: list = []
    behind: list = []
    forward = np.stack(list(model.forward.states(steps, ahead)))
    backward = np.stack(list(model.backward.states(steps[::-1], behind)))[::-1]
    states = np.concatenate([forward, backward], axis=1)
    errors = _softmax(model.output @ states + model.bias)
    errors[:, labels, np.arange(len(labels))] -= 1
    errors *= (steps != 0)[:, None, :] / max(1, np.count_nonzero(steps))
    above = model.output.T @ errors
    size = forward.shape[1]
    return [
        *model.forward.gradients(steps, ahead, above[:, :size]),
        *model.backward.gradients(steps[::-1], behind, above[::-1, size:]),
        np.einsum("tlb,thb->lh", errors, states), errors.sum(axis=(0, 2))[:, None],
    ]


def sample_snippets(labelled: DataFrame, per_language: int = 600, shares: int = 64) -> list[tuple[str, str]]:
    """At most `per_language` snippets for each value of `lang`, one a document.

    Documents and the place of each snippet are chosen by a hash of the text,
    so the sample is the same on every run. A language is first ranked in
    `shares` parts, so its last ranking sees a bounded number of rows, however
    common it is. Only the sample, never the corpus, comes to the driver.
    """
    chosen = F.xxhash64("text", F.lit("sample"))
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    ranked = labelled.where("text != '' AND lang IS NOT NULL").select(
        "lang", chosen.alias("chosen"), F.col("text").substr(place.cast("int"), F.lit(WINDOW)).alias("snippet")
    )
    for part in ([F.pmod("chosen", F.lit(shares))], []):
        first = F.row_number().over(Window.partitionBy("lang", *part).orderBy("chosen", "snippet"))
        ranked = ranked.withColumn("rank", first).where(F.col("rank") <= per_language).drop("rank")
    return [(r.snippet, r.lang) for r in ranked.select("snippet", "lang").collect()]


def identify(text: Column, model: LanguageModel | None) -> Column:
    """struct<language, score> of a text column, from the whole text.

    `und` with score 0 for a NULL text, a text without any letter, and for
    every text when there is no model.
    """

    @F.arrow_udf("language string, score double")
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names: list[str] = []
            scores: list[float] = []
            for block in text_blocks(batch):
                found = model.document_probabilities(block)
                names += [model.languages[i] for i in found.argmax(axis=1)]
                scores += found.max(axis=1).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"]
            )

    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(F.lower(text))).otherwise(nothing)
