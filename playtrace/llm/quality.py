"""A quality score for every document, learnt from labelled ones.

Words, and runs of other signs, get vectors by random indexing: each of
``SLOTS`` hash slots has a fixed sparse random vector, and a slot's word vector
is the sum of those of its neighbours over the whole corpus.  A document is the
mean of its words' unit vectors; a network with one hidden layer scores it, and
a temperature fitted on labelled rows that the network hasn't seen calibrates
the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.llm import words
from playtrace.llm.tables import hashed_sample, held_out

SLOTS, WIDTH, REACH = 1 << 13, 32, 2
FIT_DOCUMENTS = 20_000
THRESHOLD = 0.3
# 1: letters, digits and characters outside ASCII; 2: other visible signs.
KINDS = words.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)) + 2 * words.byte_set(
    (0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)
).astype(np.uint8)
_RANDOM = np.random.default_rng(11)
PLACES = _RANDOM.integers(0, WIDTH, (SLOTS, 2))
SIGNS = _RANDOM.choice([-1.0, 1.0], (SLOTS, 2))


def _slots(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: the slot of each word, and the number of words before each text."""
    for block in words.blocks(column):
        found = words.words(block, block.data, KINDS)
        yield (found.hashes >> np.uint64(51)).astype(np.int64), found.first


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector per slot, from the neighbours of every word in the corpus."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for slot, first in _slots(batch.column(0)):
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for reach in range(1, REACH + 1):
                    near = text[reach:] == text[:-reach]
                    left, right = slot[:-reach][near], slot[reach:][near]
                    for one, other in ((left, right), (right, left)):
                        for k in range(PLACES.shape[1]):
                            total += np.bincount(one * WIDTH + PLACES[other, k], SIGNS[other, k], len(total))
        sums = total.astype(np.int64).reshape(SLOTS, WIDTH)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[seen].T)], names=["slot", *columns])

    columns = [f"v{k}" for k in range(WIDTH)]
    schema = ", ".join(f"{c} bigint" for c in ["slot", *columns])
    sums = documents.select("text").mapInArrow(gather, schema).groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns))
    rows = sums.toPandas()  # SLOTS rows at most
    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    vectors[rows["slot"]] = rows[columns]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros without a word."""
    parts = []
    for slot, first in _slots(column):
        sums = np.zeros((len(slot) + 1, WIDTH))
        np.cumsum(vectors[slot], axis=0, out=sums[1:])
        parts.append(np.diff(sums[first], axis=0) / np.maximum(np.diff(first), 1)[:, None])
    return np.concatenate(parts) if parts else np.empty((0, WIDTH))


@dataclass
class Network:
    """Standardised inputs, a hidden layer of tanh units, and a tempered logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 400, decay: float = 1e-4) -> Network:
    """Gradient descent with momentum and scaled steps (Adam) on the mean log loss of all rows."""
    random = np.random.default_rng(5)
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, weights)
    scaled = (x - net.mean) / net.scale
    slope, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = weights
        inner = np.tanh(scaled @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -500, 500))) - y) / len(y)
        back = np.outer(error, w2) * (1 - inner**2)
        gradients = [scaled.T @ back + decay * w1, back.sum(axis=0), inner.T @ error + decay * w2, error.sum(keepdims=True)]
        for k, g in enumerate(gradients):
            slope[k] = 0.9 * slope[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            weights[k] -= 0.02 * slope[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return net


def fit_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Trains on four fifths of the rows and sets the temperature on the rest; neutral without rows."""
    if not len(y):
        return Network(np.zeros(WIDTH), np.ones(WIDTH), [np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    rest = np.arange(len(y)) % 5 == 4
    net = _train(x[~rest], y[~rest])
    if rest.any():
        logits, tried = net.logits(x[rest]), np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean() for t in tried]
        net.temperature = float(tried[int(np.argmin(loss))])
    return net


def score_quality(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (chance of a good text) and ``predicted`` (1 from 0.3) per document.

    The network learns from about ``fit_documents`` labelled documents, none of
    them held out.  Null and empty texts have no words and get the score of that.
    """
    vectors = word_vectors(documents)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = _pooled(batch.column(2), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(pooled), pa.list_(pa.float64()))], ["doc_id", "quality", "vector"])

    usable = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = F.broadcast(hashed_sample(usable, "doc_id", fit_documents))  # about fit_documents rows
    known = (
        documents.select("doc_id", "text").join(sample, "doc_id").select("doc_id", F.col("quality").cast("double").alias("quality"), "text")
        .mapInArrow(pool, f"doc_id {kind}, quality double, vector array<double>")
        .toPandas().sort_values("doc_id")
    )
    net = fit_network(np.array(known["vector"].tolist()).reshape(-1, WIDTH), known["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.score(_pooled(batch.column(1), shared.value)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
