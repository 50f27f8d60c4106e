"""A text-quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector; a word's meaning is the sum of its neighbours'
vectors over the whole corpus.  Words are hashed to a fixed number of rows, so the vectors have
one size whatever the vocabulary.  A text is the mean and the spread of its words' vectors; a
two-layer network turns them into a probability, whose temperature is set on rows the network
did not learn from.

Texts without words, null ones too, get the vector zero and still a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarweave.llm.hashing import BASE, mix, text_blocks, word_hashes
from scholarweave.operators.iterate import materialize

WORDS, SIZE, MARKS, REACH = 1 << 13, 32, 4, 2
LABELLED_ROWS = 10_000


def index_marks() -> tuple[np.ndarray, np.ndarray]:
    """For every word row, the places of its random vector that are set, and their signs."""
    drawn = mix(np.arange(1, 1 + WORDS * MARKS, dtype=np.uint64) * np.uint64(BASE)).reshape(WORDS, MARKS)
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def tokens(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word row) of every word and of every run of punctuation."""
    rows, words = word_hashes(data, borders, split_punctuation=True)
    return rows, (words % np.uint64(WORDS)).astype(np.int64)


def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' random vectors over one partition, one row per word seen."""
    places, signs = index_marks()
    total = np.zeros(WORDS * SIZE)
    for batch in batches:
        for data, borders in text_blocks(batch.column("text")):
            rows, words = tokens(data, borders)
            for step in range(1, REACH + 1):
                near = np.flatnonzero(rows[step:] == rows[:-step])
                for a, b in ((words[near], words[near + step]), (words[near + step], words[near])):
                    for mark in range(MARKS):
                        total += np.bincount(a * SIZE + places[b, mark], signs[b, mark], WORDS * SIZE)
    sums = total.reshape(WORDS, SIZE).astype(np.int64)
    seen = np.flatnonzero(sums.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[seen].T)],
                                     names=["word", *(f"v{i}" for i in range(SIZE))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of the hashed words, from the neighbours they have in all texts."""
    names = [f"v{i}" for i in range(SIZE)]
    parts = docs.select("text").mapInArrow(count_neighbours, "word long, " + ", ".join(f"{n} long" for n in names))
    found = parts.groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).toPandas()    # at most WORDS rows
    vectors = np.zeros((WORDS, SIZE), np.float32)
    vectors[found["word"].to_numpy(np.int64)] = found[names].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def text_vectors(vectors: np.ndarray):
    """A column function from text to the mean and spread of its words' vectors."""

    def pool(texts: pa.Array) -> pa.Array:
        out = []
        for data, borders in text_blocks(texts):
            rows, words = tokens(data, borders)
            pooled = np.zeros((len(borders) - 1, 2 * SIZE), np.float32)
            if len(rows):
                starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                n = np.diff(np.append(starts, len(rows)))[:, None]
                own = vectors[words]
                mean = np.add.reduceat(own, starts) / n
                spread = np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / n - mean**2, 0))
                pooled[rows[starts]] = np.hstack([mean, spread])
            out.append(pooled)
        flat = np.concatenate(out or [np.zeros((0, 2 * SIZE), np.float32)])
        return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * 2 * SIZE, flat.ravel())

    return F.arrow_udf(pool, "array<float>")


class Network:
    """Two layers with a temperature: inputs to a hidden layer to one probability."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 16, rounds: int = 400) -> None:
        self.middle, self.scale, self.temperature = inputs.mean(0), inputs.std(0) + 1e-3, 1.0
        draw = np.random.default_rng(11)
        self.layers = [draw.normal(0, inputs.shape[1]**-0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
                       draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        learn = np.arange(len(labels)) % 5 != 0
        x, y = (inputs[learn] - self.middle) / self.scale, labels[learn]
        first, second = [0 * p for p in self.layers], [0 * p for p in self.layers]
        for step in range(1, rounds + 1):
            inner = np.tanh(x @ self.layers[0] + self.layers[1])
            gap = (1 / (1 + np.exp(-(inner @ self.layers[2] + self.layers[3]))) - y) / max(1, len(y))
            back = gap[:, None] * self.layers[2] * (1 - inner**2)
            slopes = [x.T @ back + 1e-4 * self.layers[0], back.sum(0), inner.T @ gap, gap.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.99 * second[i] + 0.01 * slope**2
                pace = 0.02 * first[i] / (1 - 0.9**step)
                self.layers[i] = self.layers[i] - pace / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
        held, truth = self.logits(inputs[~learn]), labels[~learn]
        heats = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(truth > 0, -held, held) / heat).sum() for heat in heats]
        self.temperature = float(heats[int(np.argmin(losses))])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        inner = np.tanh((inputs - self.middle) / self.scale @ self.layers[0] + self.layers[1])
        return inner @ self.layers[2] + self.layers[3]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -60, 60)))


def score_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``: how likely ``labels.quality`` is 1.

    The network learns from at most ``limit`` labelled rows, picked by hash; the word vectors
    come from all texts.  Without labels every score is 0.5.
    """
    pooled = materialize(docs.select("doc_id", text_vectors(word_vectors(docs))("text").alias("vector")))
    known = (labels.dropna(subset=["doc_id", "quality"]).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (pooled.join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
            .select("vector", "quality").toPandas())
    if rows.empty:
        return pooled.select("doc_id", F.lit(0.5).alias("score"))
    network = Network(np.stack(rows["vector"]).astype(float), rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        return pd.Series(network.score(np.stack(vectors)) if len(vectors) else [], dtype=float)

    return pooled.select("doc_id", score("vector").alias("score"))
