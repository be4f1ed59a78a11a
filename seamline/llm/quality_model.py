"""A text quality classifier on random-indexing word vectors.

Every word has a fixed random index vector with a few entries of 1 and -1. Its word
vector is the sum of the index vectors of its neighbours over the whole corpus, so
words used alike get similar vectors without any matrix decomposition. A document is
the mean and spread of its word vectors and how much neighbours resemble each other.
A two-layer network turns that into a score, and a temperature fitted on texts kept
aside makes the score a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.frames import slices, table, texts_of
from seamline.llm.labels import fold, labelled_texts

FOLDS, HELD_OUT = 5, 0
GOOD_FROM = 0.3
# Labelled documents that the network is trained on, at most.
TRAINING_DOCUMENTS = 20_000
BUCKETS, DIMENSIONS, ENTRIES = 4096, 32, 2
HIDDEN = 32
CACHED_WORDS = 500_000
_UNITS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class WordBuckets:
    """Texts as arrays of word buckets. Short words keep their own bucket; longer ones
    share it by their ending and words in capitals by theirs, as most are too rare for a
    vector of their own."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {"known": {}}

    @staticmethod
    def _bucket(unit: str) -> int:
        if len(unit) > 1 and unit.isupper():
            unit = "^" + unit[-2:]
        elif len(unit) > 4:
            unit = "~" + unit[-3:]
        return zlib.crc32(unit.encode("utf-8", "replace")) % BUCKETS

    def of_text(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = np.array([self._bucket(u) for u in _UNITS.findall(word)], np.uint16).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint16)


def index_vectors() -> np.ndarray:
    """For each bucket the places of its entries, doubled, plus 1 where the entry is -1."""
    return np.random.default_rng(1).integers(0, 2 * DIMENSIONS, (BUCKETS, ENTRIES))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One vector of length 1 per word bucket, from the neighbours of every word of all
    texts. At most buckets x dimensions sums leave a task or reach the driver."""
    buckets, entries = WordBuckets(), index_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS * 2, np.int64)
        for batch in slices(batches, 128):
            texts = [buckets.of_text(t) for t in texts_of(batch.column(0))]
            words = np.concatenate(texts or [np.empty(0, np.uint16)]).astype(np.int64)
            inside = np.ones(max(len(words) - 1, 0), bool)
            ends = np.cumsum([len(t) for t in texts])[:-1] - 1
            inside[ends[(ends >= 0) & (ends < len(inside))]] = False
            left, right = words[:-1][inside], words[1:][inside]
            for word, other in ((left, right), (right, left)):
                for k in range(ENTRIES):
                    total += np.bincount(word * (2 * DIMENSIONS) + entries[other, k], minlength=total.size)
        sums = total[::2] - total[1::2]
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": sums[seen]})

    vectors = np.zeros(BUCKETS * DIMENSIONS)
    for cell, n in docs.select(text_col).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        vectors[cell] = n
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class DocumentVectors:
    vectors: np.ndarray
    buckets: WordBuckets = field(default_factory=WordBuckets)

    def of_text(self, text: str | None) -> np.ndarray:
        words = self.buckets.of_text(text or "")
        if not len(words):
            return np.zeros(2 * DIMENSIONS + 2, np.float32)
        found = self.vectors[words]
        mean = found.mean(0)
        spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", found, found) / len(found) - mean * mean, 0))
        likeness = np.einsum("ij,ij->i", found[1:], found[:-1]) if len(found) > 1 else np.zeros(1)
        return np.concatenate([mean, spread, [likeness.mean(), (likeness > 0.999).mean()]]).astype(np.float32)


class Network:
    """Two layers with rectified hidden units, trained by Adam on standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 64, rate: float = 0.003):
        rng = np.random.default_rng(2)
        self.mean, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-6, 1.0
        x = self._standard(x)
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.array(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))]
        order = rng.permutation(len(x))
        aside, used = order[:len(x) // 5], order[len(x) // 5:]
        first, second = [0.0] * 4, [0.0] * 4
        step = 0
        # Large samples need fewer passes; the number of updates stays about the same.
        for _ in range(max(6, min(epochs, epochs * 4000 // max(len(used), 1)))):
            rng.shuffle(used)
            for start in range(0, len(used), batch):
                rows = used[start:start + batch]
                hidden, odds = self._forward(x[rows])
                error = (1 / (1 + np.exp(-odds)) - y[rows]) / len(rows)
                back = error[:, None] * self.layers[2] * (hidden > 0)
                slopes = [x[rows].T @ back + 1e-4 * self.layers[0], back.sum(0),
                          hidden.T @ error + 1e-4 * self.layers[2], error.sum()]
                step += 1
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope * slope
                    self.layers[k] = self.layers[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        if len(aside):
            sign = (2 * y[aside] - 1) * self._forward(x[aside])[1]
            self.temperature = min(np.geomspace(0.5, 10, 60), key=lambda t: np.logaddexp(0, -sign / t).mean())

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(0, x @ self.layers[0] + self.layers[1])
        return hidden, np.clip(hidden @ self.layers[2] + self.layers[3], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(self._standard(x))[1] / self.temperature))


@dataclass
class QualityModel:
    documents: DocumentVectors
    network: Network | None

    def probability(self, texts: list[str | None]) -> np.ndarray:
        if self.network is None or not len(texts):
            return np.full(len(texts), 0.5)
        return self.network.probability(np.stack([self.documents.of_text(t) for t in texts]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = FOLDS, held_out: int = HELD_OUT,
        rows: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from a bounded sample of
    labelled ones. Without any labelled text every score is 0.5."""
    documents = DocumentVectors(word_vectors(docs))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [documents.of_text(t).tobytes() for t in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"vector": found, "label": batch.column("label").cast(pa.int32())})

    sample = labelled_texts(docs, labels, label, folds, held_out, rows)
    collected = sorted(sample.mapInArrow(extract, "vector binary, label int").collect())
    if not collected:
        return QualityModel(documents, None)
    vectors = np.stack([np.frombuffer(row[0], np.float32) for row in collected])
    return QualityModel(documents, Network(vectors, np.array([row[1] for row in collected], float)))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good. A null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(texts.tolist()), dtype="float64")

    return score(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the held-out fold took no part in training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                         quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
