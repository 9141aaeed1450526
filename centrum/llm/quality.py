"""Document quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A word's own vector is the sum of
the random vectors of its neighbours in the training texts, so words used alike
lie close together.  A document is the mean and the spread of its word vectors;
a two-layer network turns that into a probability, and one temperature, fitted
on rows the network has not seen, calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.storage import held_out, stored
from centrum.llm.wordhash import TextSlice, mixed, prefix_sums, span_hashes, text_slices, words

DIMENSIONS = 32
BUCKET_BITS = 15
NEIGHBOURS = 2
SAMPLE_TASKS = 4


def random_vectors() -> np.ndarray:
    """One sparse random vector of +1 and -1 for each word bucket."""
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    for draw in range(4):
        drawn = mixed(np.arange(len(vectors), dtype=np.uint64) * np.uint64(8) + np.uint64(draw + 1))
        vectors[np.arange(len(vectors)), (drawn % np.uint64(DIMENSIONS)).astype(int)] += np.where(drawn >> np.uint64(63), 1, -1)
    return vectors


def word_buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and symbol, and their number in each row."""
    found = words(part)
    hashes = span_hashes(prefix_sums(part.data), found.start, found.end)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), found.counts


def add_neighbours(vectors: np.ndarray, random: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> None:
    """Add to each word's vector the random vectors of the words around it in the same row."""
    row = np.repeat(np.arange(len(counts)), counts)
    for gap in range(1, NEIGHBOURS + 1):
        together = np.flatnonzero(row[gap:] == row[:-gap]) if len(row) > gap else np.zeros(0, int)
        for word, other in ((together, together + gap), (together + gap, together)):
            order = np.argsort(buckets[word], kind="stable")
            keys, first = np.unique(buckets[word][order], return_index=True)
            if len(keys):
                vectors[keys] += np.add.reduceat(random[buckets[other][order]], first, axis=0)


def pooled(vectors: np.ndarray, part: TextSlice) -> np.ndarray:
    """Mean and spread of the word vectors of each row, and the logarithm of its length."""
    buckets, counts = word_buckets(part)
    out = np.zeros((len(counts), 2 * DIMENSIONS + 1), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        first = (np.cumsum(counts) - counts)[full]
        values = vectors[buckets]
        n = counts[full, None]
        mean = np.add.reduceat(values, first, axis=0) / n
        square = np.add.reduceat(values * values, first, axis=0) / n
        out[full, :DIMENSIONS] = mean
        out[full, DIMENSIONS:-1] = np.sqrt(np.maximum(square - mean * mean, 0))
        out[full, -1] = np.log1p(counts[full])
    return out


@dataclass
class Network:
    """Two layers over standardised inputs, with a temperature on the output."""

    shift: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.shift) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -60, 60)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, steps: int = 600, rate: float = 0.01) -> Network:
    """Fit by gradient descent with momentum estimates (Adam); every fifth row only sets the temperature.

    Without rows of both labels the network returns the share of label 1 (0.5 without rows).
    """
    x, y = x.astype(np.float64), y.astype(np.float64)
    if len(np.unique(y)) < 2:
        share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
        width = x.shape[1]
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(7)
    check = np.arange(len(y)) % 5 == 4
    if len(np.unique(y[~check])) < 2:
        check[:] = False
    rows, target = x[~check], y[~check]
    shift, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    rows = (rows - shift) / scale
    values = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), rng.normal(0, units**-0.5, units), np.zeros(1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        active = np.tanh(rows @ values[0] + values[1])
        error = (1 / (1 + np.exp(-np.clip(active @ values[2] + values[3], -60, 60))) - target) / len(target)
        back = error[:, None] * values[2] * (1 - active**2)
        slopes = [rows.T @ back + 1e-4 * values[0], back.sum(axis=0), active.T @ error + 1e-4 * values[2], np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net = Network(shift, scale, values[0], values[1], values[2], float(values[3][0]))
    seen = check if check.any() else ~check
    logits, truth = net.logits(x[seen]), y[seen]
    net.temperature = float(min(np.geomspace(0.25, 16, 60), key=lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> tuple[np.ndarray, Network]:
    """Word vectors and network learnt from at most ``sample_rows`` labelled rows.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; the rows with the
    smallest hash of the id are taken.  Texts stay on the executors: the driver gets
    one table of word vectors from each of a few tasks, and a short vector per row.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").repartition(SAMPLE_TASKS, "doc_id"),
        "quality_sample",
    )

    def sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = random_vectors()
        total = np.zeros_like(random)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                add_neighbours(total, random, *word_buckets(part))
        yield pa.RecordBatch.from_pydict({"vectors": [total.tobytes()]})

    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    for row in sample.select("text").coalesce(SAMPLE_TASKS).mapInArrow(sum_neighbours, "vectors binary").toLocalIterator():
        vectors += np.frombuffer(row["vectors"], np.float32).reshape(vectors.shape)
    vectors = np.where(np.any(vectors, axis=1, keepdims=True), vectors, random_vectors())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows = slice(part.first, part.first + len(part.offsets) - 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows], "quality": batch.column("quality")[rows],
                    "features": pa.array(list(pooled(vectors, part)), pa.list_(pa.float32())),
                })

    rows = sample.mapInArrow(pool, "doc_id long, quality int, features array<float>").toPandas().sort_values("doc_id")
    x = np.array(rows["features"].tolist(), np.float32).reshape(len(rows), 2 * DIMENSIONS + 1)
    order = np.argsort(mixed(rows["doc_id"].to_numpy(np.int64).astype(np.uint64)), kind="stable")
    return vectors, fit_network(x[order], rows["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network], threshold: float = 0.3) -> DataFrame:
    """doc_id, score (probability of label 1) and predicted (1 from ``threshold`` on) of every row.

    A null or empty text has no words and gets the score of an all-zero document.
    Other columns take no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            scores = [network.probabilities(pooled(vectors, part)) for part in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()),
            })

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth of the labels."""
    model = fit_quality(docs, labels.where(~held_out("doc_id", 5, 0)), sample_rows)
    return score_quality(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")
