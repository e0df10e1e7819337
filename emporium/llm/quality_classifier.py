"""Score texts for quality with a small network over pooled word vectors.

Random indexing gives every token slot a vector: the sum of its neighbours'
fixed random vectors over the whole corpus.  A document is the mean vector of
its tokens.  A two-layer network learns the labels from these, and a
temperature fitted on rows it hasn't seen makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.text_arrays import WHITESPACE, Buffer, PrefixHashes, buffers, mix, tokens, utf8

#: Slots that tokens are hashed into; the last two mark repetition.
SLOTS = 1024
REPEATED_TOKEN, REPEATED_PHRASE = SLOTS - 2, SLOTS - 1
#: Length of a word vector.
SIZE = 48
#: About how many labelled rows the network learns from at most, picked by a hash of doc_id.
MOST_LABELLED = 20_000


def _classes() -> np.ndarray:
    """Letters and digits, lower and upper case apart, and punctuation."""
    table = np.full(256, 3, np.int64)
    table[list(WHITESPACE)] = 0
    table[list(range(48, 58)) + list(range(97, 123)) + list(range(128, 256))] = 1
    table[65:91] = 2
    return table


CLASSES = _classes()


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each slot."""
    return np.random.default_rng(7).choice([-1.0, 0.0, 1.0], (SLOTS, SIZE), p=[0.1, 0.8, 0.1])


def _slots(buffer: Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text of each token; repetition within a text has slots of its own."""
    found = tokens(buffer, CLASSES)
    slots = (found.hashes % np.uint64(SLOTS - 2)).astype(np.int64)
    phrases = mix(PrefixHashes(found.hashes, 2).windows(6)) ^ mix(found.text[: max(0, len(slots) - 5)].astype(np.uint64) + np.uint64(1))
    order = np.argsort(phrases, kind="stable")
    slots[order[1:][phrases[order[1:]] == phrases[order[:-1]]]] = REPEATED_PHRASE
    again = np.flatnonzero((found.hashes[2:] == found.hashes[:-2]) & (found.text[2:] == found.text[:-2]) & (found.ends[2:] - found.starts[2:] > 1)) + 2
    slots[again] = REPEATED_TOKEN
    return slots, found.text


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Context vectors of all slots, learned from every text.

    A task counts which slots follow which; the driver gets the sums of a
    table whose size doesn't depend on the corpus.
    """
    index = index_vectors()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(SLOTS * SLOTS, np.int64)
        for batch in batches:
            for buffer in buffers(utf8(batch["text"])):
                slots, text = _slots(buffer)
                beside = text[1:] == text[:-1]
                pairs += np.bincount((slots[:-1] * SLOTS + slots[1:])[beside], minlength=len(pairs))
        table = pairs.reshape(SLOTS, SLOTS)
        context = (table + table.T) @ index
        yield pa.RecordBatch.from_pydict({"place": np.arange(context.size), "value": context.ravel()})

    rows = documents.select("text").mapInArrow(gather, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    vectors = np.zeros(SLOTS * SIZE)
    vectors[rows["place"]] = rows["value"]
    vectors = vectors.reshape(SLOTS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Mean context and index vector of each text's tokens, and its log length, as ``vector``."""
    table = np.concatenate([vectors, index_vectors()], 1)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for buffer in buffers(utf8(batch["text"])):
                slots, text = _slots(buffer)
                texts = len(buffer.starts)
                sizes = np.bincount(text, minlength=texts)
                for start in range(0, texts, 1024):
                    part = (text >= start) & (text < start + 1024)
                    some = min(1024, texts - start)
                    counts = np.bincount((text[part] - start) * SLOTS + slots[part], minlength=some * SLOTS).reshape(some, SLOTS)
                    size = sizes[start : start + some, None]
                    rows.append(np.concatenate([counts @ table / np.maximum(size, 1), np.log1p(size)], 1).astype(np.float32))
            flat = np.concatenate(rows)
            lists = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "vector"])

    return documents.select("doc_id", "text").mapInArrow(pool, f"doc_id {dict(documents.dtypes)['doc_id']}, vector array<float>")


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output."""

    center: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.tanh((inputs - self.center) / self.spread @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 1500) -> Network:
    """Train by Adam on four fifths of the rows and calibrate on the rest.

    Without rows every score is 0.5.
    """
    rng = np.random.default_rng(11)
    width = inputs.shape[1]
    if not len(labels):
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    order = rng.permutation(len(labels))
    cut = max(1, len(order) * 4 // 5)
    center, spread = inputs.mean(0), inputs.std(0) + 1e-3
    x, y = ((inputs - center) / spread)[order], labels[order].astype(float)
    weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        batch = rng.integers(0, cut, 256)
        layer = np.tanh(x[batch] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(layer @ weights[2] + weights[3], -30, 30))) - y[batch]) / len(batch)
        back = np.outer(error, weights[2]) * (1 - layer**2)
        slopes = [x[batch].T @ back + 1e-4 * weights[0], back.sum(0), layer.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = Network(center, spread, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    rest = order[cut:] if cut < len(order) else order
    logits, truth = network.logits(inputs[rest]), labels[rest]
    loss = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 40)}
    return Network(**{**network.__dict__, "temperature": float(min(loss, key=loss.get))})


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every text; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) to learn from.

    Returns ``doc_id``, ``score`` (probability of label 1) and ``predicted``
    (1 from ``threshold`` on).  Only the text counts: NULL and empty texts get
    the score of a text without tokens.  The network learns from about
    20,000 labelled rows at most; word vectors use every text.  Labels that are NULL
    are ignored, as are other columns; without labels every score is 0.5.
    """
    pooled = document_vectors(documents, word_vectors(documents)).checkpoint()
    known = labels.filter("quality is not null").select("doc_id", "quality")
    # A hash of doc_id picks the rows, so that no task sends more than its share.
    share = min(1.0, MOST_LABELLED / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = picked.join(pooled, "doc_id").toPandas().sort_values(["doc_id", "quality"])
    inputs = np.array(sample["vector"].tolist(), float).reshape(len(sample), 2 * SIZE + 1)
    network = fit_network(inputs, sample["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(network.probabilities(vectors), pa.float64())], ["doc_id", "score"])

    scored = pooled.mapInArrow(score, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out() -> Column:
    """Documents that the quality scores are tested on: a fifth, by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark, source: str) -> DataFrame:
    """Every document's quality score, learned from labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{source}/labels.parquet").filter(~is_held_out())
    scored = score_quality(spark.read.parquet(f"{source}/documents.parquet"), labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
