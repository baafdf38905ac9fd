"""A trained quality score for documents.

Every word falls into a bucket by its letters and into one by its shape (case,
digits, attached punctuation, and whether it repeats the word before).  By
random indexing, each bucket owns a fixed sparse random vector, and a letter
bucket's word vector is the sum of the vectors met beside it in the training
texts.  A document's vectors are pooled into one, and a two-layer network turns
that into a probability, whose temperature is calibrated on rows kept aside.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.llm.blocks import text_blocks, texts_of
from gazelens.plans.materialize import materialized

#: Labelled documents that training takes on average, chosen by a hash of their id.
SAMPLE_DOCS = 6000
WORD_BUCKETS = 1 << 14
SHAPE_BUCKETS = 1 << 10
WIDTH = 32
HIDDEN = 24
REMEMBERED_WORDS = 300_000
_RUNS = [(re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}"), "AA"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0")]


def shape(word: str) -> str:
    """Runs of letters and digits each as one sign; punctuation as it is."""
    for pattern, sign in _RUNS:
        word = pattern.sub(sign, word) if sign != "a" else pattern.sub(lambda m: m[0] if m[0] == "AA" else "a", word)
    return word[:12]


def index_vectors(buckets: int, seed: int) -> np.ndarray:
    """Fixed sparse vectors with entries -1, 0 and 1."""
    return np.random.default_rng(seed).choice([-1, 0, 0, 0, 1], (buckets, WIDTH)).astype(np.float32)


class WordBuckets:
    """Letter and shape bucket of every word of a block of texts, each distinct word looked at once."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.table = np.zeros((REMEMBERED_WORDS, 2), np.int32)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter buckets, shape buckets, and the number of words of each text."""
        words = [text.split() for text in texts]
        flat = [w for text in words for w in text]
        new = [w for w in dict.fromkeys(flat) if w not in self.places]
        if len(self.places) + len(new) > len(self.table):
            self.places.clear()
            new = list(dict.fromkeys(flat))
            self.table = np.zeros((max(len(self.table), len(new)), 2), np.int32)
        for word in new:
            letters = "".join(filter(str.isalpha, word)).lower()
            self.table[len(self.places)] = (
                zlib.crc32(letters.encode()) % WORD_BUCKETS,
                zlib.crc32(shape(word).encode()) % (SHAPE_BUCKETS - 1),
            )
            self.places[word] = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, flat), np.int64, len(flat))
        letters, shapes = self.table[at].T
        counts = np.array([len(text) for text in words], np.int64)
        first = np.zeros(len(flat), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        again = np.append(False, at[1:] == at[:-1])[: len(at)] & ~first
        return letters, np.where(again, SHAPE_BUCKETS - 1, shapes), counts


def pooled(vectors: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean vector of each text; zeros for a text without words."""
    out = np.zeros((len(counts), vectors.shape[1]), np.float32)
    filled = counts > 0
    if filled.any():
        starts = (np.cumsum(counts) - counts)[filled]
        out[filled] = np.add.reduceat(vectors[buckets], starts) / counts[filled, None]
    return out


class QualityModel:
    """Word vectors and network weights."""

    def __init__(self, word_vectors: np.ndarray, shape_vectors: np.ndarray):
        self.word_vectors, self.shape_vectors = word_vectors, shape_vectors
        self.layers: list[np.ndarray] = []
        self.temperature = 1.0

    def features(self, buckets: WordBuckets, texts: list[str]) -> np.ndarray:
        letters, shapes, counts = buckets.of(texts)
        return np.hstack([pooled(self.word_vectors, letters, counts), pooled(self.shape_vectors, shapes, counts)])

    def logits(self, features: np.ndarray) -> np.ndarray:
        middle, spread, w1, b1, w2, b2 = self.layers
        return np.tanh((features - middle) / spread @ w1 + b1) @ w2 + b2

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))

    def fit(self, features: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 1) -> None:
        """Train on nine tenths of the rows by Adam and calibrate the temperature on the rest."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(labels))
        aside, used = order[: len(order) // 10], order[len(order) // 10 :]
        width = features.shape[1]
        weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.layers = [features[used].mean(axis=0), features[used].std(axis=0) + 1e-6, *weights]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            shuffled = rng.permutation(used)
            for start in range(0, len(shuffled), 128):
                rows = shuffled[start : start + 128]
                step += 1
                inputs = (features[rows] - self.layers[0]) / self.layers[1]
                hidden = np.tanh(inputs @ weights[0] + weights[1])
                error = 1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -40, 40))) - labels[rows]
                back = error[:, None] * weights[2] * (1 - hidden**2)
                slopes = [inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                for w, (mean, square), slope in zip(weights, moments, slopes):
                    slope = slope / len(rows) + 1e-4 * w
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    w -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if len(aside):
            logits, truth = self.logits(features[aside]), labels[aside] * 2 - 1
            scales = np.geomspace(0.25, 8, 41)
            self.temperature = float(min(scales, key=lambda t: np.logaddexp(0, -truth * logits / t).mean()))


def _neighbour_sums(sample: DataFrame, tasks: int = 4) -> np.ndarray:
    """Per letter bucket, the sum of the index vectors of the words beside it in the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums, buckets = index_vectors(WORD_BUCKETS, 1), np.zeros((WORD_BUCKETS, WIDTH), np.float32), WordBuckets()
        for block in text_blocks(batches):
            letters, _, counts = buckets.of(texts_of(block))
            text = np.repeat(np.arange(len(counts)), counts)
            near = np.flatnonzero(text[1:] == text[:-1])
            np.add.at(sums, letters[near], vectors[letters[near + 1]])
            np.add.at(sums, letters[near + 1], vectors[letters[near]])
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    parts = sample.select("text").coalesce(tasks).mapInArrow(run, "sums binary").collect()
    return sum((np.frombuffer(row.sums, np.float32).reshape(-1, WIDTH) for row in parts), np.zeros((WORD_BUCKETS, WIDTH), np.float32))


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Learn from a bounded sample of the labelled documents; rows without a label are left out."""
    marked = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("double").alias("label"))
    share = min(1.0, sample_docs / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # The sample's size is bounded above, so it may be sent to every task.
    sample = materialized(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"))
    near = _neighbour_sums(sample)
    size = np.linalg.norm(near, axis=1, keepdims=True)
    own = index_vectors(WORD_BUCKETS, 1)
    model = QualityModel((own + near / np.maximum(size, 1) * WIDTH**0.5).astype(np.float32), index_vectors(SHAPE_BUCKETS, 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for block in text_blocks(batches, block_bytes=1 << 18):
            found = model.features(buckets, texts_of(block))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float32())), block.column("label")], ["features", "label"])

    rows = sample.mapInArrow(run, "features array<float>, label double").toArrow()
    if rows.num_rows:
        features = rows["features"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1).astype(np.float64)
        # Tasks may return in any order; a fixed order of rows gives a fixed model.
        order = np.lexsort(features.T)
        model.fit(features[order], rows["label"].to_numpy()[order])
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every document, the score between 0 and 1.

    Null texts are scored as empty ones and repeated rows as often as they come.
    A model without training rows scores 0.5.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = source.selectExpr("doc_id", "0D as score").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for block in text_blocks(batches, block_bytes=1 << 18):
            texts = texts_of(block)
            scores = model.probability(model.features(buckets, texts)) if model.layers else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return source.mapInArrow(run, schema)
