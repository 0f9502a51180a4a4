"""Judge document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded from its bytes and
words; a gated attention network, learned from document labels alone, weighs
the passages, and the weighted representation gives the score.  One passage of
junk can so decide about a document, or be outweighed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm import common
from riskbeam.sources.tables import table_path

PASSAGE_WORDS = 128
WORD_BUCKETS = 128
#: Labelled documents and passages that the fit uses at most; more do not change the score noticeably.
TRAINING_DOCUMENTS = 6000
TRAINING_PASSAGES = 40_000

HIDDEN, GATES, BATCH, RATE, DECAY = 32, 16, 64, 3e-3, 1e-4
#: The fit passes over its documents so often, and more often if that makes fewer steps than the second number.
EPOCHS, STEPS = 30, 1500


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``PASSAGE_WORDS`` words, and the number of passages of each text, at least one.

    The features are the frequencies of byte values and of hashed words, the
    mean word length, the share of distinct words and the fill of the passage.
    """
    words = common.hash_words(texts)
    data, offsets = common.text_buffers(texts)
    bags = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    first = np.cumsum(bags) - bags
    text = np.repeat(np.arange(len(texts)), words.counts)
    passage = first[text] + (np.arange(len(text)) - words.firsts[text]) // PASSAGE_WORDS
    n = int(bags.sum())
    size = np.bincount(passage, minlength=n)
    lengths = words.ends - words.starts
    # Every byte belongs to the passage of the word that it is in or that comes before it.
    begins = words.starts + offsets[:-1][text]
    owner = np.repeat(passage, np.diff(np.append(begins, len(data)))) if len(begins) else np.zeros(0, np.int64)
    byte = np.bincount(owner * 256 + data[len(data) - len(owner) :], minlength=256 * n).reshape(n, 256)
    bucket = np.bincount(passage * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS * n)
    order = np.lexsort((words.hashes, passage))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(passage[order]) != 0) | (np.diff(words.hashes[order]) != 0)
    distinct = np.bincount(passage[order][fresh], minlength=n)
    some = np.maximum(size, 1)
    rest = np.stack([np.bincount(passage, lengths, n) / some / 10, distinct / some, size / PASSAGE_WORDS], 1)
    shares = np.sqrt(np.concatenate([byte / np.maximum(byte.sum(1), 1)[:, None], bucket.reshape(n, -1) / some[:, None]], 1))
    return np.concatenate([shares, rest], 1).astype(np.float32), bags


FEATURES = 256 + WORD_BUCKETS + 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder ``w``, the attention ``v``, ``u``, ``a`` and the classifier ``c``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, bags: np.ndarray):
        p = self.weights
        begins = np.cumsum(bags) - bags
        h = np.tanh((x - self.mean) * self.scale @ p["w"] + p["wb"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, begins), bags))
        weight = e / np.repeat(np.add.reduceat(e, begins), bags)
        z = np.add.reduceat(weight[:, None] * h, begins)
        return h, t, g, weight, z, _sigmoid(z @ p["c"] + p["cb"])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        found = [self._forward(*encode_passages(group))[-1] for group in common.text_groups(texts)]
        return np.concatenate(found).astype(float) if found else np.zeros(0)

    def gradients(self, x: np.ndarray, bags: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, row = self.weights, np.repeat(np.arange(len(bags)), bags)
        h, t, g, weight, z, score = self._forward(x, bags)
        d = (score - label) / len(bags)
        dz = d[:, None] * p["c"]
        dweight = (dz[row] * h).sum(1)
        de = weight * (dweight - np.bincount(row, weight * dweight, len(bags))[row])
        dt, dg = de[:, None] * p["a"] * g * (1 - t**2), de[:, None] * p["a"] * t * g * (1 - g)
        dh = (weight[:, None] * dz[row] + dt @ p["v"].T + dg @ p["u"].T) * (1 - h**2)
        return {"w": ((x - self.mean) * self.scale).T @ dh, "wb": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg,
                "a": (t * g).T @ de, "c": z.T @ d, "cb": d.sum(keepdims=True)}


def fit(x: np.ndarray, bags: np.ndarray, label: np.ndarray, seed: int = 0) -> AttentionModel:
    """Learn the model by mini-batches of bags with the Adam method."""
    rng = np.random.default_rng(seed)
    start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    model = AttentionModel(x.mean(0), 1 / (x.std(0) + 0.01), {
        "w": start(x.shape[1], HIDDEN), "wb": np.zeros(HIDDEN, np.float32), "v": start(HIDDEN, GATES), "u": start(HIDDEN, GATES),
        "a": start(GATES), "c": start(HIDDEN), "cb": np.zeros(1, np.float32)})
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    begins, step = np.cumsum(bags) - bags, 0
    for _ in range(max(EPOCHS, STEPS * BATCH // len(bags))):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), BATCH):
            some = order[i : i + BATCH]
            rows = np.repeat(begins[some] - np.cumsum(bags[some]) + bags[some], bags[some]) + np.arange(bags[some].sum())
            step += 1
            for k, gradient in model.gradients(x[rows], bags[some], label[some]).items():
                first[k] += 0.1 * (gradient - first[k])
                second[k] += 0.001 * (gradient**2 - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                model.weights[k] = (model.weights[k] * (1 - DECAY) - RATE * move).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> AttentionModel | None:
    """Fit on the documents of at most ``TRAINING_DOCUMENTS`` labels, picked by a hash of ``doc_id``, and ``TRAINING_PASSAGES`` passages.

    Every picked document takes part.  If they have too many passages, the
    longest ones give fewer, picked by a hash too, so the order of the files
    does not matter.  Null labels are left out.  Without labels of both kinds there is nothing to
    learn, and the result is None.
    """
    picked = labels.filter(F.col(label_col).isNotNull()).select(
        F.xxhash64("doc_id").alias("key"), F.col(label_col).cast("double").alias("label"), "doc_id").orderBy("key").limit(TRAINING_DOCUMENTS)
    # The picked labels have a fixed bound, so they go to the documents and no text is shuffled.
    some = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("key", "text", "label")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in common.text_groups(batch.column(1)):
                x, bags = encode_passages(group)
                begins, keys = np.cumsum(bags) - bags, batch.column(0).slice(at, len(group))
                spread = [b + np.argsort(common.mix(np.arange(n, dtype=np.uint64), key))[:TRAINING_PASSAGES] for b, n, key in zip(begins, bags, keys.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, batch.column(2).slice(at, len(group)),
                     pa.array([x[rows].astype(np.float16).tobytes() for rows in spread], pa.binary())], names=["key", "label", "x"])
                at += len(group)

    found, most, total = [], TRAINING_PASSAGES, 0
    for row in some.mapInArrow(encoded, "key long, label double, x binary").toLocalIterator():
        found.append((row["key"], row["label"], np.frombuffer(row["x"], np.float16).reshape(-1, FEATURES)[:most].copy()))
        total += len(found[-1][2])
        if total > TRAINING_PASSAGES:
            bags = np.array([len(x) for _, _, x in found])
            most = max(bisect(range(1, most), TRAINING_PASSAGES, key=lambda m: np.minimum(bags, m).sum()), 1)
            found = [(key, label, x[:most].copy() if len(x) > most else x) for key, label, x in found]
            total = sum(len(x) for _, _, x in found)
    found.sort(key=lambda f: f[0])
    if len({label for _, label, _ in found}) < 2:
        return None
    return fit(np.concatenate([x for _, _, x in found]).astype(np.float32), np.array([len(x) for _, _, x in found]), np.array([label for _, label, _ in found], np.float32))


def quality_score(model: AttentionModel | None, text: str | Column) -> Column:
    """Probability that a text is good; a null text counts as empty, and without a model every text gets 1."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training, to measure the model on it: a third, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Fit on the documents whose ``labels.quality`` is known and that are not held out."""
    return train(docs, labels.filter(~held_out("doc_id")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the table by a model of its quality labels."""
    docs = common.documents(spark, root, "doc_id", "text")
    model = train_on_labels(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
