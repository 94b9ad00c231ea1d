"""Classify documents by quality with attention over their passages.

A document is a bag of passages and only the document carries a label. Every passage is encoded by
what it is made of, a gated attention network weighs the passages, and the weighted sum of their
encodings gives the score. A short run of junk in a long text can so decide, and plain passages are
ignored. Training takes a bounded sample of labelled documents; scoring reads all texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendweave.llm.batches import give_back_memory, text_bytes

PASSAGE_BYTES = 512


def _byte_classes() -> np.ndarray:
    """A class for every byte: one for a-z, A-Z, 0-9, the two kinds of non-ASCII bytes, control characters; others alone."""
    classes = np.zeros(256, np.int64)
    for k, (low, high) in enumerate(((0x61, 0x7A), (0x41, 0x5A), (0x30, 0x39), (0x80, 0xBF), (0xC0, 0xFF), (0x00, 0x1F)), 1):
        classes[low:high + 1] = k
    alone = np.flatnonzero(classes == 0)
    classes[alone] = 7 + np.arange(len(alone))
    classes[0x0A] = 7 + len(alone)
    return classes


BYTE_CLASSES = _byte_classes()
N_CLASSES = int(BYTE_CLASSES.max()) + 1
N_FEATURES = N_CLASSES + 3


def encode_passages(text: bytes) -> np.ndarray:
    """A row of features per passage of ``PASSAGE_BYTES`` bytes; an empty text is one empty passage."""
    n = max(1, -(-len(text) // PASSAGE_BYTES))
    rows = np.zeros((n, N_FEATURES), np.float32)
    if text:
        passage = np.arange(len(text)) // PASSAGE_BYTES
        held = np.bincount(passage * N_CLASSES + BYTE_CLASSES[np.frombuffer(text, np.uint8)], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
        rows[:, :N_CLASSES] = np.sqrt(held / held.sum(axis=1, keepdims=True))
        for k in range(n):
            words = text[k * PASSAGE_BYTES:(k + 1) * PASSAGE_BYTES].split()
            rows[k, N_CLASSES:] = len(set(words)) / (len(words) or 1), len(words) / 100, 1
    return rows


class AttentionModel:
    """Encoder, gated attention and output layer, trained by Adam on the log loss."""

    def __init__(self, features: int, hidden: int = 16, gates: int = 8, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        layer = lambda a, b: random.normal(0, 1 / np.sqrt(a), (a, b))
        self.weights = [layer(features, hidden), np.zeros(hidden), layer(hidden, gates), layer(hidden, gates), layer(gates, 1)[:, 0],
                        layer(hidden, 1)[:, 0], np.zeros(1)]
        self.mean, self.scale = np.zeros(features), np.ones(features)

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        encode, shift, view, gate, attend, out, bias = self.weights
        sizes = np.diff(np.append(starts, len(rows)))
        inputs = (rows - self.mean) / self.scale
        passages = np.tanh(inputs @ encode + shift)
        seen, passed = np.tanh(passages @ view), 1 / (1 + np.exp(-passages @ gate))
        logits = seen * passed @ attend
        share = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        document = np.add.reduceat(share[:, None] * passages, starts, axis=0)
        return inputs, passages, seen, passed, share, document, sizes, 1 / (1 + np.exp(-(document @ out + bias[0])))

    def score(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Chance that each document, whose passages begin at ``starts``, is good."""
        return self._forward(rows, starts)[-1]

    def _gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, view, gate, attend, out, _ = self.weights
        inputs, passages, seen, passed, share, document, sizes, score = self._forward(rows, starts)
        error = (score - labels) / len(labels)
        to_document = np.repeat(error[:, None] * out, sizes, axis=0)
        to_share = (to_document * passages).sum(axis=1)
        to_logit = share * (to_share - np.repeat(np.add.reduceat(share * to_share, starts), sizes))
        to_seen = to_logit[:, None] * attend * passed * (1 - seen ** 2)
        to_passed = to_logit[:, None] * attend * seen * passed * (1 - passed)
        to_passages = (share[:, None] * to_document + to_seen @ view.T + to_passed @ gate.T) * (1 - passages ** 2)
        return [inputs.T @ to_passages, to_passages.sum(axis=0), passages.T @ to_seen, passages.T @ to_passed,
                (seen * passed).T @ to_logit, document.T @ error, error.sum(keepdims=True)]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 600, bag_batch: int = 256, rate: float = 0.01, seed: int = 2) -> AttentionModel:
        """Train on documents given as arrays of passages."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 0.01
        random = np.random.default_rng(seed)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            picked = random.choice(len(bags), min(bag_batch, len(bags)), replace=False)
            starts = np.cumsum([0, *(len(bags[k]) for k in picked[:-1])])
            gradients = self._gradients(np.concatenate([bags[k] for k in picked]), starts, labels[picked])
            for weight, gradient, m, v in zip(self.weights, gradients, first, second):
                gradient = gradient + 1e-4 * weight
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient ** 2 - v)
                weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def train_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_documents: int = 8_000) -> AttentionModel | None:
    """Fit on the texts of at most ``most_documents`` labelled documents; None without any.

    Which documents are taken follows from a hash of the id. Labels that repeat an id count as their mean.
    """
    rated = labels.where("quality is not null").groupBy(id_col).agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
    known = docs.select(id_col).join(rated, id_col).dropDuplicates([id_col])
    sample = known.orderBy(F.xxhash64(id_col), id_col).limit(most_documents)
    texts = docs.select(id_col, text_bytes(text_col).alias("text")).join(F.broadcast(sample), id_col).select("text", "label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([encode_passages(t.as_py()).astype("<f4").tobytes() for t in batch.column(0)], pa.binary()),
                                              batch.column(1)], ["passages", "label"])

    rows = texts.mapInArrow(encode, "passages binary, label double").collect()
    if not rows:
        return None
    # The order of arrival must not matter.
    rows.sort(key=lambda r: (r.label, bytes(r.passages)))
    bags = [np.frombuffer(r.passages, "<f4").reshape(-1, N_FEATURES) for r in rows]
    return AttentionModel(N_FEATURES).fit(bags, np.array([r.label for r in rows]))


def quality_score(model: AttentionModel | None, text_col: str = "text") -> Column:
    """Column with the chance from 0 to 1 that a text is good; 0.5 without a model. Null is an empty text."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for at in range(0, len(texts), 128):
            bags = [encode_passages(t.as_py()) for t in texts[at:at + 128]]
            scores.append(model.score(np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])])))
        give_back_memory()
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text_bytes(text_col))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    return docs.where(quality_score(train_model(docs, labels)) >= least)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of them, chosen by id, is held out of training."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = train_model(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
