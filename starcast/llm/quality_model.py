"""A quality classifier that learns which passages of a document decide its quality.

Only whole documents are labelled. Each document is a bag of passages; every passage is
encoded, gated attention weighs the passages, and the weighted mean is scored. Encoder,
attention and score are learned together from the document labels. The model is small and is
fitted on a bounded sample of labelled documents; scoring runs over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.archive import read_table

PASSAGE_BYTES = 1024
GRAM_BINS = 512
FEATURES = GRAM_BINS + 2
HIDDEN, GATES = 48, 24
TRAIN_DOCS = 4000
TRAIN_PASSAGES = 32  # of one document; scoring uses them all
EPOCHS, BATCH_DOCS, LEARNING_RATE, DECAY = 12, 64, 0.004, 1e-4
BYTES_AT_ONCE = 1 << 21
GAP = bytes(16)


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``texts`` and the number of passages of each text.

    A passage is described by its byte trigrams, hashed into bins, and by the share of its
    wording that occurred earlier in the document. An empty text is one passage without features.
    """
    # Zeros after each text keep its last windows out of the next one, so a text is encoded alike in any company.
    raw = [(t or "").encode() for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    data = np.frombuffer(b"".join(r + GAP for r in raw) + GAP, np.uint8)
    n, total, first = len(data) - len(GAP), int(counts.sum()), np.cumsum(counts) - counts
    doc = np.repeat(np.arange(len(raw), dtype=np.int64), sizes + len(GAP))
    at = np.arange(n) - (np.cumsum(sizes + len(GAP)) - sizes - len(GAP))[doc]
    inside = at < sizes[doc]
    passage = np.where(inside, first[doc] + at // PASSAGE_BYTES, total)
    b = data.astype(np.uint32)
    gram = ((b[:n] * 0x9E3779B1 + b[1:n + 1] * 0x85EBCA77 + b[2:n + 2] * 0xC2B2AE3D) & 0xFFFFFFFF) >> 23
    grams = np.bincount(passage * GRAM_BINS + gram.astype(np.int64), minlength=(total + 1) * GRAM_BINS)[:total * GRAM_BINS]
    out = np.zeros((total, FEATURES), np.float32)
    out[:, :GRAM_BINS] = np.sqrt(grams.reshape(total, GRAM_BINS))
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)

    # Wording is compared by 16-byte windows; which windows count depends on their content alone.
    eight = np.ndarray(n + 8, "<u8", data, strides=(1,))
    window = (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:n + 8] * np.uint64(0xC2B2AE3D27D4EB4F))
    window ^= window >> np.uint64(32)
    chosen = np.flatnonzero(((window * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(61) == 0) & inside)
    key = window[chosen] + doc[chosen].astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(chosen), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    seen = np.bincount(passage[chosen], minlength=total)
    out[:, GRAM_BINS] = np.bincount(passage[chosen], weights=again, minlength=total) / np.maximum(seen, 1)
    out[:, GRAM_BINS + 1] = np.minimum(1.0, np.bincount(passage, minlength=total + 1)[:total] / PASSAGE_BYTES)
    return out, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the two gates, the attention and the score."""

    encoder: np.ndarray
    gate_a: np.ndarray
    gate_b: np.ndarray
    attention: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple:
        """Everything computed on the way from passages to one probability per document."""
        starts = np.cumsum(counts) - counts
        doc = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ self.encoder)
        a, b = np.tanh(h @ self.gate_a), _sigmoid(h @ self.gate_b)
        e = (a * b) @ self.attention
        w = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        w /= np.add.reduceat(w, starts)[doc]
        z = np.add.reduceat(w[:, None] * h, starts, axis=0)
        return starts, doc, h, a, b, w, z, _sigmoid(z @ self.score + self.bias[0])

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, for each weight in the order of the fields."""
        starts, doc, h, a, b, w, z, p = self.forward(x, counts)
        d = (p - labels) / len(labels)
        dz = d[:, None] * self.score
        dw = np.sum(dz[doc] * h, axis=1)
        de = w * (dw - np.add.reduceat(w * dw, starts)[doc])
        dab = de[:, None] * self.attention
        da, db = dab * b * (1 - a * a), dab * a * b * (1 - b)
        dh = (w[:, None] * dz[doc] + da @ self.gate_a.T + db @ self.gate_b.T) * (1 - h * h)
        return [x.T @ dh, h.T @ da, h.T @ db, (a * b).T @ de, z.T @ d, np.array([d.sum()])]

    def weights(self) -> list[np.ndarray]:
        return [self.encoder, self.gate_a, self.gate_b, self.attention, self.score, self.bias]


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Fit the model to documents given as passage features, by Adam on the log loss.

    Without any document the model scores one half everywhere.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = AttentionModel(draw(FEATURES, HIDDEN) * 4, draw(HIDDEN, GATES), draw(HIDDEN, GATES), draw(GATES),
                           np.zeros(HIDDEN), np.zeros(1))
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    step = 0
    for _ in range(EPOCHS if bags else 0):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), BATCH_DOCS):
            batch = order[start:start + BATCH_DOCS]
            x, counts = np.concatenate([bags[i] for i in batch]), np.array([len(bags[i]) for i in batch])
            step += 1
            for w, g, m, v in zip(model.weights(), model.gradients(x, counts, labels[batch]), first, second):
                g = g + DECAY * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = TRAIN_DOCS) -> AttentionModel:
    """Fit the model on at most ``sample`` labelled documents, those with the smallest hashed ids."""
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("k"), F.col(label_col).alias("y"))
              .orderBy(F.xxhash64("k"), "k").limit(sample))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for text in batch.column(2):
                x, _ = encode_passages([text.as_py()])
                x = x[np.unique(np.linspace(0, len(x) - 1, TRAIN_PASSAGES).astype(int))]
                packed.append(x.astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             names=["k", "y", "x"])

    texts = docs.select(F.col(id_col).alias("k"), F.col(text_col).alias("text"))
    # The sample is bounded, so it may go to every task.
    rows = texts.join(F.broadcast(chosen), "k").select(F.xxhash64("k").alias("k"), F.col("y").cast("int").alias("y"), "text")
    found = sorted(rows.mapInArrow(bags, "k long, y int, x binary").collect())
    return fit([np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found],
               np.array([r["y"] for r in found], float))


def score(docs: DataFrame, model: AttentionModel, text_col: str = "text", result: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality.

    Null and empty texts are scored alike, as one empty passage; repeated rows get equal scores.
    An existing column named ``result`` is replaced.
    """
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        out, group, size = [], [], 0
        for i, text in enumerate(texts):
            group.append(text.as_py())
            size += len(group[-1] or "")
            if size > BYTES_AT_ONCE or i == len(texts) - 1:
                out.append(model.forward(*encode_passages(group))[-1])
                group, size = [], 0
        return pa.array(np.concatenate(out) if out else np.array([]), pa.float64())

    return docs.withColumn(result, probability(F.col(text_col)))


def is_held_out(id_col: str = "doc_id"):
    """True for the third of the documents whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def fit_on_labels(spark: SparkSession, root: str) -> AttentionModel:
    """The model learned from the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(~is_held_out())
    return train(read_table(spark, root, "documents").select("doc_id", "text"), labels)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document; ``held_out`` marks those whose labels were not used."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, fit_on_labels(spark, root))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
