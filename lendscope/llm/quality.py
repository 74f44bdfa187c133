"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole is labelled. Every passage is encoded,
gated attention learned from the document labels weighs the passages, and the weighted mean of the
encodings is scored. The model learns on the driver from a bounded sample of labelled documents;
all documents are then scored in tasks, whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.samples import labelled_sample
from lendscope.llm.shared import text_of

PASSAGE_BYTES = 600
SAMPLE_DOCUMENTS = 4000
THRESHOLD = 0.3
HIDDEN = 24
_KINDS = [b"\0", b" \t\r", b"\n", b"aeiouy", b"bcdfghjklmnpqrstvwxz", bytes(range(65, 91)), b"0123456789",
          b".", b",;:", b"!?", b"#$%&*", b"|", b"'\"`", b"()[]{}<>/\\", b"@=+-_~^"]
_KIND_OF_BYTE = np.full(256, len(_KINDS), np.int64)
for _n, _bytes in enumerate(_KINDS):
    _KIND_OF_BYTE[list(_bytes)] = _n


def encode_passages(text: str) -> np.ndarray:
    """One row per passage: how often kinds of characters follow each other, and how words repeat."""
    data = text.encode("utf-8", "replace") or b"\0"
    n, k = -(-len(data) // PASSAGE_BYTES), len(_KINDS) + 1
    kinds = _KIND_OF_BYTE[np.frombuffer(data, np.uint8)]
    pairs = kinds * k + np.append(kinds[1:], 0) + np.arange(len(data)) // PASSAGE_BYTES * (k * k)
    counts = np.bincount(pairs, minlength=n * k * k).reshape(n, k * k)
    words = [data[i:i + PASSAGE_BYTES].split() for i in range(0, len(data), PASSAGE_BYTES)]
    repeats = [[len(set(w)) / max(len(w), 1), sum(map(len, w)) / max(len(w), 1) / 10, len(w) / 100] for w in words]
    return np.hstack([np.sqrt(counts / counts.sum(1, keepdims=True)), repeats]).astype(np.float32)


class AttentionModel:
    """Passage encoder, gated attention and scorer with their gradients."""

    def __init__(self, width: int, hidden: int = HIDDEN, seed: int = 11):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (width, hidden), "encode_at": (hidden,), "gate": (hidden, hidden),
                  "look": (hidden, hidden), "weigh": (hidden,), "score": (hidden,), "score_at": (1,)}
        self.p = {k: (rng.normal(size=s) / np.sqrt(s[0]) if k in ("encode", "gate", "look", "weigh", "score")
                      else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of the bags that begin at the rows ``starts``, and what the gradient needs."""
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ p["encode"] + p["encode_at"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-h @ p["gate"]))
        a = (look * gate) @ p["weigh"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(z @ p["score"] + p["score_at"])))
        return score, (h, look, gate, a, z, sizes)

    def gradient(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p = self.p
        score, (h, look, gate, a, z, sizes) = self.forward(x, starts)
        off = (score - label) / len(label)
        dz = np.repeat(off, sizes)[:, None] * p["score"]
        da = (dz * h).sum(1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        mixed = da[:, None] * p["weigh"]
        dlook, dgate = mixed * gate * (1 - look**2), mixed * look * gate * (1 - gate)
        dh = (a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - h**2)
        return {"encode": x.T @ dh, "encode_at": dh.sum(0), "gate": h.T @ dgate, "look": h.T @ dlook,
                "weigh": (look * gate).T @ da, "score": z.T @ off, "score_at": off.sum(keepdims=True)}

    def fit(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray, rounds: int = 250,
            rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Adam on all bags at once."""
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, rounds + 1):
            for k, g in self.gradient(x, starts, label).items():
                g = g + decay * self.p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                step = mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
                self.p[k] = (self.p[k] - rate * step).astype(np.float32)
        return self

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of whole texts, 0 to 1."""
        bags = [encode_passages(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        return self.forward(np.concatenate(bags), starts)[0] if bags else np.empty(0)


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """A model learned from at most ``most`` documents with a quality label; None without any."""
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    rows = sorted(map(tuple, labelled_sample(docs, known, most).collect()))
    if not rows:
        return None
    bags = [encode_passages(text) for _, text, _ in rows]
    starts = np.cumsum([0, *map(len, bags)])[:-1]
    x = np.concatenate(bags)
    return AttentionModel(x.shape[1]).fit(x, starts, np.array([q for *_, q in rows], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1: good), replacing such columns.

    A NULL text scores like an empty one. Without a model every document scores 0.5.
    Rows are independent, so equal texts score alike, in repeated rows too.
    """
    @pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i:i + 200] for i in range(0, len(texts), 200)]
            yield pd.Series(np.concatenate([model.score(list(p)) for p in parts] or [[]]), dtype="float64")

    score = F.lit(0.5) if model is None else quality(text_of())
    return (docs.withColumn("score", score)
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
