"""Quality scores of documents by a factorisation machine.

The features of a text are its hashed words, statistics of its structure and
numeric metadata. The model has a weight for each feature and for each pair of
features; the pair weights are products of short vectors, so that their sum is
half the difference of the squared sum and the sum of squares, which takes
time in proportion to the text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvage.llm.training import held_out, labelled_sample

WORD_SLOTS = 1 << 14
#: Labelled documents to learn from at most.
SAMPLE = 8000
RANK, EPOCHS, RATE, DECAY = 8, 12, 0.05, 1e-4
KEPT_WORDS = 150_000
#: Byte classes whose shares describe a text's structure.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"|", b"#$%&*+=@^_~<>", b"'\"()[]{}-/\\`")
SHARES = np.zeros((256, len(CLASSES)))
for _i, _bytes in enumerate(CLASSES):
    SHARES[list(_bytes), _i] = 1
STATISTICS = len(CLASSES) + 6
SCORED = "doc_id long, held_out boolean, score double, predicted int"


class Features:
    """Turns texts into feature positions and values: word slots first, then statistics, then metadata."""

    def __init__(self) -> None:
        self.slots: dict[str, int] = {}

    def of(self, text: str, metadata: list[float | None]) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        counts = Counter(words)
        if len(self.slots) > KEPT_WORDS:
            self.slots.clear()
        self.slots.update((w, zlib.crc32(w.lower().encode()) % WORD_SLOTS) for w in counts if w not in self.slots)
        n, data = len(words), text.encode()
        slots = np.fromiter(map(self.slots.__getitem__, counts), "int64", len(counts))
        found, at = np.unique(slots, return_inverse=True)
        values = np.sqrt(np.bincount(at, np.fromiter(counts.values(), float, len(counts)), len(found)) / max(n, 1))
        shares = np.bincount(np.frombuffer(data, "u1"), minlength=256) @ SHARES / max(len(data), 1)
        lines = text.count("\n") + 1
        repeated = 1 - len(counts) / n if n else 0.0
        shape = [math.log1p(n) / 10, min(len(data) / max(n, 1), 40) / 10, repeated, repeated / math.log(n + 2), max(counts.values(), default=0) / max(n, 1), math.log1p(n / lines) / 5]
        known = [math.log1p(max(m, 0)) / 10 if m is not None and math.isfinite(m) else 0.0 for m in metadata]
        dense = np.array([*np.sqrt(shares), *shape, *known])
        return np.r_[found, WORD_SLOTS + np.arange(len(dense))], np.r_[values, dense]


@dataclass
class FactorisationMachine:
    """Weights of single features and short vectors whose products weigh pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unscaled scores of the texts whose features begin at ``starts``, and the vector sums they came from."""
        scaled = self.vectors[at] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[at] * x, starts) + pairs, sums

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        at, x, starts, _ = stack(rows)
        return 1 / (1 + np.exp(-np.clip(self.raw(at, x, starts)[0], -30, 30)))


def stack(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(r[0]) for r in rows])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.r_[0, sizes.cumsum()[:-1]], sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Learn from features and labels 0 and 1, by gradient steps that shrink as a weight has been moved.

    Both classes weigh the same in the loss up to a factor of four. Without
    examples of both, every score is the share of label 1 (a half if there
    are none).
    """
    rng = np.random.default_rng(17)
    size = max((int(r[0].max()) + 1 for r in rows), default=1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(math.log(share / (1 - share)), np.zeros(size), np.zeros((size, RANK)))
    if len(set(labels.tolist())) < 2:
        return model
    model.vectors = rng.normal(0, 0.05, (size, RANK))
    rare = labels == (share < 0.5)
    cost = np.where(rare, min(4.0, (~rare).sum() / rare.sum()), 1.0)
    moved, moved_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    for _ in range(EPOCHS * max(1, min(8, 2000 // len(rows)))):
        order = rng.permutation(len(rows))
        for chosen in np.array_split(order, max(1, len(rows) // 32)):
            at, x, starts, sizes = stack([rows[i] for i in chosen])
            raw, sums = model.raw(at, x, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * cost[chosen] / len(chosen)
            each = np.repeat(error, sizes)
            found, slot = np.unique(at, return_inverse=True)
            step = np.bincount(slot, each * x) + DECAY * model.weights[found]
            pull = (each * x)[:, None] * (np.repeat(sums, sizes, 0) - model.vectors[at] * x[:, None])
            step_v = np.stack([np.bincount(slot, pull[:, f]) for f in range(RANK)], 1) + DECAY * model.vectors[found]
            moved[found] += step**2
            moved_v[found] += step_v**2
            model.weights[found] -= RATE * step / np.sqrt(moved[found])
            model.vectors[found] -= RATE * step_v / np.sqrt(moved_v[found])
            model.bias -= RATE * error.sum()
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3, metadata: tuple[str, ...] = ("n_chars",), sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (higher: label 1 likelier) and ``predicted`` of every document.

    The model learns from ``sample`` labelled documents at most, outside the
    held-out fold. Null texts count as empty, and null metadata as zero;
    empty texts get a score like any other. Repeated rows stay.
    """
    columns = [F.coalesce("text", F.lit("")).alias("text"), F.array(*(F.col(c).cast("double") for c in metadata)).alias("metadata")]
    inputs = docs.select("doc_id", *columns)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            rows = [features.of(t, m) for t, m in zip(batch.column("text").to_pylist(), batch.column("metadata").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label_value").cast(pa.int32()), pa.array([r[0].astype("int32") for r in rows], pa.list_(pa.int32())), pa.array([r[1].astype("float32") for r in rows], pa.list_(pa.float32()))], ["label", "at", "x"])

    learned = labelled_sample(inputs, labels, label, sample).mapInArrow(describe, "label int, at array<int>, x array<float>").toArrow()
    rows = [(a.values.to_numpy(), x.values.to_numpy()) for a, x in zip(learned["at"], learned["x"])]
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i][0]), rows[i][1].tobytes()))  # the same model however rows arrive
    model = fit([rows[i] for i in order], learned["label"].to_numpy()[order] if rows else np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, model = Features(), shared.value
        for batch in batches:
            rows = [_within(features.of(t, m), len(model.weights)) for t, m in zip(batch.column("text").to_pylist(), batch.column("metadata").to_pylist())]
            scores = np.concatenate([model.score(rows[i:i + 100]) for i in range(0, len(rows), 100)]) if rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype("int32"))], ["doc_id", "held_out", "score", "predicted"])

    return inputs.select("doc_id", held_out("doc_id").alias("held_out"), "text", "metadata").mapInArrow(score, SCORED)


def _within(row: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Without features that the model never saw a weight for; at least one stays."""
    kept = row[0] < size
    return (row[0][kept], row[1][kept]) if kept.any() else (np.zeros(1, "int64"), np.zeros(1))
