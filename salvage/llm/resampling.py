"""Choosing documents that resemble a target corpus, by importance resampling.

A document's features are its runs of one to three words, hashed to buckets.
Each bucket gains by how much more frequent it is in the target than in the
corpus. A document's weight is the sum of its features' gains, read from one
array; adding Gumbel noise and taking the highest sums draws documents without
replacement in proportion to their likelihood.

The highest are found by sorting in parallel with regular sampling: every
partition sorts its own rows, samples at regular steps of these runs give the
limits of segments, each segment is sorted by itself, and the sizes of the
segments before it turn places in it into exact ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvage.session import materialize

BUCKETS = 10_000
#: Longest run of words that is one feature.
LONGEST = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Text bytes whose words are held at a time.
SLICE = 1 << 20
#: Rows that a segment of the parallel sort should hold, and the most segments there are.
SEGMENT_ROWS, MOST_SEGMENTS = 50_000, 4096
#: Samples taken of the sorted runs for each segment.
SAMPLES = 32

# Everything but ASCII digits, ASCII letters and the bytes of other characters ends a word; capitals A-Z become small.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SCORED = "doc_id long, n_features long, weight long, score long, competes boolean"


@lru_cache(maxsize=256)
def _carried(size: int) -> np.ndarray:
    """What each byte of a CRC-32 turns into when ``size`` bytes follow: four tables in a row.

    The checksum of a text with another one behind it is the first checksum,
    carried over the second's length, combined with the second's own checksum.
    """
    zeros = bytes(size)
    bits = [zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)]
    table = np.zeros((4, 256), "uint32")
    for i, carried in enumerate(bits):
        table[i // 8, np.arange(256) >> i % 8 & 1 == 1] ^= np.uint32(carried)
    return table.reshape(-1)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features of ``texts``, the number of the text that each is from, and each text's words."""
    cut = [t.encode().translate(_WORDS).split() for t in texts]
    counts = np.array([len(words) for words in cut], "int64")
    number = {word: i for i, word in enumerate(set(chain.from_iterable(cut)))}
    if not number:
        return np.zeros(0, "int64"), np.zeros(0, "int64"), counts
    ids = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), "int64", counts.sum())
    text = np.repeat(np.arange(len(texts)), counts)
    joined = [b" " + word for word in number]
    own = np.fromiter(map(zlib.crc32, joined), "uint32", len(number))
    sizes, slot = np.unique(np.fromiter(map(len, joined), "int64", len(number)), return_inverse=True)
    tables = np.concatenate([_carried(int(n)) for n in sizes])

    checksum = np.fromiter(map(zlib.crc32, number), "uint32", len(number))[ids]
    found, of = [checksum % BUCKETS], [text]
    for more in range(1, min(LONGEST, len(ids))):
        word = ids[more:]
        at = slot[word] * 1024
        before, checksum = checksum[:-1], own[word]
        for byte in range(4):
            checksum = checksum ^ tables[at + byte * 256 + (before >> np.uint32(8 * byte) & np.uint32(255))]
        within = text[more:] == text[:-more]
        found.append(checksum[within] % BUCKETS)
        of.append(text[more:][within])
    return np.concatenate(found), np.concatenate(of), counts


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in slices of about ``SLICE`` bytes, with the place of each slice's first; null texts are empty."""
    sizes = np.array([s or 0 for s in pc.binary_length(texts).to_pylist()], "int64")
    groups = sizes.cumsum() // SLICE
    for start, end in zip(starts := np.flatnonzero(np.diff(groups, prepend=-1)), [*starts[1:], len(texts)]):
        yield int(start), [t or "" for t in texts.slice(start, end - start).to_pylist()]


def count_features(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; only these sums reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "int64")
        for batch in batches:
            for _, part in _slices(batch.column(0)):
                total += np.bincount(features(part)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "count"])

    sums = texts.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    counts = np.zeros(BUCKETS, "int64")
    for row in sums.collect():
        counts[row["bucket"]] = row["count"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target; every bucket counts once more than seen."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())], "int64")


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that follows from the seed and the id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / (1 << 32))))


def score(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and whether the document is long enough to be drawn."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, part in _slices(batch.column(1)):
                buckets, of, words = features(part)
                each = np.bincount(of, minlength=len(part))
                weight = np.bincount(of, shared.value[buckets], len(part)).astype("int64")
                own = ids.slice(start, len(part))
                drawn = np.array([noise(i, seed) for i in own.to_pylist()], "int64")
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, (each, weight, weight + drawn, words >= LEAST_WORDS))], ["doc_id", "n_features", "weight", "score", "competes"])

    return docs.select("doc_id", "text").mapInArrow(weigh, SCORED)


def rank_highest(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` (from 1) to the ``percent`` highest of the rows that compete, ties to smaller ids; null for others."""
    by_score = [F.desc("competes"), F.desc("score"), F.asc("doc_id")]
    runs = materialize(scored.sortWithinPartitions(*by_score))
    competing = runs.where("competes")
    n = competing.count()
    drawn = percent * n // 100
    segments = min(MOST_SEGMENTS, -(-n // SEGMENT_ROWS))
    step = max(1, n // (SAMPLES * max(1, segments)))
    # The lower 33 bits of this id are a row's place in its sorted run.
    regular = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) % step == step // 2
    samples = sorted((-r["score"], _id(r["doc_id"])) for r in competing.where(regular).select("score", "doc_id").collect())
    limits = [samples[i * len(samples) // segments] for i in range(1, segments)] if samples else []

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(limits, key) for key in zip((-score).tolist(), doc_id.tolist())], dtype="int32")

    placed = runs.withColumn("segment", F.when(F.col("competes"), segment("score", F.coalesce("doc_id", F.lit(_id(None))))))
    sizes = dict(placed.where("competes").groupBy("segment").count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(segments))]).tolist()
    reached = [i for i in range(segments) if before[i] < drawn]
    # Later segments hold no drawn document: their rows need no exchange.
    inside = F.coalesce(F.col("segment") < len(reached), F.lit(False))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), F.asc("doc_id")))
    rank = F.get(F.lit(before), F.col("segment")).cast("long") + place
    columns = [c for c in scored.columns if c != "competes"]
    ranked = placed.where(inside).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = placed.where(~inside).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns, "rank").unionByName(others.select(*columns, "rank"))


def _id(doc_id: int | None) -> int:
    return -(1 << 63) if doc_id is None else doc_id


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Ranked are the ``percent`` documents drawn to resemble the texts of
    ``target``; the rank of all others is null. Null and empty texts have no
    features and weight 0. Repeated rows are scored one by one and rank behind
    each other. Other columns, of whatever names, are ignored. An empty target
    favours no feature, and an empty corpus gives an empty result.
    """
    return rank_highest(score(docs, gains(count_features(docs), count_features(target)), seed), percent)
