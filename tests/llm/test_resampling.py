"""Importance resampling against a version that hashes every run of words and sorts all documents."""

import math
import random
import re
import zlib
from collections import Counter

from salvage.llm import resampling
from salvage.llm.resampling import noise, resample


def buckets(text):
    small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    runs = (" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target):
    hashed = [(doc_id, *buckets(text)) for doc_id, text in docs]
    s, t = Counter(b for h in hashed for b in h[2]), Counter(b for text in target for b in buckets(text)[1])
    total_s, total_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(10_000)]
    rows = [(doc_id, len(found), w := sum(gain[b] for b in found), w + noise(doc_id, 42), words >= 20) for doc_id, words, found in hashed]
    order = sorted((i for i, r in enumerate(rows) if r[4]), key=lambda i: (-rows[i][3], rows[i][0] is not None, rows[i][0] or 0))
    ranks = {i: k for k, i in enumerate(order[:5 * len(order) // 100], 1)}
    return [(*r[:4], ranks.get(i)) for i, r in enumerate(rows)]


def made_up(n):
    rng = random.Random(8)
    words = ["Ünder", "the", "OLD", "bridge", "x2", "año", "stone", "river", "9", "q" * 300]
    return [(i, " ".join(rng.choices(words, k=rng.randrange(60))) + rng.choice([".", "!\n\n", "_a-b"])) for i in range(n)]


def check(spark, docs, target):
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(docs, target)))


def test_odd_rows_and_ties(spark):
    odd = [(None, None), (None, "the old " * 30), (3000, ""), (3001, "one"), (3002, "river " * 20_000)]
    copies = [(4000, "under the stone bridge " * 8)] * 40
    check(spark, made_up(400) + odd + copies, ["the stone bridge", "Old river; stone", None, ""])


def test_many_segments(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 10)
    check(spark, made_up(700) + [(9000, "the river " * 12)] * 100, ["the river the river"])


def test_empty_tables(spark):
    check(spark, [], ["some text"])
    check(spark, made_up(50), [])
