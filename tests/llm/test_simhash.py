"""Fingerprints and groups against comparing every pair."""

import random
import re

import numpy as np
import xxhash

from salvage.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_within_three_bits_shares_a_key():
    rng, random_bits = np.random.default_rng(2), random.Random(2)
    one = rng.integers(0, 2**64, 4000, dtype="u8")
    other = one.copy()
    for i in range(len(other)):
        for bit in random_bits.sample(range(64), i % 4):
            other[i] ^= np.uint64(1 << bit)
    shared = [set() for _ in one]
    rows, keys = simhash.bucket_keys(one)
    for r, k in zip(rows.tolist(), keys.tolist()):
        shared[r].add(k)
    rows, keys = simhash.bucket_keys(other)
    assert {r for r, k in zip(rows.tolist(), keys.tolist()) if k in shared[r]} == set(range(4000))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "THE", "x y"]
    texts = [None, "", " \n", "one", "One", "two words", "UPPER upper\x0bcase words\there"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(5, 400))
        for _ in range(rng.randrange(1, 8)):  # near copies that chain
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rows = [(1000 - i, t, "extra") for i, t in enumerate(texts)] + [(None, "one", None), (1000, None, "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted((str(rows[i][0]), f"{prints[i]:016x}", smallest[group[i]]) for i in range(len(rows)))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == expected
    kept = simhash.keep_first(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(smallest.values())) and len(kept[0]) == 3


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
