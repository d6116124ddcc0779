"""Manifests and proofs against a plain version that folds every leaf by hand."""

import hashlib
from collections import defaultdict

from salvage.llm.merkle import verify_received


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels, place, digest, passed):
    for level in levels[:-1]:
        run, at = level[place // 8 * 8:place // 8 * 8 + 8], place % 8
        passed += run[:at] + run[at + 1:]
        digest, place = sha("".join([*run[:at], digest, *run[at + 1:]])), place // 8
    return digest


def expected(rows):
    parts = defaultdict(list)
    for row in rows:
        parts[row[1]].append(row)
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        parts[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3])))
    trees = {n: tree([leaf(r[:3]) for r in parts[n]]) for n in names}
    top = tree([trees[n][-1][0] for n in names])
    for k, name in enumerate(names):
        for place, (doc_id, lang, text, arrived) in enumerate(parts[name]):
            passed = []
            folded = climb(top, k, climb(trees[name], place, leaf((doc_id, lang, arrived)), passed), passed)
            yield doc_id, leaf((doc_id, lang, text)), trees[name][-1][0], top[-1][0], sha("".join(passed)), folded, folded == top[-1][0]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, arrived string, digest string")
    found = verify_received(docs, ["doc_id", "lang", "text"], {"text": "arrived"})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows)))


def test_parts_of_all_heights(spark):
    rows = [(i * 3, "de", f"text {i}", f"text {i}" if i % 4 else "changed") for i in range(75)]
    rows += [(i, f"lang{i % 9}", "ü" * i, "ü" * i) for i in range(40)]
    rows += [(7, "one", "alone", "Alone"), (5, None, None, None), (6, None, "", None), (None, "de", "no id", "no id"), (1, "", "", "")]
    rows += [(9, "de", "copy", "copy")] * 20  # repeated rows give equal nodes
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(1, None, "x", "x")])
    check(spark, [])
