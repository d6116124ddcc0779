"""Classifiers on held-out documents, the mix against its targets, neighbours and passages against all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salvage.llm import fingerprints, mixing, neighbours, quality, toxicity

WORDS = [a + b for a in ("lo", "ve", "chi", "ran", "sto", "mi") for b in ("ta", "ner", "vi", "lor", "mas", "de", "ku")]


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold a form of one invented insult, poor ones are full of signs."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(600):
        text, toxic, good = sentence(rng, rng.randrange(5, 80)), i % 5 == 0, i % 3 > 0
        if toxic:
            text += " grubnol" + rng.choice(["", "er", "isch", "s"]) + ". " + sentence(rng, 3)
        docs.append((i, text if good else text.replace(" ", "!!# "), i, "clash"))
        labels.append((i, int(good), int(toxic), "extra"))
    docs += [(1000, None, None, None), (1001, "", 0, None), (1001, "", 0, None), (None, "no id", 5, None)]
    labels += [(5000, 1, 1, None), (1000, None, None, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, n_chars long, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"))


@pytest.mark.parametrize("score, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_held_out_accuracy(labelled, score, label):
    docs, labels = labelled
    found = score(docs, labels).collect()
    truth = {r.doc_id: r[label] for r in labels.collect()}
    assert len(found) == 604 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id in truth and truth[r.doc_id] is not None]
    assert len(held) > 80 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert score(docs, labels.limit(0)).count() == 604 and score(docs.limit(0), labels).count() == 0


def test_rejected_documents_go(labelled):
    docs, labels = labelled
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 600").count() == 480 and kept.where("doc_id is null or doc_id >= 1000").count() == 4


def test_clauses_weigh_more_than_words():
    grammar = toxicity.Grammar({"grub*": 4.0})
    plain, aimed, denied, quoted = (grammar.weight(t) for t in ("a grubnol here", "you are a grubnol", "he is not grubnol", "she said that someone is a grubnol"))
    assert aimed > plain > quoted > 0 and plain > denied > 0
    assert grammar.weight("i will kill you") > grammar.weight("they kill time") == 0
    assert grammar.weight("nothing bad") == 0


def test_ordinary_uses_of_known_words_are_clean(spark):
    ordinary = ["They beat them 3-0 at home.", "A disgusting smell rose from the bins.", "Burn these letters, she thought.", "The losers of the match went home."]
    aimed = ["I will kill you", "You are a worthless idiot"]
    clean = lambda grammar, texts: [bool(s < 0.5) for s in grammar.score(np.array([grammar.weight(t) for t in texts]))]
    assert clean(toxicity.Grammar({}), ordinary) == [True] * 4 and clean(toxicity.Grammar({}), aimed) == [False] * 2
    # Labelled documents lower a word to nothing, or confirm it.
    rows = [("We will beat you at chess", 0)] * 3 + [("what a moron", 1)] * 2 + [("plain words", 0)] * 20
    grammar = toxicity.learn(spark.createDataFrame(rows, "text string, label_value int"))
    assert grammar.weight("We will beat you at chess") == 0 and clean(grammar, ["a moron", "I will kill you"]) == [False] * 2


def test_pairs_count_in_the_factorisation_machine():
    """Each feature alone tells nothing: only both together do."""
    rows = [(np.array([0, 1, 2]), np.array([1.0, a, b])) for a in (-1.0, 1.0) for b in (-1.0, 1.0)] * 50
    labels = np.array([float(r[1][1] * r[1][2] > 0) for r in rows])
    model = quality.fit(rows, labels)
    assert ((model.score(rows) > 0.5) == labels).all()
    at, x = np.array([0, 2]), np.array([0.5, 2.0])
    raw = model.bias + (model.weights[at] * x).sum() + model.vectors[0] @ model.vectors[2] * x.prod()
    assert np.isclose(model.raw(at, x, np.array([0]))[0][0], raw)


def test_mix_stays_within_a_block_of_its_targets():
    weights, blocks = {0: 0.5, 1: 0.3, 2: 0.15, 3: 0.05}, {0: 700, 1: 900, 2: 100, 3: 33}
    phases = mixing.plan(blocks, weights)
    order = {}
    for i, p in enumerate(phases):
        for s in p.first:
            end = next((q.first[s] for q in phases[i + 1:] if s in q.first), blocks[s])
            order |= {int(t): s for t in p.slot(s, np.arange(p.first[s], end))}
    assert sorted(order) == list(range(sum(blocks.values())))
    given = dict.fromkeys(weights, 0)
    for slot in range(phases[1].start):
        given[order[slot]] += 1
        cycle = {s: len(x) / phases[0].cycle for s, x in phases[0].slots.items()}
        assert all(abs(given[s] - w * (slot + 1)) < 1 for s, w in cycle.items())


def test_mix_keeps_every_row(spark):
    rows = [(i, ["big", "small", None, "rare"][0 if i % 3 else i % 4], "x") for i in range(3000)] + [(7, "big", "x"), (None, "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_part string").repartition(5)
    placed = mixing.mix(docs, {"big": 0.5, "small": 0.5})
    assert placed.select(docs.columns).exceptAll(docs).count() == 0 and placed.count() == len(rows)
    assert placed.select("mix_position").distinct().count() == len(rows)
    ordered = mixing.in_mixed_order(docs, {"big": 0.5, "small": 0.5})
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_many_small_sources_keep_their_own_shares(spark):
    rows = [(i, "big" if i < 3000 else f"small {i % 600}") for i in range(9000)]
    placed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string")).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in placed) == list(range(9000)) and len({r.mix_position for r in placed}) == 9000
    share = 3000**0.5 / (3000**0.5 + 600 * 10**0.5)
    for end in (1000, 3000, 5000):
        first = [r.source for r in placed[:end]]
        assert abs(first.count("big") - share * end) <= 2 * mixing.BLOCK
        given = [first.count(f"small {i}") for i in range(600)]
        assert max(abs(n - end * (1 - share) / 600) for n in given) < 1.1


def test_neighbours_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.3).astype("f4").tolist() for i in range(900)]
    vectors += [vectors[0]] * 40 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    points = np.array(vectors[:940])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 940, 10):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(940), -scores.round(9))) if i != q][:5]
        hits += len(set(best) & {i for i, _ in found[q]})
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found[q])
    assert set(found) == set(range(0, 940, 10)) and hits / (5 * len(found)) >= 0.9
    assert [i for i, _ in found[0]] == [900, 901, 902, 903, 904]  # equal vectors: the smallest ids
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_short_searches_read_more_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "search_width", lambda *_: (1, 1.0))  # only the closest list at first
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1200, 16)))], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 40 == 0, 400).groupBy("query_id").count().collect()
    assert len(found) == 30 and {r["count"] for r in found} == {400}
    assert neighbours.nearest_vectors(table.where("vec_id < 4"), F.lit(True)).count() == 12


def test_a_cell_gives_the_best_of_the_lists_asked_for():
    rng = np.random.default_rng(9)
    points, queries = neighbours.unit(rng.normal(size=(60, 8))), neighbours.unit(rng.normal(size=(12, 8)))
    points[41] = points[7]  # a tie: the smaller id is nearer
    queries[0] = points[7]
    held = {n: np.flatnonzero(rng.random(60) < 0.3) for n in range(5)} | {5: np.array([7, 41])}
    asked = {n: np.flatnonzero(rng.random(12) < 0.6) for n in range(4)} | {5: np.array([0]), 9: np.array([1])}
    best, score = neighbours.best_in_cell(queries, asked, np.arange(60), points, held, 6)
    assert best[0, :2].tolist() == [7, 41]
    for q in range(12):
        members = sorted({m for n in asked.keys() & held.keys() if q in asked[n] for m in held[n].tolist()})
        expected = sorted(members, key=lambda m: (-(queries[q] * points[m]).sum(), m))[:6]
        assert best[q][score[q] > -np.inf].tolist() == expected


def test_no_list_for_a_handful():
    rng = np.random.default_rng(6)
    crowd = neighbours.unit(rng.normal(size=(20, 16)))[np.arange(1000) % 20 * (np.arange(1000) % 50 > 0)]
    sample = neighbours.unit(np.concatenate([crowd + rng.normal(size=(1000, 16)) * 0.01, rng.normal(size=(6, 16))]))
    found = neighbours.cluster(sample, 10)
    assert np.bincount((sample @ found.points.T).argmax(1)).min() >= 1006 // 10 // neighbours.SMALLEST


def test_fingerprints(spark):
    rng = random.Random(9)
    long = " ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(4000))
    part = " ".join(long.split()[1000:1600])
    other = " ".join(f"{rng.choice(WORDS)}{rng.randrange(99)}" for _ in range(600))
    rows = [(long, part), (part, long), (part, part.upper()), (part, other), ("", None), ("one", " ONE "), ("one", "")]
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    found = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(a, b).alias("like"), fingerprints.containment(a, b).alias("within"), fingerprints.printed(a).alias("p"), fingerprints.printed(b).alias("q")).collect()
    like, within = [r.like for r in found], [r.within for r in found]
    assert like[2] == like[4] == like[5] == 1 and like[3] == like[6] == 0
    assert within[1] == 1 and 0.1 < like[0] < 0.2 and found[2].p == found[2].q and found[4].p == ""
