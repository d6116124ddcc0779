"""Toxicity scores by a weighted grammar of clauses.

Five small transducers each follow one thing through a clause: insults,
threats, their target, negation and reported speech. Each multiplies the
weight of what it reads: an insult counts more near the person it is aimed at,
and less when it is denied or quoted. Composed, they are one automaton that
reads a clause once. A document's score comes from its clauses' weights.

How much each insult weighs is learned from labelled documents, as whole words
and as word beginnings, so that inflected forms of a known insult are found in
any language. Some words are known from the start, but most of them have
ordinary uses too: alone they reject a text only when aimed at its reader, until
labelled documents confirm them, and clean documents lower them to nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvage.llm.training import held_out, labelled_sample

# Words known without any labels.
INSULTS = frozenset("idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting imbecile dumbass bastard bitch asshole".split())
THREATS = frozenset("kill hurt destroy strangle stab shoot murder punish burn beat töten umbringen tuer frapper matar golpear".split())
READERS = frozenset("you your yourself du dich dein ihr euch tu toi vous tú usted ustedes".split())
OTHERS = frozenset("he him she her they them these those ils elles ellos".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't without nicht kein keine nie pas jamais sans nunca jamás sin".split())
REPORTS = frozenset("said says say called calls wrote writes quoted quote claims sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió".split())

#: Labelled documents to learn from at most.
SAMPLE = 16_000
#: Word beginnings of these lengths are learned beside whole words.
STEMS = (4, 5, 6)
#: Longest list of insults learned.
LEXICON = 20_000
KEPT_WORDS = 150_000
#: Weight of a known word that only toxic documents hold; at half of them it is nothing.
KNOWN_WEIGHT = 3.0
#: How toxic one document's worth of prior belief holds an insult and a threat to be.
INSULT_PRIOR, THREAT_PRIOR = 0.7, 0.8
WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)?")
CLAUSE = re.compile(r"[.!?;:\n]+")
SCORED = "doc_id long, held_out boolean, score double, predicted int"

# A transducer gives, for a state and a kind of word, the next state and the factor put on the word's weight.
# Kinds: I insult, T threat, Y the reader as target, H others as target, N negation, R reported speech, O any other.
# State 0 is where each begins.
Transducer = dict[tuple[int, str], tuple[int, float]]
KINDS = "ITYHNRO"


def fading(mark: str, reach: int, factors: dict[str, float]) -> Transducer:
    """After a word of kind ``mark``, put ``factors`` on words up to ``reach`` words later."""
    found = {}
    for state, kind in product(range(reach + 1), KINDS):
        found[state, kind] = (reach if kind == mark else max(0, state - 1), factors.get(kind, 1.0) if state else 1.0)
    return found


INSULT = {(0, k): (0, 1.0 if k in "IT" else 0.0) for k in KINDS}
THREAT = fading("T", 3, {"Y": 1.0, "H": 0.5})
TARGET = fading("Y", 4, {"I": 1.3, "T": 1.3})
OTHER_TARGET = fading("H", 4, {"I": 1.1, "T": 1.1})
NEGATION = fading("N", 2, {"I": 0.6, "T": 0.3})
REPORT = fading("R", 12, {"I": 0.7, "T": 0.5})


@cache
def compose(*parts: tuple) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One automaton that moves all parts at once; its factors are their products."""
    parts = [dict(p) for p in parts]
    table, open_states = {}, [(0,) * len(parts)]
    while open_states:
        state = open_states.pop()
        for kind in KINDS:
            if (state, kind) not in table:
                steps = [p[s, kind] for p, s in zip(parts, state)]
                table[state, kind] = (tuple(s for s, _ in steps), math.prod(f for _, f in steps))
                open_states.append(table[state, kind][0])
    return table


def clause_weight(kinds: str, weights: list[float]) -> float:
    """What the grammar makes of one clause: the sum of its insults' and aimed threats' weights."""
    table = compose(*(tuple(p.items()) for p in (INSULT, TARGET, OTHER_TARGET, NEGATION, REPORT)))
    state, threat, total, pending = (0,) * 5, 0, 0.0, 0.0
    for kind, weight in zip(kinds, weights):
        state, factor = table[state, kind]
        if kind == "T":
            pending = factor * weight  # counts once its target follows
        elif kind in "YH" and threat:
            total, pending = total + pending * THREAT[threat, kind][1], 0.0
        else:
            total += factor * weight
        threat = THREAT[threat, kind][0]
    return total


def known_weights(counts: Mapping[str, tuple[int, int]]) -> dict[str, float]:
    """Weights of the built-in words, given how many labelled documents hold each and how many of these are toxic."""
    found = {}
    for words, prior in ((THREATS, THREAT_PRIOR), (INSULTS, INSULT_PRIOR)):
        for word in words:
            n, n_toxic = counts.get(word, (0, 0))
            found[word] = KNOWN_WEIGHT * max(0.0, 2 * (n_toxic + prior) / (n + 1) - 1)
    return found


@dataclass
class Grammar:
    """The learned insults and stems (ending in ``*``) and the built-in words with their weights, and how clause weights become a score."""

    lexicon: dict[str, float]
    known: dict[str, float] = field(default_factory=lambda: known_weights({}))
    bias: float = -3.0
    slope: float = 2.0

    def __post_init__(self) -> None:
        self.words: dict[str, tuple[str, float]] = {}

    def read(self, word: str) -> tuple[str, float]:
        """Kind and weight of a word in lower case."""
        weight = max(self.lexicon.get(t, 0.0) for t in terms(word))
        if weight > 0:
            return "I", weight
        if self.known.get(word, 0.0) > 0:
            return "I" if word in INSULTS else "T", self.known[word]
        for kind, known in (("Y", READERS), ("H", OTHERS), ("N", NEGATIONS), ("R", REPORTS)):
            if word in known:
                return kind, 0.0
        return "O", 0.0

    def weight(self, text: str) -> float:
        """The weight of the heaviest clause, and a little for every other one."""
        text = text.lower()
        words = set(WORD.findall(text))
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        self.words.update((w, self.read(w)) for w in words if w not in self.words)
        if not any(self.words[w][1] for w in words):
            return 0.0
        found = []
        for clause in CLAUSE.split(text):
            read = [self.words[w] for w in WORD.findall(clause)]
            if any(w for _, w in read):
                found.append(clause_weight("".join(k for k, _ in read), [w for _, w in read]))
        return max(found, default=0.0) + 0.1 * math.log1p(sum(found))

    def score(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * weight, -30, 30)))


def terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def learn(examples: DataFrame) -> Grammar:
    """Find the words and stems that mark toxic documents among ``examples(text, label_value)``.

    A term is a candidate if so many toxic documents and so few others hold it
    that chance would hardly do that to any of the terms seen. Copies of one
    toxic document make all of its words candidates, so a term is only taken
    if it also explains documents that more widespread terms do not.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label_value").to_pylist()):
                found = {t for w in set(WORD.findall(text.lower())) for t in terms(w)} | {""}
                seen.update(found)
                if label:
                    toxic.update(found)
        kept = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([seen[t] for t in kept], pa.int64()), pa.array([toxic[t] for t in kept], pa.int64())], ["term", "n", "n_toxic"])

    counted = examples.select("text", "label_value").mapInArrow(count, "term string, n long, n_toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    always = F.col("term").isin("", *INSULTS, *THREATS)
    marking = (F.col("n_toxic") >= 3) & (F.col("n_toxic") * 20 >= F.col("n") * 19)
    marked = counted.withColumn("marking", marking).where(F.col("marking") | always)
    found = marked.orderBy(~always, F.desc("n_toxic"), "term").limit(LEXICON).collect()
    counts = {r.term: (r.n, r.n_toxic) for r in found}
    n, n_toxic = counts.get("", (0, 0))
    share = (n_toxic + 1) / (n + 2)
    candidates = {}
    for r in found:
        # Bits by which the term's documents are more often toxic than chance; 17 bits: once in a hundred thousand terms.
        inside = (r.n_toxic + 0.1) / (r.n + 0.2)
        surprise = r.n * (inside * math.log2(inside / share) + (1 - inside) * math.log2((1 - inside) / (1 - share)))
        if r.term and r.marking and surprise >= 17:
            candidates[r.term] = min(6.0, 2 + math.log(inside / (1 - inside)) / 2)

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [{t for w in set(WORD.findall(text.lower())) for t in terms(w)} & candidates.keys() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([sorted(s) for s in sets], pa.list_(pa.string()))], ["terms"])

    documents = [set(r.terms) for r in examples.where("label_value = 1").select("text").distinct().mapInArrow(held, "terms array<string>").collect()]
    holders: dict[str, list[int]] = {t: [] for t in candidates}
    for i, held_terms in enumerate(documents):
        for t in held_terms:
            holders[t].append(i)
    lexicon, explained = {}, set()
    for t in sorted(candidates, key=lambda t: (-len(holders[t]), len(t), t)):
        if len(set(holders[t]) - explained) >= 2:
            lexicon[t] = candidates[t]
            explained.update(holders[t])
    return Grammar(lexicon, known_weights(counts))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (higher: toxic likelier) and ``predicted`` of every document.

    Insults are learned from ``sample`` labelled documents at most, outside
    the held-out fold; without labels the built-in words remain. Null texts
    count as empty and score low. Repeated rows stay.
    """
    inputs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    grammar = learn(labelled_sample(inputs, labels, label, sample))
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = shared.value
        for batch in batches:
            scores = grammar.score(np.array([grammar.weight(t) for t in batch.column("text").to_pylist()], float))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype("int32"))], ["doc_id", "held_out", "score", "predicted"])
        grammar.words.clear()  # the worker keeps the shared grammar for later tasks

    return inputs.select("doc_id", held_out("doc_id").alias("held_out"), "text").mapInArrow(score, SCORED)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; rows with a null ``doc_id`` go by their text too."""
    rejected = score_toxicity(docs, labels, threshold=threshold).where("predicted = 1").select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("rejected_id")), "left_anti")
