"""Allowing or blocking web pages by their url.

Listed rules decide where they apply. For all other pages, association rules
mined from labelled urls do: combinations of url tokens, such as a host label
with a path segment, that nearly always go with one verdict. Mined rules are
filed under one of their tokens each, so a url is compared only with rules
that share a token with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled urls that rules are mined from at most.
SAMPLE = 2_000_000
#: Shares of the labelled urls that a mined rule must fit, and of those that must have its verdict.
SUPPORT, CONFIDENCE = 0.005, 0.8
#: Urls that a mined rule must fit at least, however few are labelled.
LEAST_URLS = 10
#: Host labels, from the right, and path segments, from the left, that are tokens.
HOST_LABELS, PATH_SEGMENTS = 4, 3


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host with its subdomains, on paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class MinedRule:
    """A verdict for urls that hold all of ``tokens``."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (small letters) and path of a url; both empty for null and for texts without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_rule(rules: Sequence[ListedRule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest listed rule that fits, as text, and its verdict; null if none does."""
    found = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found, verdict = F.when(fits, r.host + r.path).otherwise(found), F.when(fits, r.verdict).otherwise(verdict)
    return found, verdict


def tokens(host: Column, path: Column) -> Column:
    """Host labels, path segments with their depth, and the segments' first signs."""
    labels = F.transform(F.slice(F.reverse(F.split(host, r"\.")), 1, HOST_LABELS), lambda x: F.concat(F.lit("host:"), x))
    segments = F.slice(F.filter(F.split(path, "/"), lambda x: x != ""), 1, PATH_SEGMENTS)
    named = F.transform(segments, lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), x))
    begun = F.transform(segments, lambda x, i: F.concat(F.lit("path"), i.cast("string"), F.lit(" begins "), x.substr(1, 1)))
    return F.array_distinct(F.concat(labels, named, begun))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, sample: int = SAMPLE) -> list[MinedRule]:
    """Token combinations that go with a verdict, from ``labelled(tokens, verdict)``.

    A rule that says no more than the same rule with one token less is left
    out. How many rules there can be depends on the support and on how many
    tokens a url has, not on the number of urls.
    """
    n = labelled.count()
    if n < LEAST_URLS:
        return []
    chosen = labelled.where(F.pmod(F.xxhash64("tokens"), F.lit(1 << 20)) < -(-min(n, sample) * (1 << 20) // n))
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = chosen.select(F.array_append("tokens", verdict).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=max(support, LEAST_URLS / min(n, sample)), minConfidence=confidence).fit(baskets).associationRules
    rows = mined.where(F.col("consequent")[0].startswith("verdict:")).collect()
    rules = {(frozenset(r["antecedent"]), r["consequent"][0].removeprefix("verdict:")): (r["confidence"], r["support"]) for r in rows}

    def adds(tokens: frozenset[str], verdict: str) -> bool:
        shorter = (rules.get((tokens - {t}, verdict)) for t in tokens)
        return all(s is None or s[0] < rules[tokens, verdict][0] for s in shorter)

    return [MinedRule(*key, *measures) for key, measures in rules.items() if adds(*key)]


def index_rules(rules: Iterable[MinedRule]) -> dict[str, list[MinedRule]]:
    """Each rule under the one of its tokens that the fewest rules have."""
    rules = list(rules)
    used = Counter(t for r in rules for t in r.tokens)
    index: dict[str, list[MinedRule]] = {}
    for r in rules:
        index.setdefault(min(r.tokens, key=lambda t: (used[t], t)), []).append(r)
    return index


def best_verdict(found: Iterable[str], index: dict[str, list[MinedRule]], default: str) -> str:
    """The verdict of the surest rule whose tokens are all found; then the one with most support, then by name."""
    found = set(found)
    fitting = [(r.confidence, r.support, r.verdict) for t in found for r in index.get(t, ()) if r.tokens <= found]
    return max(fitting)[2] if fitting else default


def judge_urls(pages: DataFrame, rules: Sequence[ListedRule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages(page_id, url)``.

    The listed rules' own verdicts are the labels that further rules are mined
    from; these judge the urls that no listed rule fits. ``default`` is the
    verdict where no mined rule fits either, as for null and malformed urls.
    Repeated rows are judged alike, and other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, listed = listed_rule(rules, F.col("host"), F.col("path"))
    known = parts.select("*", rule.alias("rule"), listed.alias("listed"), tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(known.where("listed is not null").select("tokens", F.col("listed").alias("verdict")))
    index = pages.sparkSession.sparkContext.broadcast(index_rules(mined))

    @F.pandas_udf("string")
    def judge(rows: pd.Series) -> pd.Series:
        return pd.Series([None if found is None else best_verdict(found, index.value, default) for found in rows], dtype="object")

    unlisted = judge(F.when(F.col("listed").isNull(), F.col("tokens")))
    return known.select("page_id", "host", "path", "rule", F.coalesce("listed", unlisted).alias("verdict"))
