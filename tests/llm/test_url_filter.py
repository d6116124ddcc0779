"""Listed rules as plain code states them, and mined rules compared with every url one by one."""

import re
from urllib.parse import quote

import duckdb
from pyspark.sql import functions as F

from salvage.llm.jobs import SITE_RULES
from salvage.llm.url_filter import ListedRule, MinedRule, best_verdict, host_and_path, index_rules, judge_urls, mine_rules, tokens

#: Odd urls: missing parts, ports, capitals, hosts that only look like a listed one.
ODD = [None, "", "no scheme/de/1", "https://", "HTTP://WWW.A.Example.ORG/EN/1", "http://a.example.org/en/1?x=/es/", "https://notexample.org/es/2",
       "http://org", "http://org/", "http://com?q=/de/", "ftp://x.com/de/5#a", "http://x.com/de", "https://example.org/es/", "https://x.org:80/es/1",
       "a://b://c.com/de/1", "http://b.com//de/3", "http://ü.com/fr/ü"]


def judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fitting = [r for r in SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def site(i):
    return f"https://{('www', 'm', 'blog')[i % 3]}.site{i % 7}.example.{('org', 'com', 'net')[i // 3 % 3]}/{('en', 'es', 'de', 'fr')[i // 9 % 4]}/{i}"


def test_listed_rules_win_and_mined_ones_fill_in(spark):
    urls = ODD + [site(i) for i in range(3000)] * 2
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, "http://a.com/fr/")], "page_id long, url string").withColumn("verdict", F.lit("clash"))
    found = judge_urls(pages, SITE_RULES).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        host, path, rule, verdict = judged(urls[r.page_id] if r.page_id is not None else "http://a.com/fr/")
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    # No listed rule speaks of .net; what is listed for Spanish pages elsewhere decides.
    elsewhere = {(r.path.split("/")[1], r.verdict) for r in found if r.host.endswith(".net") and r.path[:4] in ("/es/", "/fr/")}
    assert elsewhere == {("es", "block"), ("fr", "allow")}


def test_held_out_urls_follow_mined_rules(spark):
    """Blocked are French pages of one site and all pages whose path begins with an x."""
    rows = [(f"https://s{i % 5}.example.com/{'fr' if i % 3 else 'en'}/{'x' if i % 7 == 0 else 'a'}{quote(str(i))}", i % 7 == 0 or (i % 5 == 2 and i % 3 > 0)) for i in range(4000)]
    host, path = host_and_path(F.col("url"))
    df = spark.createDataFrame([(u, "block" if b else "allow") for u, b in rows], "url string, verdict string")
    df = df.select(tokens(host, path).alias("tokens"), "verdict")
    index = index_rules(mine_rules(df.limit(3000)))
    held_out = df.collect()[3000:]
    assert sum(best_verdict(r.tokens, index, "allow") == r.verdict for r in held_out) / len(held_out) > 0.97


def test_index_finds_what_comparing_all_rules_finds():
    sets = [("a",), ("a", "b"), ("b", "c"), ("c", "d", "a"), ("e",), ("b", "d")]
    rules = [MinedRule(frozenset(s), v, c, 0.1) for s, v, c in zip(sets, ("allow", "block") * 3, (0.8, 0.9, 0.95, 0.99, 0.85, 0.97))]
    index = index_rules(rules)
    assert sum(map(len, index.values())) == len(rules)
    for found in ({"a"}, {"a", "b"}, {"a", "b", "c"}, {"a", "b", "c", "d"}, {"e", "x"}, {"x"}, set()):
        fitting = [(r.confidence, r.verdict) for r in rules if r.tokens <= found]
        assert best_verdict(found, index, "none") == (max(fitting)[1] if fitting else "none")


def test_few_or_no_labels_leave_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, "http://a.com/de/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, SITE_RULES, default="block").collect()} == {1: "block", 2: "block"}
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0
    assert judge_urls(pages, [ListedRule("a.net", "/", "allow")]).where("rule = 'a.net/'").count() == 1


def test_sql_for_host_and_path(spark):
    host, path = host_and_path(F.col("url"))
    found = {tuple(r) for r in spark.createDataFrame([(u,) for u in ODD], "url string").select("url", host, path).collect()}
    stated = duckdb.sql(r"""
        WITH t AS (SELECT unnest($urls) AS url), r AS (SELECT url, CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest FROM t)
        SELECT url, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) FROM r
    """, params={"urls": ODD}).fetchall()
    assert found == set(stated)
