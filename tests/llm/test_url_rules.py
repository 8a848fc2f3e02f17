"""Verdicts against a plain reading of every rule."""

from __future__ import annotations

import random
import re

import pytest

from quotelake.llm import url_rules
from quotelake.llm.jobs import URL_RULES
from quotelake.llm.url_rules import judge_urls, membership


def by_hand(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def urls():
    pick = random.Random(2)
    hosts = ["example.com", "www.Example.COM", "a.b.example.com", "notexample.com", "x.net", "net", "com", "é.org", "..", "", "a.com.", "h:80"]
    paths = ["", "/", "/en/", "/en", "/en/x", "/es/1", "/fr/", "/english", "//en/"]
    out = [f"{pick.choice(['http', 'HTTPS', ''])}://{pick.choice(hosts)}{pick.choice(paths)}{pick.choice(['', '?a=/en/', '#/en/', '?x://y'])}" for _ in range(300)]
    return out + [None, "", "example.com/en/", "http:/example.com", "://", "http://" + "a." * 3000 + "net/es/" + "b" * 50000]


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_verdicts(spark, limit):
    rules = URL_RULES + [("example.com", "/en/", "allow"), ("b.example.com", "/e", "allow")]
    rows = [(i, u, "own") for i, u in enumerate(urls())]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table, cascade_rules=limit).collect()}
    assert found == {i: by_hand(u, rules) for i, u, _ in rows}


def test_membership_is_exact_over_the_corpus(spark):
    corpus = spark.range(20000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 26000, 13).selectExpr("concat('k', id) as key")
    test = membership(listed, corpus)
    found = {r.key for r in corpus.where(test(corpus.key)).collect()}
    assert found == {f"k{i}" for i in range(0, 20000, 13)}


def test_filters_stay_small_beside_many_corpus_keys(spark, monkeypatch):
    held = []
    bloom = url_rules._bloom
    monkeypatch.setattr(url_rules, "_bloom", lambda keys, *rest: held.append(keys.count()) or bloom(keys, *rest))
    corpus = spark.range(50000).selectExpr("concat('k', id) as key")
    listed = corpus.limit(0).union(spark.range(0, 50000, 2500).selectExpr("concat('k', id) as key"))
    test = membership(listed, corpus)
    assert corpus.where(test(corpus.key)).count() == 20
    assert held[0] == 20 and max(held) <= 40
    assert membership(listed, corpus, most=20) is None


def test_rules_are_joined_where_a_filter_would_grow_too_large(spark):
    pages = spark.range(20000).selectExpr("id as page_id", "concat('http://h', id, '.com/') as url")
    rules = spark.createDataFrame([(f"h{i}.com", "/", "block") for i in range(0, 20000, 1000)], "host string, path string, verdict string")
    judged = judge_urls(pages, rules, cascade_rules=20)
    assert "_key" in judged._jdf.queryExecution().analyzed().toString()
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == set(range(0, 20000, 1000))


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    row = judge_urls(pages, none).first()
    assert (row.host, row.rule, row.verdict) == ("a.com", None, "allow")
    assert judge_urls(pages.limit(0), spark.createDataFrame(URL_RULES, none.schema)).count() == 0
