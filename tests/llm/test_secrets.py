"""Credential spans. All credentials here are made up for the tests."""

from __future__ import annotations

import re

from quotelake.llm.secrets import find_candidates, scan_secrets

OWN = "Zx81kLm92QpR74sTu06V"


def test_fixed_patterns():
    text = f"é Token = \"abc.DEF-123\" password: x api_key:'a/b+c=d' AKIA{'A1' * 8} AKIA{'A' * 15} {'0a' * 12} {'f' * 23} ſecret=abcdefg"
    spans = [(k, text[a:b]) for a, k, b, _ in find_candidates(text)]
    assert spans == [(0, 'Token = "abc.DEF-123'), (0, "api_key:'a/b+c=d"), (1, "AKIA" + "A1" * 8), (2, "0a" * 12)]


def test_overlapping_kinds_are_all_listed():
    value = "0123456789abcdef" * 2
    assert [(a, k) for a, k, _, _ in find_candidates("secret=" + value)] == [(0, 0), (7, 2)]


def test_other_strings_may_touch_fixed_kinds_but_not_overlap():
    other = [text[a:b] for text in (f"token=abcdef:{OWN} x token={OWN} {'0a' * 12}:{OWN}",)
             for a, k, b, _ in find_candidates(text) if k == 3]
    assert other == [OWN, OWN]
    many = f"{'0a' * 12} {OWN} " * 50000
    assert len(find_candidates(many)) == 100000


def test_only_strings_of_few_owners_are_added(spark):
    shared = "Qw45eRt67yUi89oPa01s"
    rows = [(i, f"see {shared} here", f"s{i}", "x") for i in range(5)]
    rows += [(10, f"key {OWN} token={OWN}", "s1", "x"), (11, OWN, "s1", "x"), (12, None, "s1", "x"), (13, "", None, "x"), (11, OWN, "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans string").repartition(3)
    found = sorted((r.doc_id, [(s.kind, s.start, s.end, s.repositories, s.owners, s.live) for s in r.spans]) for r in scan_secrets(docs).collect())
    opaque = [("opaque", 0, 20, 2, 1, True)]
    assert found == [(0, []), (1, []), (2, []), (3, []), (4, []),
                     (10, [("opaque", 4, 24, 2, 1, True), ("assign", 25, 51, 2, 1, True)]),
                     (11, opaque), (11, opaque), (12, []), (13, [])]


def test_long_text_and_empty_table(spark):
    text = "token=abcdef " * 20000
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")
    assert len(scan_secrets(docs).first().spans) == len(re.findall("token", text))
    assert scan_secrets(docs.limit(0)).count() == 0
