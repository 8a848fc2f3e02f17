"""Licence findings against a plain search for phrases, and rules that overlap."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quotelake.llm import jobs, licenses
from quotelake.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up texts.
TEXTS = [
    None, "", " .,! ", "no terms here", "CC-BY", "cc by by cc by, CC by", "General\n\nPublic (License)", "All rights reserved" * 2,
    "all rights reserved " * 700, "Kelvin K CC KBY cc by cc by", "x" * 300_000 + " cc by", "general public licenses",
    "This file is licensed under the Apache License, Version 2.0. All rights reserved.",
    "SPDX-License-Identifier: GPL-3.0-or-later", "text under CC BY-NC-SA 4.0", "gpl " * 3000,
]


def _plain(text):
    words = WORD.findall((text or "").translate(LOWER))
    hits = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i:i + len(phrase)]) == phrase]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))


def _labels(spark, text):
    found = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    return [(f.label, f.start, f.end) for f in found.licenses if not f.base]


def test_phrases_match_plain_search(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, TEXTS[4]])), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.license_labels(spark, str(tmp_path))
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_base": "bigint", "first_word": "bigint",
                                  "last_word": "bigint", "base_labels": "string", "labels": "string", "score": "double"}
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain(text), text and text[:50]
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_phrases_of_given_documents(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = sorted(_plain(r.text) for r in read_table(spark, folder, "documents").select("text").collect())
    found = jobs.license_labels(spark, folder).collect()
    assert sorted((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == texts


def test_finding_within_another_gives_way(spark):
    # The notice holds the licence's name and version, and "licensed under".
    assert _labels(spark, TEXTS[12]) == [("apache-2.0", 3, 11)]
    assert _labels(spark, TEXTS[13]) == [("gpl-3.0", 0, 8)]
    assert _labels(spark, TEXTS[14]) == [("cc-by-nc-sa-4.0", 2, 8)]
    # A telling finding inside a longer hint stays.
    assert {x[0] for x in _labels(spark, "terms and conditions of the MIT License")} == {"terms", "mit"}


def test_every_rule_is_well_formed(spark):
    rules = licenses.read_rules(licenses.SECTIONS)
    assert len(rules) > 250 and len({(r["label"], r["pattern"]) for r in rules}) == len(rules)
    for rule in rules:
        re.compile(rule["pattern"])
        # The gate is only right if no match can lack the keyword; it stands in the rule as a word outside of options.
        plain = re.sub(r"\([^()]*\)\?", "", rule["pattern"])
        assert re.search(rf"(?<![^ (|]){re.escape(rule['keyword'])}(?![^@)|(])", plain), rule


def test_many_overlapping_findings_match_pairwise_rule(spark):
    """Sections of made-up rules over few words, so that findings nest in many ways and runs follow each other."""
    sections = [("a | a | a b", 1.0), ("b | b | b c", 1.0), ("c | c | a b c\nd | a | a( b)?", 0.5), ("e | b | b c a b\nf | c | c", 0.2)]
    words = [("abc"[(i * i + i // 7) % 3]) for i in range(2000)]
    found = licenses.scan_licenses(spark.createDataFrame([(" ".join(words),)], "text string"), sections=sections).first().licenses
    every = []
    joined = "".join(f" {w}@{i}" for i, w in enumerate(words))
    for rule in licenses.read_rules(sections):
        for match in re.finditer(rule["pattern"], joined):
            places = [int(x) for x in re.findall(r"@(\d+)", match[0])]
            every.append((places[0], places[-1] + 1, rule["place"], rule["section"], rule["label"]))

    def gives_way(f):
        return any(g is not f and g[3] and g[3] <= f[3] and g[0] <= f[0] and g[1] >= f[1]
                   and (g[:2] != f[:2] or g[2] < f[2]) for g in every)

    expected = sorted((s, e, label) for f in every for s, e, _, section, label in [f] if not section or not gives_way(f))
    assert [(f.start, f.end, f.label) for f in found] == expected


def test_clashing_columns_are_replaced_and_others_kept(spark):
    docs = spark.createDataFrame([("gpl v3", 7, "x", 1.5)], "text string, N_Words int, licenses string, _scan double")
    row = licenses.scan_licenses(docs).first()
    assert row.n_words == 2 and row.licenses[0].label == "gpl-3.0" and row["_scan"] == 1.5
    assert licenses.scan_licenses(docs.where(F.lit(False))).count() == 0
