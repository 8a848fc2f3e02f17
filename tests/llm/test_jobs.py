"""What the corpus jobs return, column by column, against plain Python over the given documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from quotelake.llm import jobs
from quotelake.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Kinds of credentials in the order in which equal starts are listed, with the shortest value that counts.
SECRETS = [
    ("assign", re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24),
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _documents(spark, folder):
    return [(r.doc_id, r.text or "") for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_benchmark_overlap(spark, request, table):
    folder = request.getfixturevalue(table)
    windows: dict[tuple, set] = {}
    for item in read_table(spark, folder, "benchmark").collect():
        words = WORD.findall((item.text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item.item_id)
    sizes = {len(w) for w in windows}
    expected = []
    for doc_id, text in _documents(spark, folder):
        words, hit, items = WORD.findall(text.translate(LOWER)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        items = sorted(str(i) for i in items if i is not None)
        expected.append((doc_id, len(words), len(hit), len(items), _sha(",".join(items)), bool(hit) and 20 * len(hit) >= len(words)))
    found = jobs.benchmark_overlap(spark, folder)
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "bigint", "string", "boolean"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_secret_spans(spark, request, table):
    folder = request.getfixturevalue(table)
    expected = []
    for doc_id, text in _documents(spark, folder):
        spans = sorted((m.start(), kind, m.end()) for kind, (_, pattern, least) in enumerate(SECRETS) for m in pattern.finditer(text) if len(m[1]) >= least)
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
        expected.append((doc_id, *counts, _sha(",".join(f"{SECRETS[kind][0]}:{start}:{end}" for start, kind, end in spans))))
    found = jobs.secret_spans(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "bigint", "string"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_held_out_documents(spark, sf001):
    ids = [doc_id for doc_id, _ in _documents(spark, sf001)]
    for job, parts, rest, label in ((jobs.toxicity_scores, 5, 0, "predicted"), (jobs.document_languages, 4, 2, "lang_pred")):
        rows = job(spark, sf001).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == rest for i in ids}
        assert all(0 <= r.score <= 1 and r[label] is not None for r in rows)
        assert label != "predicted" or all(r.predicted == (r.score >= 0.5) for r in rows)
