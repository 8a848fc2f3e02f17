"""Near words and usual forms against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from quotelake.llm import jobs, spelling
from quotelake.tables import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counts(docs):
    counts = Counter()
    for name, text in docs:
        for word in RUN.findall(text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{name}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _pairs(words):
    """All pairs one edit apart, by comparing every word with every other."""
    return {(a, b) for a, b in itertools.permutations(words, 2) if abs(len(a) - len(b)) < 2 and _one_edit(a, b)}


def _pairs_by_gaps(words):
    """The same for many words: by the words that lack one letter, and those that agree but for one."""
    known, gaps, found = set(words), {}, set()
    for w in words:
        for i in range(len(w)):
            gaps.setdefault((i, w[:i], w[i + 1:]), []).append(w)
            if (shorter := w[:i] + w[i + 1:]) in known:
                found |= {(w, shorter), (shorter, w)}
    return found.union(*(itertools.permutations(group, 2) for group in gaps.values() if len(group) > 1))


def _expected(counts, pairs=_pairs_by_gaps):
    near = {w: [] for w in counts}
    for a, b in pairs(counts):
        near[a].append(b)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def _check(spark, folder):
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    found = jobs.spelling_variants(spark, folder)
    assert found.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    assert sorted(map(tuple, found.collect())) == _expected(_counts(docs))


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_given_documents(spark, request, table):
    _check(spark, request.getfixturevalue(table))


def _made_up(seed, count):
    """Made-up words over few letters, so that many are near each other, with counts that make chains of forms."""
    pick = random.Random(seed)
    return {"".join(pick.choices("abé", k=pick.randint(5, 9))): 3 * 2 ** pick.randint(0, 6) for _ in range(count)}


@pytest.mark.parametrize("part", [1 << 15, 7])
def test_all_pairs_of_dense_words(spark, monkeypatch, part):
    """With tiny parts, words that share a half are dealt out over several tasks."""
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "WALKERS", 50)
    counts = _made_up(part, 1500)
    rows = [*counts.items(), (None, 9), ("rarely", 2)]
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long"))
    assert sorted(map(tuple, found.collect())) == _expected(counts, _pairs)


def test_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spelling, "STRETCH", 64)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 20)
    long_word = "ab" * 3000
    texts = [None, "", "é" * 5, "Straße STRASSE Straßen straße ", f"{long_word} {long_word}c {long_word} {long_word}c", "naïve nave naive’s Ünder ünder",
             " ".join(["colour color colouur"] * 50)]
    rows = [(i, text) for i in range(40) for text in texts[i % 7:i % 7 + 2]] + [(None, "colour colour colour")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    docs = [("" if i is None else i, text) for i, text in rows]
    found = jobs.spelling_variants(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == _expected(_counts(docs))
    assert long_word in {r.word for r in found}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_spellings(spelling.count_words(empty)).count() == 0
