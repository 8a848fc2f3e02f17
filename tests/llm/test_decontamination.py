"""Marked benchmark words against a plain search for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quotelake.llm.decontamination import hit_words, is_contaminated, mark_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size=13):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        for i in range(max(1, len(own) - size + 1)) if own else ():
            window = own[i:i + size]
            for a in range(len(words) - len(window) + 1):
                if words[a:a + len(window)] == window:
                    hit |= set(range(a, a + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def rows():
    pick = random.Random(5)
    vocabulary = ["a", "the", "of", "ñu", "Éa", "tion", "ing", "x1", "thing", "Nation"]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, text(pick.choice([1, 2, 5, 12, 13, 14, 40]))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "-- !"), (33, items[3][1]), (3, items[3][1]), (34, text(60))]
    docs = [(0, None), (1, ""), (2, "..."), (3, items[-1][1].upper().replace(" ", ",\n-"))]
    for i in range(4, 60):
        part = pick.choice(items)[1] or ""
        docs.append((i, text(pick.choice([0, 3, 30, 400])) + " " + pick.choice(["", part, part[3:], part[:-1] + "q"]) + "; " + text(20)))
    docs += [(60, "a " * 30000 + items[-1][1]), (61, "z" * 200000), (4, docs[4][1])]
    return docs, items


def check(spark, **options):
    docs, items = rows()
    frame = spark.createDataFrame([(i, t, "own", 7) for i, t in docs], "doc_id long, text string, hit_items string, N_WORDS int").repartition(3)
    out = mark_benchmark_words(frame, spark.createDataFrame(items, "item_id long, text string"), **options)
    found = sorted((r.doc_id, r.n_words, r.n, r.hit_items) for r in out.select("doc_id", "n_words", hit_words().alias("n"), "hit_items").collect())
    assert found == sorted((i, *by_hand(t, items)) for i, t in docs)


def test_marks_every_occurrence(spark):
    check(spark)


def test_benchmark_read_in_several_blocks(spark):
    check(spark, block_bytes=500)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_benchmark_words(docs, none).select(is_contaminated().alias("c")).collect()[0].c is False
    assert mark_benchmark_words(docs.limit(0), none.union(spark.createDataFrame([(None, "a")], none.schema))).count() == 0
    nameless = mark_benchmark_words(docs, spark.createDataFrame([(None, "a")], none.schema)).select("*", hit_words().alias("n")).first()
    assert (nameless.n, nameless.hit_items) == (1, [])


def test_share_of_marked_words_decides(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(n, item + " other" * (n - 13)) for n in (13, 260, 261)], "doc_id long, text string")
    marked = mark_benchmark_words(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.c for r in marked.select("doc_id", is_contaminated().alias("c")).collect()} == {13: True, 260: True, 261: False}
