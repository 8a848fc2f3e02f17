"""Held-out accuracy of the trained classifiers, on texts and labels made up for the tests."""

from __future__ import annotations

import random

from quotelake.llm.languages import add_language, train_languages
from quotelake.llm.toxicity import add_toxicity, train_toxicity

SYLLABLES = {"en": "the and ing tion wh ea", "de": "der und sch keit ung ei", "fr": "les eau aux ment oi é", "es": "los ción ado ñ ez ue", "xx": "к л м о р а"}


def text(pick, lang, size):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(pick.choice(parts) for _ in range(pick.choice([1, 2, 3]))) for _ in range(size))


def test_languages(spark):
    pick = random.Random(8)
    rows = [(i, text(pick, lang := pick.choice(list(SYLLABLES)), pick.choice([3, 20, 200])), lang, "own") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train_languages(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, "en", ""), (901, "", "en", ""), (902, "12 !? ² _", "en", ""), (903, text(pick, "fr", 60000), "fr", "")], docs.schema)
    found = {r.doc_id: r for r in add_language(docs.where("doc_id >= 300").union(odd), model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3 and found[903].lang_pred == "fr"
    held = [r for i, r in found.items() if i < 900]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held) and all(0 <= r.score <= 1 for r in held)
    nothing = train_languages(docs.limit(0))
    assert {r.lang_pred for r in add_language(docs.limit(5), nothing).collect()} == {"und"}
    single = train_languages(docs.where("lang = 'de'"))
    assert {r.lang_pred for r in add_language(docs.limit(5), single).collect()} == {"de"}


def test_toxicity(spark):
    pick = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        words, toxic = text(pick, pick.choice(["en", "de"]), pick.choice([5, 40, 300])).split(), i % 5 == 0
        if toxic:  # made-up insults with a common beginning
            words.insert(pick.randrange(len(words)), "grumbl" + pick.choice(["er", "ed", "ing", "y"]))
        rows.append((i, " ".join(words), 0.7))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = train_toxicity(docs.where("doc_id % 3 > 0"), marks)
    odd = spark.createDataFrame([(2001, None, 0.0), (2004, "", 0.0), (2007, "... 1", 0.0)], docs.schema)
    found = {r.doc_id: r.score for r in add_toxicity(docs.union(odd), model).where("doc_id % 3 = 0").collect()}
    assert all(0 <= s <= 1 for s in found.values()) and max(found[2001], found[2004], found[2007]) < 0.5
    held = [(s >= 0.5, i % 5 == 0) for i, s in found.items() if i < 900]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    for few in (marks.limit(0), marks.where("toxic = 0")):
        assert {round(r.score, 6) < 0.6 for r in add_toxicity(docs.limit(9), train_toxicity(docs, few)).collect()} == {True}
