"""Stages on small tables whose columns bear the names that operators add. All texts are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, score double, n_words int, hit_spans string, replaced string, component_id string"


def test_stages_keep_the_columns_of_their_documents(spark, scratch):
    item = " ".join(f"item{i}" for i in range(13))
    own = {"first": "a few words about rivers", "copy": "a few words about rivers", "leak": item, "mail": "write to jo@example.org today",
           "empty": "", "null": None}
    rows = [(i, text, len(text or ""), 0.25, 7, "s", "r", "c") for i, text in enumerate(own.values(), 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)

    def after(stage):
        out = stages[stage](spark, docs, scratch)
        assert out.columns == docs.columns
        return {r.doc_id: tuple(r) for r in out.collect()}

    given = {row[0]: row for row in rows}
    assert after("near_duplicates") == {i: given[i] for i in (1, 3, 4, 5)}
    assert after("decontamination") == {i: given[i] for i in (1, 2, 4, 5, 6)}
    assert after("toxicity") == given  # without labels nothing is known to be toxic
    hidden = after("personal_data")
    assert {i: hidden[i] for i in (1, 2, 3, 5)} == {i: given[i] for i in (1, 2, 3, 5)}
    assert "jo@example.org" not in hidden[4][1] and hidden[4][2] == len(hidden[4][1]) and hidden[4][3:] == given[4][3:]
