"""Nearest vectors against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quotelake.llm import nearest


def by_hand(rows, k, asked):
    good = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in good if asked(i)):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return out


def test_exact_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "INDEX_ROWS", 300)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    pick = random.Random(6)
    vector = lambda: [pick.gauss(0, 0.2) for _ in range(12)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector()) for i in range(900)]
    rows += [(1000, None), (1100, [float("nan")] * 12), (1200, [None] + [0.1] * 11), (1300, [float("inf")] * 12), (1400, [0.0] * 12),
             (1500, []), (1600, [0.5, 0.5]), (1601, [1.0, -1.0])]
    frame = spark.createDataFrame([(i, v, "own") for i, v in rows], "vec_id long, embedding array<float>, score string").repartition(4)
    found = nearest.nearest_vectors(frame, frame.where("vec_id % 100 = 0"), k=10)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 10, lambda i: i % 100 == 0)
    assert nearest.nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_large_vectors_take_part(spark):
    pick = random.Random(7)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(400, [131072.0] * 6), (500, [-3e6, 2e5, 0.0, 1.0, 5e5, 7e4]), (600, [2e6, 0.0, 0.0, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = nearest.nearest_vectors(frame, frame.where("vec_id % 100 = 0"), k=5)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, lambda i: i % 100 == 0)
    apart = spark.createDataFrame([(1, [1e12, 0.0]), (2, [0.0, 1e12])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest.nearest_vectors(apart, apart).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]
    for size in (1e15, 1e30):
        beyond = spark.createDataFrame([(1, [size, 0.0]), (2, [size, 1.0])], "vec_id long, embedding array<float>")
        with pytest.raises(Exception, match="does not fit a long"):
            nearest.nearest_vectors(beyond, beyond).collect()


def test_processing_stops_early_only_on_proof():
    random_ = np.random.default_rng(0)
    vectors = np.rint(random_.exponential(60, (4000, 20)) * random_.choice([-1, 1], (4000, 20))).astype(np.int64)
    index = nearest.ImpactIndex(vectors)
    for query in vectors[:40]:
        left = index.possible_members(query, 10, np.zeros(0, dtype=np.int64))
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(left.tolist())
        assert len(left) < 2000
