"""Histogram sums against plain sums over all documents."""

from __future__ import annotations

import math

from quotelake.llm import lengths


def test_sums_for_every_limit(spark):
    sizes = [0, 0, 5, 5, 5, 9, 1500, 2049, 70000, 3]
    histogram = lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes] + [(None,)], "n_tokens long"))
    rows = {r.length: r for r in histogram.collect()}
    assert sorted(rows) == sorted(set(sizes))
    for length, row in rows.items():
        longer = [s for s in sizes if s >= length]
        assert (row.docs, row.docs_at_least, row.tokens_at_least) == (sizes.count(length), len(longer), sum(longer))
        assert row.truncated_total == sum(min(s, length) for s in sizes)
    for limit in (0, 1, 4, 100, 10 ** 6):
        assert lengths.truncated_total(histogram, limit) == sum(min(s, limit) for s in sizes)
    for q in (0, 0.1, 0.5, 0.9, 1):
        assert lengths.quantile(histogram, q) == sorted(sizes)[max(1, math.ceil(q * len(sizes))) - 1]


def test_token_counts_and_empty_table(spark):
    ranks = lengths.read_ranks(lengths.default_rank_file())
    docs = spark.createDataFrame([(1, "hello world", 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, N_Tokens int")
    counted = lengths.add_token_counts(docs, ranks)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {1: 2, 2: 0, 3: 0}
    histogram = lengths.length_histogram(counted.limit(0))
    assert histogram.count() == 0 and lengths.quantile(histogram, 0.5) is None and lengths.truncated_total(histogram, 9) == 0


def test_runs_of_white_space_keep_their_tokens():
    counter = lengths.TokenCounter(lengths.read_ranks(lengths.default_rank_file()))
    for blank in (" ", "\n", "\u3000", " \n\t", "\x1c"):
        for size in (1, 2, 999, 1000, 1001, 5000):
            run = (blank * size)[:size]
            for text in (run, run + "word", "a" + run, f"a{run}b {run}\nc{run}", f"x{run}!{run}7{run}'s"):
                assert counter.count(text) == len(counter.texts.encode_ordinary(text)), (blank, size, text[:3])


def test_very_long_texts(spark):
    texts = ["x" + " " * 1_000_000, " " * 1_000_000 + "x", "ab" * 500_000, "ab\n" * 300_000]
    ranks = lengths.read_ranks(lengths.default_rank_file())
    counts = lengths.add_token_counts(spark.createDataFrame([(t,) for t in texts], "text string"), ranks).select("n_tokens").collect()
    assert all(r.n_tokens > 1000 for r in counts)
