"""Fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from quotelake.llm.components import connected_components
from quotelake.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if len(words) >= size else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=3):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def texts():
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeéß") for _ in range(4))
    long = [word() for _ in range(700)]
    out = [None, "", " \t", "One", "one two", "ONE two three", "one two three one two three one"]
    out += [" ".join(word() for _ in range(pick.choice([1, 2, 3, 10, 300]))) for _ in range(60)]
    for _ in range(60):  # near copies: one word of many differs
        copy = list(long)
        copy[pick.randrange(700)] = word()
        out.append(" ".join(copy))
    return out + [" ".join(long)] * 20 + ["w " * 70000]


def test_groups_equal_all_pairs(spark):
    rows = list(enumerate(texts(), 10))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int").repartition(5)
    prints = {i: fingerprint(t) for i, t in rows}
    roots = groups(set(prints.values()))
    least = {}
    for i, p in prints.items():
        least[roots[p]] = min(i, least.get(roots[p], i))
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (p, least[roots[p]]) for i, p in prints.items()}
    kept = keep_one_per_group(docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "one", 1)], docs.schema)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(set(least.values()))


def test_no_text_is_lost_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g h"), (2, "e f g h"), (2, "i j k l"), (None, "a b c d"),
            (None, "m n o p"), (None, "m n o p"), (None, "q r s t"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, row string, component_id int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "m n o p"), (0, "q r s t"), (1, "a b c d"), (1, "e f g h"), (2, "i j k l"), (3, "")]


def test_crowded_blocks_are_cut_without_losing_links(spark):
    pick = random.Random(1)
    base = pick.getrandbits(63)
    prints = {base ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(150)} | {pick.getrandbits(63) for _ in range(150)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_links(spark.createDataFrame(signed, "fingerprint long"), part=20).collect()
    roots, linked = groups(prints), {p: p for p in prints}

    def find(p):
        while linked[p] != p:
            p = linked[p]
        return p

    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        assert (a ^ b).bit_count() <= 3 or roots[a] == roots[b]
        linked[max(find(a), find(b))] = min(find(a), find(b))
    assert {p: find(p) for p in prints} == roots


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    assert keep_one_per_group(none).count() == 0
