"""The manifest against one built in plain Python, node by node."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quotelake.llm import jobs, manifest
from quotelake.tables import read_table

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def _climb(digests):
    """The root, and per leaf the siblings on the way up as (left, right) lists."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, at in zip(paths, places):
            first = at // 16 * 16
            path.append((digests[first:at], digests[at + 1:first + 16]))
        digests = [_hash(digests[i:i + 16]) for i in range(0, len(digests), 16)]
        places = [at // 16 for at in places]
    return digests[0], paths


def _expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    climbed = {name: _climb([_leaf(r) for r in trees[name]]) for name in names}
    root, upper = _climb([climbed[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        subroot, paths = climbed[name]
        for row, path in zip(trees[name], paths):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4]
            value = _leaf((*row[:4], row[4].translate(LOWER))) if tampered else _leaf(row)
            for left, right in path + above:
                value = _hash([*left, value, *right])
            proof = _hash(digest for left, right in path + above for digest in left + right)
            out.append((row[0], _leaf(row), subroot, root, proof, value, value == root))
    return sorted(out, key=repr)


def _check(spark, folder):
    rows = [tuple(r[c] for c in COLUMNS) for r in read_table(spark, folder, "documents").select(*COLUMNS).collect()]
    found = jobs.dataset_manifest(spark, folder)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(rows)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_given_documents(spark, request, table):
    _check(spark, request.getfixturevalue(table))


def test_made_up_rows(spark, tmp_path):
    """One large group, groups of one, nulls everywhere, repeated rows and a long text."""
    rows = [(i, "large", "en", i % 7, f"Text {i}") for i in range(600)]
    rows += [(1000 + i, f"é{i}" if i % 2 else f"Z{i}", None, None, "A" * i) for i in range(20)]
    rows += [(None, None, None, None, None), (5, None, "en", 1, "A"), (5, None, "en", 1, "A"), (2000, "", "", 0, ""), (2001, "", "", 0, "B" * 2_000_000)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    _check(spark, str(tmp_path))


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id int, source string, leaf string")
    digest = manifest.leaf_digest([F.col("leaf")])
    row = manifest.build_manifest(one, digest).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf(["x"]) and row.verified and row.proof_sha256 == _hash([])
    empty = manifest.build_manifest(one.where("doc_id > 1"), digest)
    assert empty.count() == 0 and empty.schema["doc_id"].dataType.simpleString() == "int"
