"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared exactly, in tiles: numpy takes the exclusive-or of two
tiles of fingerprints and counts the bits, and tile pairs whose population
counts differ by more than the allowed distance are skipped, since their
members must differ in more bits.  Tiles are laid out so that most pairs never
meet: with ``distance`` + 1 blocks of bits, two fingerprints within the distance
agree in one block at least, so only fingerprints with an equal block share
tiles.  Blocks with very many fingerprints are cut into parts, and each pair of
parts is a task's work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns
from quotelake.llm.components import connected_components
from quotelake.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
TILE = 1024
# Fingerprints with an equal block that are compared in one task; more are cut into parts of this size.
PART = 8192

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ONES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes | None, size: int, seed: int) -> bytes:
    """The 64-bit hashes of a text's word shingles, repeats included, as big-endian bytes."""
    words = text.translate(_LOWER).split() if text else []
    if len(words) <= size:
        return xxhash.xxh64_digest(b" ".join(words), seed) if words else b""
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    digest = xxhash.xxh64_digest
    return b"".join([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), (starts[size:] - 1).tolist())])


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes."""
    out = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Eight bits at a time are summed in the eight bytes of an integer, over runs of 255 hashes at most.
    runs = -(-sizes[full] // 255)
    first = np.repeat(np.cumsum(sizes[full]) - sizes[full], runs)
    run = np.arange(len(first)) - np.repeat(np.cumsum(runs) - runs, runs)
    cuts, texts = first + 255 * run, np.cumsum(runs) - runs
    for bit in range(8):
        summed = np.add.reduceat((hashes >> np.uint64(bit)) & _ONES, cuts)
        counts = np.add.reduceat(summed.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), texts, axis=0)
        above = (2 * counts > sizes[full][:, None]).astype(np.uint64)
        for byte in range(8):
            out[full] |= above[:, byte] << np.uint64(8 * byte + bit)
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> DataFrame:
    """Add the 64-bit SimHash of each text as a long.

    A text shorter than a shingle is one shingle; a text without words, or
    null, has fingerprint zero.
    """
    def compute(texts):
        parts = [_shingle_hashes(t, shingle_words, seed) for t in texts]
        sizes = np.array([len(p) // 8 for p in parts], dtype=np.int64)
        hashes = np.frombuffer(b"".join(parts), dtype=">u8").astype(np.uint64)
        return [pa.array(_majority(hashes, sizes).view(np.int64))]

    return add_text_columns(docs, [text], [T.StructField(into, T.LongType())], compute)


def _forest(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that join what the links (i, j) join: one from each node to its component's first node."""
    nodes, both = np.unique(np.concatenate([i, j]), return_inverse=True)
    i, j = both[:len(i)], both[len(i):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        label = new


def _tile_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys; rows are in order of key and population count."""
    ones = np.bitwise_count(prints).astype(np.int64)
    left, right = [], []

    def compare(a: int, b: int, c: int, d: int) -> None:
        near = np.bitwise_count(prints[a:b, None] ^ prints[None, c:d]) <= distance
        i, j = np.nonzero(np.triu(near, 1) if a == c else near)
        if len(i):
            i, j = _forest(i + a, j + c)
            left.append(i)
            right.append(j)

    for a in range(0, len(prints), TILE):
        b = min(a + TILE, len(prints))
        compare(a, b, a, b)
        key = keys[b - 1]
        own = max(a, int(np.searchsorted(keys, key)))
        end = int(np.searchsorted(keys, key, side="right"))
        for c in range(b, end, TILE):
            if ones[c] - ones[b - 1] > distance:
                break
            compare(own, b, c, min(c + TILE, end))
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, dtype=np.int64),) * 2


def near_links(prints: DataFrame, column: str = "fingerprint", distance: int = DISTANCE, part: int = PART) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` holds distinct fingerprints.  Links that others already imply are
    left out, so a group of near copies gives about one link per member.
    """
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    value = F.col(column)
    blocks = F.array(*[F.struct(F.lit(i).alias("block"),
                                F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                       for i, (a, b) in enumerate(zip(edges, edges[1:]))]) if distance else F.array(
        F.struct(F.lit(0).alias("block"), value.alias("bits")))
    rows = prints.select(value.alias("print"), F.explode(blocks).alias("at")).select("print", "at.block", "at.bits")
    large = (rows.groupBy("block", "bits").count().where(F.col("count") > part)
             .select("block", "bits", F.ceil(F.col("count") / part).alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    pairs = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: i != own),
                    lambda i: F.least(i, own) * F.col("parts") + F.greatest(i, own)))
    tiled = (rows.join(large, ["block", "bits"], "left").withColumn("pair", F.explode(pairs))
             .select(F.xxhash64("block", "bits", "pair").alias("key"), "print"))

    def run(batches):
        keys, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)

        def links(keys, found):
            i, j = _tile_links(keys, found, distance)
            return pa.RecordBatch.from_arrays([pa.array(found[i].view(np.int64)), pa.array(found[j].view(np.int64))],
                                              names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole >= TILE:  # all keys but the last are complete
                yield links(keys[:whole], found[:whole])
                keys, found = keys[whole:], found[whole:]
        yield links(keys, found)

    return (tiled.repartition("key").sortWithinPartitions("key", F.bit_count("print"))
            .mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, seed: int = SEED) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that can be reached over links,
    the document's own included.  Null ids are never a component's id unless it
    has no other.  Equal fingerprints are compared once, so groups of exact
    copies cost no more than single documents.
    """
    prints = materialize(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                          shingle_words=shingle_words, seed=seed)
                         .select("doc_id", "fingerprint"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance=distance))
    placed = materialize(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = materialize(placed.groupBy("root").agg(F.min("first").alias("component_id")))
    named = materialize(placed.join(least, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Keep each group's document with the smallest id, once if its row is repeated.

    Documents are told apart by id and text together, so no text is lost where
    several share an id.  A document without an id is kept only if no other of
    its group has one.
    """
    def row() -> Column:
        return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))

    groups = near_duplicate_groups(docs.select(row().alias("row"), F.col(text).alias("text")), "row", "text", shingle_words, distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    packed = docs.select(row().alias("row"), F.struct(*docs.columns).alias("doc"))
    return packed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
