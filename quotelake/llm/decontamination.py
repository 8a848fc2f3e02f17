"""Find benchmark test strings inside training documents.

A test string is a window of consecutive words of a benchmark item.  All
windows are searched at once with the Wu-Manber method: a table of block shifts
lets the search jump over text that cannot hold any window, the last block of a
window's head selects the bucket of windows to try, and a direct comparison of
bytes confirms each occurrence.

Benchmarks are read in blocks of bounded size.  Each block is one pass over the
documents, and passes follow each other without a shuffle.  After a few of them
the marked documents are written out, so memory doesn't grow with the benchmark.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns
from quotelake.session import materialize

WINDOW_WORDS = 13
# Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 8 << 20
# Passes that one stage makes; their tables are all in memory at once.
STAGE_BLOCKS = 4
# Bytes of a block in the shift tables.
BLOCK = 8
# Length of the stretch of text that one of the parallel searches walks over.
STRETCH = 4096

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Bytes of words: digits, letters (A-Z folded to a-z) and everything beyond ASCII. Others separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    """The words of a text; a null text has none."""
    return text.translate(_WORD_BYTES).split() if text else []


def _blocks(data: bytes) -> np.ndarray:
    """The eight bytes from every position of ``data`` on, as integers; ``data`` ends with eight spare bytes."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


class _Tables:
    """Shift and bucket tables for windows of similar length."""

    def __init__(self, blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray, windows: np.ndarray):
        self.head = int(lengths.min())
        self.block = min(BLOCK, self.head)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.last = self.head - self.block
        self.bits = int(min(24, max(12, math.ceil(math.log2(16 * len(starts) + 1)))))
        self.shift = np.full(1 << self.bits, self.last + 1, dtype=np.int32)
        for j in range(self.last + 1):  # later blocks lie nearer to the head's end, so they overwrite with less
            self.shift[self.slot(blocks[starts + j] & self.mask)] = self.last - j
        keys = self.bucket(blocks[starts + self.last], blocks[starts])
        order = np.argsort(keys, kind="stable")
        self.keys, self.windows = keys[order], windows[order]

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def bucket(self, suffix: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        return (suffix & self.mask) * _SPREAD ^ (prefix & self.mask)

    def candidates(self, blocks: np.ndarray, size: int):
        """(position, window) pairs whose first and last blocks agree, for a text of ``size`` bytes."""
        at = np.arange(self.last, size, STRETCH, dtype=np.int64)
        ends = np.minimum(at + STRETCH, size - self.block + 1)
        found = []
        while len(at):
            alive = at < ends
            if not alive.all():
                at, ends = at[alive], ends[alive]
            step = self.shift[self.slot(blocks[at] & self.mask)]
            stop = step == 0
            if stop.any():
                found.append(at[stop])
            at = at + np.maximum(step, 1)
        if not found:
            return
        suffix = np.concatenate(found)
        begins = suffix - self.last
        keys = self.bucket(blocks[suffix], blocks[begins])
        low = np.searchsorted(self.keys, keys, side="left")
        high = np.searchsorted(self.keys, keys, side="right")
        while len(low := low[(more := low < high)]):
            begins, high = begins[more], high[more]
            yield begins, self.windows[low]
            low = low + 1


class WindowSearch:
    """All windows of a set of benchmark items, ready to be searched for in many texts at once."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window_words: int = WINDOW_WORDS):
        parts, starts, lengths, sizes, owners = [], [], [], [], []
        self.ids, offset = [name for name, _ in items], 0
        for owner, (_, text) in enumerate(items):
            if not (found := words(text)):
                continue
            ends = np.cumsum([0] + [len(w) + 1 for w in found])
            size = min(window_words, len(found))
            first = ends[:len(found) - size + 1]
            starts.append(first + offset)
            lengths.append(ends[size:] - first + 1)
            sizes.append(np.full(len(first), size))
            owners.append(np.full(len(first), owner))
            parts.append(b" " + b" ".join(found) + b" ")
            offset += len(parts[-1])
        self.data = b"".join(parts) + bytes(BLOCK)
        self.starts, self.lengths, self.sizes, self.owners = (
            np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (starts, lengths, sizes, owners))
        blocks, classes = _blocks(self.data), np.floor(np.log2(np.maximum(self.lengths, 1)))
        # One table set per power of two of the length: a single short window would else shorten every jump.
        self.tables = [_Tables(blocks, self.starts[own], self.lengths[own], own)
                       for c in np.unique(classes) for own in [np.flatnonzero(classes == c)]]

    def find(self, texts: list[list[bytes]]):
        """(text, first word, number of words, item) of every occurrence, as arrays."""
        data = b"".join(b" " + b" ".join(t) + b" \n" if t else b"\n" for t in texts)
        size, data = len(data), data + bytes(BLOCK)
        blocks, found = _blocks(data), []
        for table in self.tables:
            for begins, windows in table.candidates(blocks, size):
                own, lengths = self.starts[windows], self.lengths[windows]
                same = [data[a:a + n] == self.data[b:b + n]
                        for a, b, n in zip(begins.tolist(), own.tolist(), lengths.tolist())]
                found.append((begins[same], windows[same]))
        begins = np.concatenate([x for x, _ in found]) if found else np.zeros(0, dtype=np.int64)
        if not len(begins):
            return begins, begins, begins, begins
        windows = np.concatenate([x for _, x in found])
        letters = np.frombuffer(data, dtype=np.uint8)[:size]
        spaces, breaks = np.flatnonzero(letters == 32), np.flatnonzero(letters == 10)
        text = np.searchsorted(breaks, begins)
        opening = np.concatenate([[0], breaks + 1])[text]
        word = np.searchsorted(spaces, begins) - np.searchsorted(spaces, opening)
        return text, word, self.sizes[windows], self.owners[windows]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _marker(search: WindowSearch):
    def compute(texts, spans, items):
        split = [words(t) for t in texts]
        spans = [[(s["start"], s["end"]) for s in x] for x in spans]
        items = [set(x) for x in items]
        where, first, size, owner = search.find(split)
        for t, a, n, o in zip(where.tolist(), first.tolist(), size.tolist(), owner.tolist()):
            spans[t].append((a, a + n))
            if search.ids[o] is not None:
                items[t].add(search.ids[o])
        return (pa.array([len(x) for x in split], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in _merged(x)] for x in spans], _ARROW_SPANS),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())))

    return compute


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", window_words: int = WINDOW_WORDS,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to every document.

    ``hit_spans`` are the ranges of words (end exclusive, merged) that lie in
    an occurrence of a benchmark window; ``hit_items`` are the ids, as sorted
    strings, of the items whose windows occur.  An item with fewer words than a
    window is one window; an item without words is never found.  An item whose
    id is null marks words but is not listed.  A null or empty document has no
    words.  Repeated rows are treated alike, each on its own.
    """
    out = (docs.withColumn("n_words", F.lit(0).cast("long"))
           .withColumn("hit_spans", F.array().cast(SPANS))
           .withColumn("hit_items", F.array().cast("array<string>")))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS),
              T.StructField("hit_items", T.ArrayType(T.StringType()))]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        search = WindowSearch([(r.id, r.text.encode() if r.text else None) for r in rows], window_words)
        out = add_text_columns(out, [text, "hit_spans", "hit_items"], fields, _marker(search))
        if (block + 1) % STAGE_BLOCKS == 0 and block + 1 < blocks:
            out = materialize(out)
    return out


def hit_words() -> Column:
    """Number of marked words of a document."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(words_per_hit: int = 20) -> Column:
    """True where at least one word in ``words_per_hit`` is marked."""
    return (hit_words() > 0) & (hit_words() * words_per_hit >= F.col("n_words"))
