"""Group the words of a corpus that differ by one letter, and name the usual form of each.

Candidate words are compared in sorted order.  The edit distance between a word
and a sorted list is filled in along common prefixes: the rows for a prefix are
computed once for all words that share it, and once a prefix is more than one
edit away, the whole range of words behind it is skipped.  Rows are banded, since
one edit moves a word by one letter at most.

One edit leaves the first or the second half of a word untouched.  So words are
dealt out by their first half, and a second time, reversed, by their last half:
near words always meet, and no task needs the whole vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import materialize, shuffle_partitions

LEAST_LETTERS, LEAST_COUNT = 5, 3
# A word turns up as a misspelling in one of so many documents that hold it.
SLIP_RATE = 97
# Different words counted in a task before they are handed on.
COUNTED_WORDS = 1 << 19
# Bytes of a text read at once.
STRETCH = 1 << 20
# Words compared in one task with the words that share their half; more are dealt out over several tasks.
PART = 1 << 15
# Words that walk along the sorted list at once.
WALKERS = 1 << 13

# Letters A-Z, a-z and U+00C0 to U+00FF in UTF-8, after lower-casing A-Z.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_BREAK = re.compile(rb"[^a-z\xc3\x80-\xbf]")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _counted_runs(text: bytes) -> Counter:
    """How often each run of letters occurs; long texts are read in stretches that end between two runs."""
    text, at, counts = text.translate(_LOWER), 0, Counter()
    while at < len(text):
        pause = _BREAK.search(text, at + STRETCH)
        end = pause.end() if pause else len(text)
        counts.update(_RUN.findall(text, at, end))
        at = end
    return counts


def slipped(word: str, mark: int) -> str:
    """The word without one letter, for one mark in ``SLIP_RATE``; else the word."""
    if mark % SLIP_RATE:
        return word
    gone = mark % len(word)
    return word[:gone] + word[gone + 1:]


def count_words(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(word, n) of all words with five letters or more.

    Some words of some documents lose a letter, told by a checksum of document
    and word, so that grouping has slips to find.  A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= LEAST_LETTERS]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                seed = zlib.crc32(f"{name}:".encode())
                for run, n in _counted_runs(value.as_py() or b"").items():
                    if len(run) >= LEAST_LETTERS:
                        counts[slipped(run.decode(), zlib.crc32(run, seed))] += n
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class _SortedWords:
    """Words in sorted order, letter by letter, with the prefix that each shares with the one before it."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words])
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.shared = np.zeros(len(words), np.int64)
        open_, d = np.arange(1, len(words)), 0
        while len(open_):
            open_ = open_[(self.sizes[open_] > d) & (self.sizes[open_ - 1] > d)]
            open_ = open_[self.letters[self.first[open_] + d] == self.letters[self.first[open_ - 1] + d]]
            d += 1
            self.shared[open_] = d

    def near(self, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (a, b) one edit apart; word ``own[i]`` walks along the words from ``low[i]`` to ``high[i]``, exclusive."""
        found, sizes, d = [], self.sizes, 0
        # Edits between the first d letters of a range and the first d - 1, d, d + 1 letters of the walker; 2 for more than one.
        rows = np.tile(np.array([2, 0, 1], np.int8), (len(own), 1))
        while len(own):
            # A word that ends here is the first of its range.
            ends = sizes[low] == d
            band = sizes[own] - d + 1
            at_end = np.flatnonzero(ends & (band >= 0) & (band <= 2))
            at_end = at_end[rows[at_end, band[at_end]] == 1]
            found.append((own[at_end], low[at_end]))
            low = low + ends
            # Each range falls into one for every next letter.
            borders = np.flatnonzero(self.shared <= d)
            inner = np.searchsorted(borders, low, side="right")
            count = np.where(low < high, np.searchsorted(borders, high) - inner + 1, 0)
            source = np.repeat(np.arange(len(own)), count)
            turn = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
            borders = np.append(borders, len(sizes))
            start = np.where(turn == 0, low[source], borders[inner[source] + turn - 1])
            high = np.where(turn == count[source] - 1, high[source], borders[np.minimum(inner[source] + turn, len(borders) - 1)])
            own, low, before = own[source], start, rows[source]
            rows = np.full((len(own), 3), 2, np.int8)
            letter = self.letters[self.first[low] + d]
            for k in range(3):
                place = d + k - 1  # the walker's letter that this cell takes in
                if place < 0:
                    rows[:, k] = d + 1
                    continue
                known = np.flatnonzero(place < sizes[own])
                cost = before[known, k] + (self.letters[self.first[own[known]] + place] != letter[known])
                if k < 2:
                    cost = np.minimum(cost, before[known, k + 1] + 1)
                if k:
                    cost = np.minimum(cost, rows[known, k - 1] + 1)
                rows[known, k] = np.minimum(cost, 2)
            alive = rows.min(axis=1) < 2
            own, low, high, rows = own[alive], low[alive], high[alive], rows[alive]
            d += 1
        return tuple(np.concatenate(x) for x in zip(*found))


def _summed(groups: pa.Table) -> pa.RecordBatch:
    """Per word that walks, the number of near words in its group and the most frequent of them."""
    spelled, back, size, n = groups["spelled"].to_pylist(), *(groups[c].to_numpy() for c in ("back", "size", "n"))
    words = [w[::-1] if b else w for w, b in zip(spelled, back)]
    listed = _SortedWords(spelled)
    # Groups lie one after another.
    keys = groups["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    borders = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
    group = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    walkers = np.flatnonzero(groups["walks"].to_numpy() & (np.diff(borders)[group] > 1))
    pairs = [listed.near(own, borders[group[own]], borders[group[own] + 1]) for own in
             (walkers[i:i + WALKERS] for i in range(0, len(walkers), WALKERS))]
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (walkers, walkers)
    # Of two longer words another group takes care; of words that share their first half, the group of that half.
    halves: dict[str, int] = {}
    fronts = np.array([halves.setdefault(w[:s // 2], len(halves)) for w, s in zip(words, size.tolist())])
    own = (np.minimum(listed.sizes[a], listed.sizes[b]) == size[a]) & ~(back[a] & (fronts[a] == fronts[b]))
    a, b = a[own], b[own]
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    found, first, count = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    return pa.RecordBatch.from_arrays([pa.array([words[i] for i in found], pa.string()), pa.array(count, pa.int64()),
                                       pa.array([words[i] for i in best], pa.string()), pa.array(n[best], pa.int64())],
                                      names=["word", "n_near", "form", "form_n"])


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): the number of words one edit away and the most frequent of them."""
    def entry(size, back: bool):
        spelled = F.reverse("word") if back else F.col("word")
        # ``size`` is the length of the shorter word of a pair, half of which both share.
        half = F.substring(spelled, F.lit(1), F.floor(size / 2).cast("int"))
        return F.struct(F.concat_ws(":", F.lit("b" if back else "f"), size.cast("string"), half).alias("key"), F.lit(back).alias("back"),
                        size.alias("size"), spelled.alias("spelled"), "n")

    size = F.length("word")
    entries = vocabulary.select(F.inline(F.array(*[entry(s, back) for s in (size, size - 1) for back in (False, True)])))
    # At most one key for every PART entries, so the list is small.
    large = entries.groupBy("key").count().where(F.col("count") > PART).select("key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = entries.join(F.broadcast(large), "key", "left").select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = dealt.withColumn("walks", F.pmod(F.xxhash64("spelled"), parts) == F.col("part")).drop("parts")
    dealt = dealt.repartition(shuffle_partitions(vocabulary.sparkSession), "key", "part").sortWithinPartitions("key", "part", "spelled")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            # All but the last group of what has come are complete.
            key = pc.binary_join_element_wise(batch.column("key"), batch.column("part").cast(pa.string()), "/")
            batch = batch.set_column(batch.schema.get_field_index("key"), "key", key)
            last = batch.num_rows - int(pc.sum(pc.equal(key, key[-1])).as_py()) if batch.num_rows else 0
            if last or waiting and batch.num_rows and waiting[-1].column("key")[-1] != key[0]:
                done = pa.Table.from_batches([*waiting, batch.slice(0, last)])
                waiting = []
                if done.num_rows:
                    yield _summed(done)
            waiting.append(batch.slice(last))
        if sum(batch.num_rows for batch in waiting):
            yield _summed(pa.Table.from_batches(waiting))

    found = dealt.mapInArrow(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("back"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def _with_roots(formed: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached by following forms.  Every round doubles the steps taken."""
    links = materialize(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return formed.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(counts: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word of ``counts`` (word, n) that occurs often enough, with its usual form.

    ``n_near`` words differ from it by one inserted, deleted or replaced
    letter.  ``form`` is the most frequent of them (ties: the first in code-point
    order) if it is at least twice as frequent as the word, else null;
    ``form_n`` is its count.  ``root`` is where following forms ends.  Words
    must be distinct; null ones are left out.
    """
    vocabulary = materialize(counts.where(F.col("word").isNotNull() & (F.col("n") >= least_count)).select("word", "n"))
    usual = F.col("form_n") >= 2 * F.col("n")
    formed = materialize(vocabulary.join(_near_words(vocabulary), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")))
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
