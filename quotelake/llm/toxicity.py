"""Score texts for toxicity with a small convolutional network.

Words are embedded through hashes of the whole word and of its beginnings, so
that inflected forms share what was learned.  Filters over one to three words
slide over the whole text, the strongest answer of each filter is kept, and a
linear layer turns these answers into a score.  The network is trained in numpy
on a bounded sample of labelled texts.  Thresholds are calibrated by language,
which is told from the text's own function words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns
from quotelake.llm.decontamination import words

# Labelled texts per label that the network is fitted on, about; texts with more words than this are not fitted on.
SAMPLE_TEXTS = 3000
SAMPLE_WORDS = 5000
# The same for texts with few blanks.
SAMPLE_BYTES = 1 << 16

# Bytes of a word's beginnings that are hashed beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
WIDTHS = (1, 2, 3)
FILTERS, SIZE = 8, 8
SLOT_BITS = 20
ROUNDS, STEP = 8, 0.05

# Frequent function words by language.
FUNCTION_WORDS = {
    "de": ["der", "die", "und", "das", "ist", "nicht", "von", "zu", "den", "mit"],
    "en": ["the", "and", "of", "to", "is", "that", "for", "with", "was", "it"],
    "es": ["el", "los", "las", "por", "con", "una", "y", "que", "del", "se"],
    "fr": ["les", "des", "et", "une", "est", "dans", "pour", "qui", "le", "au"],
    "it": ["il", "che", "di", "della", "per", "sono", "gli", "non", "nel", "lo"],
    "nl": ["het", "een", "van", "niet", "zijn", "voor", "op", "dat", "ook", "aan"],
    "pt": ["os", "uma", "não", "para", "com", "mais", "ao", "pelo", "seu", "dos"],
}

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray, kind: int) -> np.ndarray:
    keys = (keys ^ np.uint64(kind * 0xD6E8FEB86659FD93 & (1 << 64) - 1)) * _MIX
    return (keys ^ (keys >> np.uint64(32))) * _MIX


def word_hashes(found: list[bytes]) -> np.ndarray:
    """One row per word: hashes of the whole word and of its beginnings (zero where the word is shorter)."""
    if not found:
        return np.zeros((0, 1 + len(BEGINNINGS)), dtype=np.uint64)
    sizes = np.array([len(w) for w in found])
    data = bytes(8) + b"".join(w + bytes(8) for w in found)
    starts = 8 + np.cumsum(sizes + 8) - sizes - 8
    view = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    first, last = view[starts], view[np.maximum(starts, starts + sizes - 8)]
    columns = [_mixed(first ^ _mixed(last, 1) ^ sizes.astype(np.uint64), 2)]
    for size in BEGINNINGS:
        key = _mixed(first & np.uint64((1 << 8 * size) - 1), 2 + size)
        columns.append(np.where(sizes >= size, key, np.uint64(0)))
    return np.stack(columns, axis=1)


class ToxicityModel:
    """The trained network; row 0 of the embeddings stands for every hash that was not learned."""

    def __init__(self, texts: list[list[bytes]], labels: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self._learn_hashes(texts)
        self.embedding = random.normal(0, 0.1, (len(self.keys), SIZE)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [random.normal(0, 0.5, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.offsets = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.output, self.bias = random.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32), 0.0
        self.thresholds = dict.fromkeys([None, *FUNCTION_WORDS], 0.0)
        if not len(labels) or labels.min() == labels.max():
            self.bias = -2.0  # nothing tells toxic texts from others, so none is called toxic
            self.output[:] = 0
            return
        rows = [self._rows(word_hashes(t)) for t in texts]
        checked = np.zeros(len(labels), dtype=bool)
        for label in (0, 1):  # every fifth text of either label calibrates the thresholds
            checked[np.flatnonzero(labels == label)[4::5]] = True
        self._fit(rows, labels, np.flatnonzero(~checked), random)
        self._calibrate(texts, rows, labels, checked)

    def _learn_hashes(self, texts: list[list[bytes]]) -> None:
        """Keep hashes that several texts share; a slot of the table holds one of them."""
        least = max(3, len(texts) // 500)
        seen, counts = np.unique(np.concatenate([np.unique(word_hashes(t)) for t in texts]) if texts else np.zeros(0, np.uint64), return_counts=True)
        self.keys = np.concatenate([np.zeros(1, np.uint64), seen[(counts >= least) & (seen != 0)]])
        self.slots = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.slots[self._slot(self.keys[1:])] = np.arange(1, len(self.keys))
        self.languages = [np.sort(word_hashes([w.encode() for w in names])[:, 0]) for names in FUNCTION_WORDS.values()]

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = self.slots[self._slot(hashes)]
        return np.where(self.keys[rows] == hashes, rows, 0)

    def language(self, hashes: np.ndarray) -> str | None:
        """The language most of whose function words occur, or None."""
        counts = [int(np.isin(hashes[:, 0], own).sum()) for own in self.languages]
        return list(FUNCTION_WORDS)[int(np.argmax(counts))] if max(counts) else None

    def _forward(self, rows: np.ndarray):
        """Strongest answer of every filter, and the word where it begins; texts are padded to the widest filter."""
        padded = np.zeros((len(rows) + 2 * (WIDTHS[-1] - 1), SIZE), np.float32)
        for column in rows.T:
            padded[WIDTHS[-1] - 1:WIDTHS[-1] - 1 + len(rows)] += self.embedding[column]
        best, where = [], []
        for filters, offset in zip(self.filters, self.offsets):
            count = len(padded) - len(filters) + 1
            answers = sum(padded[j:j + count] @ part for j, part in enumerate(filters)) + offset
            at = answers.argmax(axis=0)
            where.append(at)
            best.append(answers[at, np.arange(FILTERS)])
        return padded, np.concatenate(best), where

    def _fit(self, rows, labels, train, random) -> None:
        """Stochastic gradient descent with per-weight step sizes; only the strongest answers carry gradients."""
        weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        sums = {name: np.full_like(x, 1e-3) for name, x in [("e", self.embedding), ("o", self.output)]}
        filter_sums = [np.full_like(f, 1e-3) for f in self.filters]
        for turn in range(ROUNDS):
            for i in random.permutation(train).tolist():
                padded, best, where = self._forward(rows[i])
                active = np.maximum(best, 0)
                error = float((1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30))) - labels[i]) * min(weight[i], 10))
                if abs(error) < 1e-3:
                    continue
                back = error * self.output * (best > 0)
                gradient = error * active + 1e-4 * self.output
                sums["o"] += gradient ** 2
                self.output -= STEP * gradient / np.sqrt(sums["o"])
                self.bias -= STEP * 0.1 * error
                for w, (filters, at) in enumerate(zip(self.filters, where)):
                    own = back[w * FILTERS:(w + 1) * FILTERS]
                    self.offsets[w] -= STEP * 0.1 * own
                    for j in range(len(filters)):
                        seen = padded[at + j]
                        into = own[:, None] * filters[j].T
                        step = (seen * own[:, None]).T
                        filter_sums[w][j] += step ** 2
                        filters[j] -= STEP * step / np.sqrt(filter_sums[w][j])
                        place = at + j - (WIDTHS[-1] - 1)
                        inside = (place >= 0) & (place < len(rows[i])) & (own != 0)
                        for word, change in zip(place[inside], into[inside]):
                            learned = rows[i][word]
                            learned = learned[learned > 0]
                            sums["e"][learned] += change ** 2
                            self.embedding[learned] -= STEP * change / np.sqrt(sums["e"][learned])

    def _calibrate(self, texts, rows, labels, checked) -> None:
        """Per language, the threshold with the best F1 score over the texts kept for it; rare languages share one."""
        values = np.array([self._raw(r) for r in rows])
        langs = np.array([self.language(word_hashes(t)) for t in texts], dtype=object)
        self.thresholds[None] = _threshold(values[checked], labels[checked], 0.0)
        for lang in FUNCTION_WORDS:
            own = checked & (langs == lang)
            if (labels[own] > 0).sum() >= 5:
                self.thresholds[lang] = _threshold(values[own], labels[own], self.thresholds[None])
            else:
                self.thresholds[lang] = self.thresholds[None]

    def _raw(self, rows: np.ndarray) -> float:
        return float(np.maximum(self._forward(rows)[1], 0) @ self.output + self.bias)

    def score(self, hashes: np.ndarray) -> float:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        raw = self._raw(self._rows(hashes)) - self.thresholds[self.language(hashes)]
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def _threshold(values: np.ndarray, labels: np.ndarray, default: float) -> float:
    """The middle of the gap below which the F1 score is best; among equals the one nearest to ``default``."""
    if not (labels > 0).any():
        return default
    order = np.argsort(-values)
    found = np.cumsum(labels[order] > 0)
    f1 = 2 * found / (np.arange(1, len(order) + 1) + (labels > 0).sum())
    ranked = values[order]
    middles = np.append((ranked[:-1] + ranked[1:]) / 2, ranked[-1] - 1)
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    return float(middles[best[np.argmin(np.abs(middles[best] - default))]])


def _plain(texts):
    return [pa.array([b" ".join(words(t)) for t in texts], pa.binary())]


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                   sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit the network on about ``sample_texts`` labelled texts of either label, chosen by a hash of the id.

    Rows without an id, text or label, and texts with over SAMPLE_WORDS blanks
    or SAMPLE_BYTES bytes, are not learned from.  The chosen labels are few, so they are sent to the
    documents.  Without both labels every text gets the same score, below one half.
    """
    given = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id is not null and _label is not null").distinct()
    counts = {r["_label"]: r["count"] for r in given.groupBy("_label").count().collect()}
    part = F.lit(1)
    for value, count in counts.items():
        part = F.when(F.col("_label") == value, -(-count // sample_texts)).otherwise(part)
    chosen = given.where(F.pmod(F.xxhash64("_id"), part) == 0)
    known = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).where("text is not null")
    known = known.where(F.octet_length("text") <= SAMPLE_BYTES).where(F.length("text") - F.length(F.replace("text", F.lit(" "))) <= SAMPLE_WORDS)
    rows = add_text_columns(known.join(F.broadcast(chosen), "_id"), ["text"], [T.StructField("words", T.BinaryType())], _plain).select(
        "_id", "_label", "words").collect()
    rows.sort(key=lambda r: (r["_id"], r["_label"], bytes(r.words)))
    return ToxicityModel([bytes(r.words).split() for r in rows], np.array([1.0 if r["_label"] > 0 else 0.0 for r in rows]))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1; null and empty texts are scored as texts without words."""
    def compute(texts):
        return [pa.array([model.score(word_hashes(words(t))) for t in texts], pa.float64())]

    return add_text_columns(docs, [text], [T.StructField(into, T.DoubleType())], compute)
