"""Predict the language of texts in two steps: first the language family, then the language within it.

Texts are described by hashed sequences of two to four bytes of their letters.
Linear support vector machines separate each family from the others, and within
a family each pair of languages.  They are trained in numpy on a bounded sample
of labelled texts; Spark computes the features of that sample and all scores.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns

# Labelled texts per language that the machines are fitted on, about.
SAMPLE_TEXTS = 300
# The same for all languages together: training compares all texts with each other.
MOST_TEXTS = 3000
# Slots for the hashed sequences of one length.
SLOTS = 4096
SEQUENCES = (2, 3, 4)
UNDETERMINED = "und"

# Languages by family, as ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}

# Control characters, digits and punctuation count as spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(m[0].isalpha() for m in _LETTER.finditer(text.decode("utf-8", "replace")))


def _sequences(texts: list[bytes | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts in the joined letters, and the slot of the sequence at every position, by length."""
    parts = [b" " + b" ".join((t or b"").translate(_LETTERS).split()) + b"    " for t in texts]
    starts = np.cumsum([0] + [len(p) for p in parts])[:-1]
    data = b"".join(parts) + bytes(4)
    codes = np.ndarray((len(data) - 3,), dtype="<u4", buffer=data, strides=(1,))[:len(data) - 4]
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    return starts, [((codes & np.uint32((1 << 8 * n) - 1)) * np.uint32(0x9E3779B1) >> shift) + np.uint32(i * SLOTS)
                    for i, n in enumerate(SEQUENCES)]


def _features(texts):
    starts, slots = _sequences(texts)
    ends = np.append(starts[1:], len(slots[0]))
    rows = [np.bincount(np.concatenate([s[a:b] for s in slots]), minlength=SLOTS * len(SEQUENCES)) / max(b - a, 1)
            for a, b in zip(starts.tolist(), ends.tolist())]
    return [pa.array([r.astype("<f4").tobytes() for r in rows], pa.binary())]


def _fit(gram: np.ndarray, labels: np.ndarray, cost: float = 10.0, rounds: int = 40) -> np.ndarray:
    """Weights of the texts in a linear support vector machine with squared hinge loss, by dual coordinate descent."""
    alpha, margins = np.zeros(len(labels)), np.zeros(len(labels))
    share = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean())
    ridge = share / cost  # a rarer side weighs more
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(labels)):
            gradient = labels[i] * margins[i] - 1 + ridge[i] * alpha[i]
            new = max(0.0, alpha[i] - gradient / (gram[i, i] + ridge[i]))
            if new != alpha[i]:
                margins += (new - alpha[i]) * labels[i] * gram[i]
                alpha[i] = new
    return alpha * labels


class LanguageModel:
    """Machines for families and for pairs of languages, as one table of weights per slot."""

    def __init__(self, features: np.ndarray, langs: np.ndarray, families: dict[str, list[str]] = FAMILIES):
        family_of = {lang: family for family, members in families.items() for lang in members}
        self.groups: dict[str, list[str]] = {}
        for lang in sorted(set(langs.tolist())):
            self.groups.setdefault(family_of.get(lang, lang), []).append(lang)
        family = np.array([family_of.get(lang, lang) for lang in langs.tolist()])
        scale = 1 / np.sqrt(features.mean(axis=0) + 1e-5) if len(features) else np.ones(SLOTS * len(SEQUENCES))
        scaled = np.hstack([features * scale, np.ones((len(features), 1))]).astype(np.float32)
        columns, self.column = [], {}

        def train(name, rows, positive):
            part = scaled[rows]
            weights = _fit(part @ part.T, np.where(positive[rows], 1.0, -1.0)) @ part
            self.column[name] = len(columns)
            columns.append(np.append(weights[:-1] * scale, weights[-1]))

        if len(self.groups) > 1:
            for name in self.groups:
                train(name, np.arange(len(langs)), family == name)
        for members in self.groups.values():
            for a, b in combinations(members, 2):
                train((a, b), np.flatnonzero((langs == a) | (langs == b)), langs == a)
        table = np.array(columns).reshape(len(columns), scaled.shape[1])
        self.weights, self.bias = np.ascontiguousarray(table[:, :-1].astype(np.float32)), table[:, -1]

    def margins(self, texts: list[bytes | None]) -> np.ndarray:
        """One row per text, one column per machine."""
        starts, slots = _sequences(texts)
        sizes = np.diff(np.append(starts, len(slots[0])))
        out = np.empty((len(texts), len(self.weights)))
        for i, weights in enumerate(self.weights):
            out[:, i] = sum(np.add.reduceat(weights[s], starts, dtype=np.float64) for s in slots) / sizes
        return out + self.bias

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        if not self.groups or not texts:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        margins, langs, scores = self.margins(texts), [], []
        for text, row in zip(texts, margins):
            if not has_letter(text):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            names = list(self.groups)
            by_family = [row[self.column[n]] for n in names] if len(names) > 1 else [1.0]
            best = int(np.argmax(by_family))
            members, sure = self.groups[names[best]], [by_family[best]]
            votes = dict.fromkeys(members, 0.0)
            for a, b in combinations(members, 2):
                margin = row[self.column[a, b]]
                # A whole vote for the winner; the size of the margin only breaks ties.
                votes[a if margin > 0 else b] += 1 + min(abs(margin), 100) / 1e4
            lang = max(members, key=votes.get)
            sure += [row[self.column[p]] * (1 if p[0] == lang else -1) for p in combinations(members, 2) if lang in p]
            langs.append(lang)
            scores.append(float(1 / (1 + np.exp(-2 * np.clip(min(sure), -20, 20)))))
        return langs, scores


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    sample_texts: int = SAMPLE_TEXTS, families: dict[str, list[str]] = FAMILIES) -> LanguageModel:
    """Fit the machines on about ``sample_texts`` texts of each language, chosen by a hash of the id.

    With many languages each gives fewer, MOST_TEXTS or so together.  Rows without a text or language are not learned from.  With no labelled row
    at all every text is undetermined.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("place")).where(
        "text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((0, SLOTS * len(SEQUENCES))), np.array([], dtype=object), families)
    share = max(1, min(sample_texts, MOST_TEXTS // len(counts)))
    parts = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, max(1, n // share))])
    sample = known.where(F.pmod("place", F.element_at(parts, F.col("lang"))) == 0)
    rows = add_text_columns(sample, ["text"], [T.StructField("features", T.BinaryType())], _features).select("lang", "features").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.features)))
    features = np.frombuffer(b"".join(bytes(r.features) for r in rows), "<f4").reshape(len(rows), -1)
    return LanguageModel(features, np.array([r.lang for r in rows], dtype=object), families)


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "lang_pred",
                 score: str = "score") -> DataFrame:
    """Add the predicted language of each text and how sure it is, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0.
    """
    def compute(texts):
        langs, scores = model.predict(texts)
        return pa.array(langs, pa.string()), pa.array(scores, pa.float64())

    return add_text_columns(docs, [text], [T.StructField(into, T.StringType()), T.StructField(score, T.DoubleType())], compute)
