"""Encode texts into SentencePiece pieces and decode them again.

The best segmentation is the one with the highest sum of log scores.  A Viterbi
search finds it over a double-array trie of all pieces; words of one batch are
searched side by side, position by position, with numpy.  Very long words, as in
texts without blanks, are cut wherever no piece can span and searched one by one.
Characters that no piece covers become byte pieces, so every text decodes to
itself.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotelake.llm.batches import add_text_columns, slices

MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece writes a space as this character; in the trie it is a space again.
MARKER = "▁"
# Added to the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = -10.0
# Cells (words times their longest length) searched at once.
CELLS = 1 << 20
# Bytes of a word from which on it is searched by itself.
LONG_WORD = 512
# Ids decoded at once.
DECODED_IDS = 1 << 20


def rank_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities by Zipf's law for a vocabulary that stores ranks (0, -1, -2, ...) instead of log scores."""
    weights = 1.0 / (2.7 - scores)
    return np.log(weights / weights.sum())


class DoubleArrayTrie:
    """Words of bytes in two arrays: the child of node n by byte b is ``base[n] + b`` if ``check`` there is n."""

    def __init__(self, words: dict[bytes, int]):
        tree: dict = {}
        for word, value in words.items():
            node = tree
            for byte in word:
                node = node.setdefault(byte, {})
            node[-1] = value
        size = 1 << 12
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        free, queue = 1, deque([(0, tree)])
        self.check[0] = 0
        while queue:
            at, node = queue.popleft()
            self.value[at] = node.pop(-1, -1)
            if not node:
                continue
            codes = np.fromiter(node, dtype=np.int64)
            start = self._room(codes, free)
            self.base[at] = start
            self.check[start + codes] = at
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            queue.extend((start + code, child) for code, child in node.items())

    def _room(self, codes: np.ndarray, free: int) -> int:
        """The first offset from which all ``codes`` fall on free cells; ``free`` is the first free cell."""
        least, seen = int(codes.min()), free
        while True:
            while seen + 2048 + 256 >= len(self.check):
                self._grow()
            starts = np.flatnonzero(self.check[seen:seen + 2048] < 0) + seen - least
            starts = starts[starts > 0]
            fits = starts[(self.check[starts[:, None] + codes] < 0).all(axis=1)] if len(codes) > 1 else starts
            if len(fits):
                return int(fits[0])
            seen += 2048

    def _grow(self) -> None:
        size = len(self.check)
        self.base = np.concatenate([self.base, np.zeros(size, np.int32)])
        self.check = np.concatenate([self.check, np.full(size, -1, np.int32)])
        self.value = np.concatenate([self.value, np.full(size, -1, np.int32)])


class PieceModel:
    """A vocabulary of pieces with log scores."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        """``byte_ids`` are the ids of the 256 byte pieces; other pieces that encode no text are given as ''."""
        self.scores = np.array([s for _, s in pieces])
        special = set(byte_ids)
        usable = {p.replace(MARKER, " ").encode(): i for i, (p, _) in enumerate(pieces) if p and i not in special}
        self.trie = DoubleArrayTrie(usable)
        self.byte_ids = np.array(byte_ids, dtype=np.int32)
        self.unknown = float(self.scores[list(usable.values())].min()) + UNKNOWN_PENALTY if usable else UNKNOWN_PENALTY
        self.texts = [b""] * len(pieces)
        for word, i in usable.items():
            self.texts[i] = word
        for byte, i in enumerate(byte_ids):
            self.texts[i] = bytes([byte])
        self.sizes = np.array([len(t) for t in self.texts])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(self.texts), np.uint8)
        # Pieces hold spaces only before other characters, or alone, so words can be searched one by one.
        self.by_word = not any(re.search(rb"[^ ] ", word) for word in usable)
        # Which bytes follow each other inside of a piece; between others a long word can be cut.
        self.joined = np.zeros((256, 256), dtype=bool)
        for word in usable:
            self.joined[list(word[:-1]), list(word[1:])] = True

    def _words(self, text: bytes) -> list[bytes]:
        """The stretches of a text that no piece leads out of."""
        words = re.findall(rb" *[^ ]+| +", text) if self.by_word else [text]
        if len(text) <= LONG_WORD or max(map(len, words)) <= LONG_WORD:
            return words
        return [part for word in words for part in ([word] if len(word) <= LONG_WORD else self._parts(word))]

    def _parts(self, word: bytes) -> list[bytes]:
        letters = np.frombuffer(word, np.uint8)
        cuts = ~self.joined[letters[:-1], letters[1:]] & (letters[1:] & 0xC0 != 0x80)
        ends = [0, *(np.flatnonzero(cuts) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(ends, ends[1:])]

    @cached_property
    def _plain(self) -> tuple[list, ...]:
        """The trie and the scores as lists, which plain Python reads faster."""
        return self.trie.base.tolist(), self.trie.check.tolist(), self.trie.value.tolist(), self.scores.tolist()

    def _search_long(self, word: bytes) -> np.ndarray:
        """Ids of the best segmentation of one word."""
        base, check, value, scores = self._plain
        size, nowhere = len(word), -np.inf
        best, piece, back = array("d", [nowhere]) * (size + 1), array("i", [-1]) * (size + 1), array("q", [0]) * (size + 1)
        best[0] = 0.0
        for i, first in enumerate(word):
            score = best[i]
            if score == nowhere:
                continue
            char = 1 if first < 128 else 2 if first < 224 else 3 if first < 240 else 4
            node, j, covered = 0, i, False
            while j < size and base[node] > 0 and check[step := base[node] + word[j]] == node:
                node, j = step, j + 1
                if (found := value[node]) >= 0:
                    covered = covered or j - i == char
                    if (total := score + scores[found]) > best[j]:
                        best[j], piece[j], back[j] = total, found, i
            if not covered and score + self.unknown > best[end := min(i + char, size)]:
                best[end], piece[end], back[end] = score + self.unknown, -1, i
        ids, at = array("i"), size
        while at:
            start = back[at]
            ids.extend([piece[at]] if piece[at] >= 0 else [int(self.byte_ids[b]) for b in reversed(word[start:at])])
            at = start
        return np.array(ids, np.int32)[::-1]

    def _search(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentation of each word, joined, and their number per word."""
        sizes = np.array([len(w) for w in words])
        width, count = int(sizes.max()), len(words)
        letters = np.zeros((width + 1, count), dtype=np.uint8)  # by position, so that one step reads one row
        letters[:width] = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(count, width).T
        best = np.full((width + 1, count), -np.inf)
        best[0] = 0
        piece, back = np.full((width + 1, count), -1, np.int32), np.zeros((width + 1, count), np.int32)
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        for i in range(width):
            lanes = np.flatnonzero((best[i] > -np.inf) & (i < sizes))
            if not len(lanes):
                continue
            first = letters[i, lanes]
            lengths = np.where(first < 128, 1, np.where(first < 224, 2, np.where(first < 240, 3, 4)))
            covered = np.zeros(count, dtype=bool)
            node, own, char, j = np.zeros(len(lanes), np.int64), lanes, lengths, i
            while len(own):
                step = base[node].astype(np.int64) + letters[j, own]
                go = (check[step] == node) & (base[node] > 0) & (j < sizes[own])
                own, node, char, j = own[go], step[go], char[go], j + 1
                found = value[node]
                hit = found >= 0
                if hit.any():
                    at, ids = own[hit], found[hit]
                    covered[at[char[hit] == j - i]] = True
                    total = best[i, at] + scores[ids]
                    better = total > best[j, at]
                    at = at[better]
                    best[j, at], piece[j, at], back[j, at] = total[better], ids[better], i
            open_ = ~covered[lanes]
            if open_.any():
                at = lanes[open_]
                end = np.minimum(i + lengths[open_], sizes[at])
                total = best[i, at] + self.unknown
                better = total > best[end, at]
                at, end = at[better], end[better]
                best[end, at], piece[end, at], back[end, at] = total[better], -1, i
        lanes, at, steps = np.arange(count), sizes.copy(), []
        while len(lanes):
            start = back[at, lanes]
            ids = piece[at, lanes]
            steps.append((lanes[ids >= 0], start[ids >= 0], ids[ids >= 0]))
            own, a, b = lanes[ids < 0], start[ids < 0], at[ids < 0]
            while len(own):  # a character without a piece: its bytes
                steps.append((own, a, self.byte_ids[letters[a, own]]))
                a = a + 1
                own, a, b = own[a < b], a[a < b], b[a < b]
            lanes, at = lanes[start > 0], start[start > 0]
        lane, start, ids = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(lane * (width + 1) + start, kind="stable")
        return ids[order], np.bincount(lane, minlength=count)

    def _segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, joined, with each word's first place and number."""
        sizes = np.array([len(w) for w in words])
        order, found, counts = np.argsort(sizes, kind="stable"), [], []
        at = 0
        while at < len(order):
            if sizes[order[at]] > LONG_WORD:
                found.append(self._search_long(words[order[at]]))
                counts.append(np.array([len(found[-1])]))
                at += 1
                continue
            # Words in order of length, as many as fit: the last is the longest.
            most = max(1, int(np.searchsorted(np.arange(1, len(order) - at + 1) * (sizes[order[at:]] + 1), CELLS, side="right")))
            ids, n = self._search([words[i] for i in order[at:at + most]])
            found.append(ids)
            counts.append(n)
            at += most
        number, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        joined = np.concatenate(counts)
        number[order] = joined
        first[order] = np.cumsum(joined) - joined
        return np.concatenate(found), first, number

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and their number per text; a null or empty text has none."""
        known: dict[bytes, int] = {}
        numbers, sizes = [], []
        for text in texts:
            if not text:
                sizes.append(0)
                continue
            words = self._words(b" " + text)
            numbers += [known.setdefault(w, len(known)) for w in words]
            sizes.append(len(words))
        if not numbers:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ids, first, count = self._segment(list(known))
        numbers, ends = np.array(numbers), np.cumsum(sizes)
        per_word = count[numbers]
        after = np.cumsum(per_word)
        places = np.repeat(first[numbers] - (after - per_word), per_word) + np.arange(after[-1])
        totals = np.concatenate([[0], after])[np.concatenate([[0], ends])]
        return ids[places].astype(np.int32), np.diff(totals)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts whose ids are given one after another, without the space that encoding puts in front."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        joined = self.letters[np.repeat(self.firsts[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [joined[a + 1:b] for a, b in zip(cuts, cuts[1:])]


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model file; ranks of a merge vocabulary are turned into log scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in every])
    plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in every])
    ranked = scores[plain]
    if len(ranked) and (ranked == np.round(ranked)).all():
        scores[plain] = rank_scores(ranked)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceModel([(model.id_to_piece(i) if plain[i] else "", float(scores[i])) for i in every], byte_ids)


def default_model_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def add_piece_ids(docs: DataFrame, model: PieceModel, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """Add the ids of each text's pieces; null for a null text, an empty list for an empty one."""
    def compute(texts):
        ids, counts = model.encode(texts)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                           mask=np.array([t is None for t in texts] + [False]))
        return [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))]

    return add_text_columns(docs, [text], [T.StructField(into, T.ArrayType(T.IntegerType()))], compute)


def add_decoded_text(encoded: DataFrame, model: PieceModel, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text that a list of ids stands for; null for null."""
    def run(batches):
        for batch in batches:
            place = batch.schema.names.index(ids)
            for part in slices(batch, pc.list_value_length(batch.column(place)), DECODED_IDS):
                column = part.column(place)
                counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                texts = model.decode(column.flatten().to_numpy(zero_copy_only=False), counts)
                decoded = pa.array(texts, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, into])

    encoded = encoded.drop(into)
    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(into, T.StringType())]))
