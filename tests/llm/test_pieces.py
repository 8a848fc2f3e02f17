"""Encoding against the SentencePiece library's own search, and exact round trips."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from quotelake.llm import pieces
from quotelake.llm.pieces import MARKER, PieceModel, add_decoded_text, add_piece_ids, default_model_file, load_model


@pytest.fixture(scope="module")
def model():
    return load_model(default_model_file())


def texts():
    pick = random.Random(4)
    out = ["", " ", "  a  b ", "x", "Hello world", "\n\n\ttab", "日本語のテキスト", "😀 é ñ", f"{MARKER} literal", "a" * 5000, "ab " * 40000]
    letters = "aeiou tnrsl  é日\n😀(){}.,1"
    return out + ["".join(pick.choice(letters) for _ in range(pick.choice([1, 5, 50, 900]))) for _ in range(150)]


def test_same_segmentation_as_the_library(model):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    import sentencepiece
    with open(default_model_file(), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # search for the best sum of scores
    for piece, score in zip(proto.pieces, model.scores.tolist()):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    given = [t for t in texts() if MARKER not in t]
    ids, counts = model.encode([t.encode() for t in given])
    at = 0
    for text, count in zip(given, counts.tolist()):
        own, theirs = ids[at:at + count].tolist(), library.encode(text)
        at += count
        # Equal sums of scores can belong to different pieces.
        assert own == theirs or model.scores[own].sum() == pytest.approx(model.scores[theirs].sum(), rel=1e-5), text[:50]


def test_round_trip(spark, model):
    rows = [(i, t, "own") for i, t in enumerate([None, *texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)
    out = add_decoded_text(add_piece_ids(docs, model), model).collect()
    assert len(out) == len(rows) and all(r.text == r.decoded for r in out)
    assert {r.doc_id: r.piece_ids for r in out if not r.text} == {0: None, 1: []}
    assert add_piece_ids(docs.limit(0), model).count() == 0


def test_long_words_are_segmented_alike(model, monkeypatch):
    """Searched side by side or one by one, whole or cut, the pieces have the same sum of scores."""
    pick = random.Random(9)
    given = ["".join(pick.choices(letters, k=size)) for letters in ("ab\n", "theor", "漢字かなx", "= ", "é1,") for size in (2, 60, 600, 1500)]
    given = [t.encode() for t in given]

    def scored():
        ids, counts = model.encode(given)
        return [(model.scores[part].sum(), model.decode(part, np.array([len(part)]))) for part in np.split(ids, np.cumsum(counts)[:-1])]

    monkeypatch.setattr(pieces, "LONG_WORD", 1 << 40)
    whole = scored()
    for limit in (1, 40, 512):
        monkeypatch.setattr(pieces, "LONG_WORD", limit)
        for (score, text), (own_score, own_text), t in zip(whole, scored(), given):
            assert own_text == text == [t] and own_score == pytest.approx(score)


def test_texts_without_blanks_take_seconds(model):
    """Each took minutes when every byte of a long word was a step of its own over arrays."""
    given = [b" " * 1_000_000, b"ab,c\n" * 200_000, b"theandthereforeinternational" * 36_000, "漢字かな交じり文".encode() * 40_000]
    start = time.monotonic()
    ids, counts = model.encode(given)
    assert time.monotonic() - start < 60 and model.decode(ids, counts) == given


def test_pieces_that_span_words():
    model = PieceModel([("", 0.0)] * 256 + [(MARKER + "a" + MARKER + "b", -1.0), (MARKER, -3.0), ("a", -3.0), ("b", -3.0)], list(range(256)))
    assert not model.by_word
    ids, counts = model.encode([b"a b a"])
    assert ids.tolist() == [256, 257, 258] and model.decode(ids, counts) == [b"a b a"]
