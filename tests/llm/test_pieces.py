"""Sampled pieces: exact round trip, repeatable draws, and the distribution over segmentations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from peakreel.llm.pieces import Vocabulary, decode, encode, read_model, sample

# The corrupted and mixed texts are made up for the test.
TEXTS = [None, "", " ", "plain words here", "two  spaces\n\n\tand ▁ marks", "日本語 \U0001F600 ñandú é", "x" * 1000, "\x00\x01 <s> </s> <0x41>", "é" * 200, "word " * 3000]


def test_round_trip_and_repeatable(spark):
    model = read_model()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, seed string")
    encoded = encode(docs, model, docs.columns)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.lossless for r in rows.values()) and rows[0].pieces is None and rows[1].pieces == []
    assert {r.doc_id: r.text for r in decode(encoded, model).collect()} == dict(enumerate(TEXTS))
    assert {r.doc_id: r.pieces for r in encode(docs.repartition(3), model, ["doc_id"]).collect()} == {i: r.pieces for i, r in rows.items()}
    assert encode(docs.limit(0), model, ["doc_id"]).count() == 0


def test_segmentations_are_drawn_by_their_weight():
    vocabulary, word, n = Vocabulary(read_model()), b"then", 40_000
    ids, first = sample(np.frombuffer(word * n, np.uint8), np.arange(n + 1) * len(word), np.arange(n, dtype=np.uint64), vocabulary)
    got = Counter(tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:], strict=False))
    known = {vocabulary.pieces[i]: i for i in vocabulary.ids.tolist()}

    def ways(rest):
        if not rest:
            yield ()
        for k in range(1, len(rest) + 1):
            if rest[:k] in known:
                yield from ((known[rest[:k]], *more) for more in ways(rest[k:]))

    weights = {w: float(np.prod([1 / (i + 1) for i in w])) for w in ways(word)}
    for way, weight in weights.items():
        assert got[way] / n == pytest.approx(weight / sum(weights.values()), abs=0.01)


def test_pieces_do_not_depend_on_the_other_texts_of_a_batch():
    vocabulary = Vocabulary(read_model())
    texts = [t.encode() for t in TEXTS if t]
    offsets = np.cumsum([0, *map(len, texts)])
    keys = np.arange(len(texts), dtype=np.uint64)
    ids, first = sample(np.frombuffer(b"".join(texts), np.uint8), offsets, keys, vocabulary)
    for i, text in enumerate(texts):
        alone, _ = sample(np.frombuffer(text, np.uint8), np.array([0, len(text)]), keys[i:i + 1], vocabulary)
        assert alone.tolist() == ids[first[i]:first[i + 1]].tolist()


def test_pieces_are_drawn_alike_everywhere_in_a_long_run():
    vocabulary, n = Vocabulary(read_model()), 4000
    text = b"hen" + b"then" * 40
    ids, first = sample(np.frombuffer(text * n, np.uint8), np.arange(n + 1) * len(text), np.arange(n, dtype=np.uint64), vocabulary)
    ends = np.cumsum(vocabulary.lengths[ids]) % len(text)
    share = np.bincount(ends, minlength=len(text)) / n
    for phase in range(4):
        assert np.ptp(share[40 + phase:120:4]) < 0.06
    assert share[63:67].min() < 0.9


def test_a_very_long_run_decodes_exactly():
    vocabulary = Vocabulary(read_model())
    for text in (b"x" * 40_000, b"https://example.org/" + b"then/and-%20" * 3000, "日本語".encode() * 5000):
        ids, _ = sample(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.array([7], np.uint64), vocabulary)
        assert vocabulary.decode(ids) == text


def test_columns_named_like_a_result_give_way(spark):
    model = read_model()
    docs = spark.createDataFrame([(1, "two words", "old", "old")], "doc_id long, text string, pieces string, lossless string")
    encoded = encode(docs, model, docs.columns)
    assert encoded.columns == ["doc_id", "text", "pieces", "lossless"]
    assert decode(encoded, model).first().text == "two words"
