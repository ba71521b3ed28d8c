"""The language model against the same formula in plain Python, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from peakreel.llm import ngrams
from peakreel.llm.trie import MonotonePointers


def expected(rows):
    split = [[w.decode() for w in (t or "").encode().lower().split()] + ["</s>"] for _, t, _ in rows]
    learnt = [s for s, (_, _, held) in zip(split, rows, strict=True) if not held]
    words, k = Counter(w for s in learnt for w in s), ngrams.CONCENTRATION
    pairs = Counter(p for s in learnt for p in zip(["<s>", *s], s, strict=False))
    triples = Counter(p for s in learnt for p in zip(["<s>", "<s>", *s], ["<s>", *s], s, strict=False))
    first = words | Counter({"<s>": len(learnt)})
    contexts = pairs | Counter({("<s>", "<s>"): len(learnt)})
    b = ngrams.BACKOFF
    total = sum(words.values())
    out = {}
    for (i, _, held), s in zip(rows, split, strict=True):
        share = [(words[w] + 0.5) / (total + 0.5 * (len(words) + 1)) for w in s]
        both = [(triples[p] + b * (pairs[p[1:]] + k * q)) / (contexts[p[:2]] + b * (first[p[1]] + k))
                for p, q in zip(zip(["<s>", "<s>", *s], ["<s>", *s], s, strict=False), share, strict=True)]
        out[i] = (held, len(s), sum(words[w] > 0 for w in s), total, sum(map(math.log10, share)), sum(map(math.log10, both)))
    return out


@pytest.mark.parametrize("frequent", [1000, 10])
def test_equals_the_formula(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngrams, "SHARD_TOKENS", 500)
    monkeypatch.setattr(ngrams, "FREQUENT", frequent)
    rng = random.Random(2)
    words = ["the", "The", "é", "cat", "sat"] + [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[int(rng.random() ** 3 * len(words))] for _ in range(rng.randrange(80))), i % 5 == 1) for i in range(100)]
    rows += [(200, None, False), (201, "", True), (202, "unseen words only", True)]
    got = {r.doc_id: r for r in ngrams.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    for i, want in expected(rows).items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[:4]
        assert r.base_score == pytest.approx(want[4], abs=1e-6)
        assert r.score == pytest.approx(want[5], abs=0.001 * want[1])
    assert len(got) == len(rows)


def test_pairs_help_on_held_out_texts(spark):
    rng = random.Random(4)
    follow = {w: rng.sample(range(300), 3) for w in range(300)}  # every word has three likely successors

    def text():
        w, out = rng.randrange(300), []
        for _ in range(200):
            out.append(f"w{w}")
            w = rng.choice(follow[w])
        return " ".join(out)

    rows = [(i, text(), i % 5 == 1) for i in range(200)]
    held = [r for r in ngrams.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect() if r.held_out]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_two_words_of_context_tell_more_than_one(spark):
    rows = [(i, f"{a} then {b}", False) for i, (a, b) in enumerate([("red", "stop"), ("green", "go")] * 50)]
    rows += [(200, "red then stop", True), (201, "red then go", True)]
    got = {r.doc_id: r.score for r in ngrams.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[200] > got[201] + 0.5


def test_pointers_return_their_sequence():
    for top in (0, 5, 300, 10**6, 10**12):
        values = np.sort(np.random.default_rng(top).integers(0, top + 1, 500))
        assert (MonotonePointers(values)[np.arange(500)] == values).all()
