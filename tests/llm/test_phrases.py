"""Removal of recurring passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from peakreel.llm import phrases


def expected(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("crowded", "window", "parts"), [(10_000, 12, 1), (10_000, 12, 20), (3, 12, 3), (3, 35, 20)])
def test_equals_a_count_of_all_windows(spark, monkeypatch, crowded, window, parts):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    monkeypatch.setattr(phrases, "SHARD_PASSAGES", 50)
    rng = random.Random(1)
    vocabulary = ["é", "b", "c,", "dd", "Eee"]
    passages = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (12, 13, 20, 45, 60)]
    texts = [None, "", " ", "b", "b " * 60, passages[3], passages[3]]
    for _ in range(60):
        own = [" ".join(rng.choice(vocabulary) + str(rng.randrange(50)) for _ in range(rng.randrange(40))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "\t "]).join([own[0], rng.choice(passages), own[1], rng.choice(passages), own[2]]))
    texts += ["one two " * n for n in (20, 40, 200)] + [passages[4] + " end"] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(parts)
    got = {r.row.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in phrases.remove_repeats(docs, window).collect()}
    assert got == dict(enumerate(expected(texts, window)))


def test_columns_and_untouched_texts_stay(spark):
    docs = spark.createDataFrame([(1, "a  b\nc", 5), (1, None, None)], "doc_id long, text string, n_words int")
    assert sorted(phrases.without_repeats(docs).collect(), key=str) == sorted(docs.collect(), key=str)
    assert phrases.without_repeats(docs.limit(0)).count() == 0
