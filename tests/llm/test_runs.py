"""Periodic runs against a plain search of all periods and places."""

from __future__ import annotations

import random

from peakreel.llm.runs import collapse_runs


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, size, q) for (s, size), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, size, q in runs for i in range(s + q, s + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    """Made-up texts of few different words, with planted repeats of many periods."""
    rng = random.Random(5)
    for _ in range(400):
        words = rng.choices("ab" if rng.random() < .5 else "abcdef", k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            unit = rng.choices("abc", k=rng.randrange(1, 14))
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 7)[:rng.randrange(3 * len(unit), 7 * len(unit) + 1)]
        yield words


def test_runs_equal_a_plain_search(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, "x", " \n".join(w)) for i, w in rows], "doc_id long, runs string, text string").repartition(3)
    got = {r.row.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    for i, words in rows:
        runs = plain_runs(words)
        assert got[i] == (runs, plain_collapse(words, runs)), words


def test_odd_rows(spark):
    long = "na " * 300_000
    rows = [(1, None), (1, None), (None, ""), (3, " \t\n "), (4, long), (5, "é " * 6 + "x"), (6, "a a " * 5)]
    got = {(r.row.doc_id, r.collapsed, tuple(map(tuple, r.runs))) for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "", ()), (None, "", ()), (3, "", ()), (4, "na", ((0, 300_000, 1),)), (5, "é x", ((0, 6, 1),)), (6, "a a " * 4 + "a a", ())}
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
