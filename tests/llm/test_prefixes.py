"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

from peakreel.llm import prefixes
from peakreel.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_trie(rows):
    members = {}
    for conv, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv, len(turns) == d))
    out = set()
    for p, convs in members.items():
        inside = [q for q in members if q[:len(p)] == p]
        kids = [q for q in members if len(q) == len(p) + 1 and q[:-1] == p]
        leaves = [q for q in inside if not any(len(r) > len(q) and r[:len(q)] == q for r in members)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in inside if q)
        ends = ",".join(map(str, sorted(c for c, end in convs if end)))
        out.add((min(c for c, _ in convs), len(p), min(c for c, _ in members[p[:-1]]) if p else None, len(convs), len(kids), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def built(spark, rows):
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame([(c, t, "x") for c, t in rows], SCHEMA).repartition(3)).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "ID_BLOCK", 7)
    rng = random.Random(3)  # made-up turns of few different texts, so that many prefixes are shared
    rows = [(i * 3 - 40, [(rng.choice("ua"), rng.choice(["", "é", "xy"])) for _ in range(rng.choice([0, 1, 2, 3, 4, 7, 8, 9]))]) for i in range(60)]
    rows += [(1000 + i, [("u", "hello")] * 13) for i in range(30)]
    assert built(spark, rows) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")])]
    assert built(spark, rows) == plain_trie(rows)
    assert built(spark, rows[:2]) == plain_trie(rows[:2])
    assert built(spark, [(None, [("u", "x")])]) == built(spark, []) == set()


def test_role_and_text_stay_apart(spark):
    rows = [(1, [("a", "b:c")]), (2, [("a:b", "c")]), (3, [("ab", "")]), (4, [("a", "b")])]
    assert built(spark, rows) == plain_trie(rows)
