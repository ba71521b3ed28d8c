"""SimHash groups against a comparison of all pairs, on fingerprints and texts made up for the test."""

from __future__ import annotations

import random

import xxhash

from peakreel.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicates
from peakreel.llm.components import components


def groups(values, linked):
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_components_of_close_fingerprints_equal_all_pairs(spark):
    rng = random.Random(5)
    values = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 3, 30])):
            x = centre
            for _ in range(rng.randrange(5)):
                x ^= 1 << rng.randrange(64)
            values.add(signed(x))
    want = groups(values, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 2)
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    got = {v: v for v in values} | {r.node: r.root for r in components(close_links(fps)).collect()}
    assert got == want


def test_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (7, 7), (None, 3)], "u long, v long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 501: 500}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat sat ON the mat\tthe cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text.encode()) == signed(want)
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"A b") == signed(xxhash.xxh64_intdigest("a b", 42))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, text.replace("w7 ", "v7 "), "c"), (4, "something else entirely here", "d"),
            (3, "another text under a repeated id", "e"), (8, None, "f"), (7, "", "g"), (None, "no id at all in this row", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = sorted((r.doc_id or -1, r.fp) for r in drop_near_duplicates(docs).collect())
    near = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(5, 3), (8, 7), (4, 4), (None, None)} <= near
    want = [(-1, "h"), (3, "b"), (3, "e"), (4, "d"), (7, "g")] + ([] if (9, 3) in near else [(9, "c")])
    assert kept == sorted(want)
    assert drop_near_duplicates(docs.limit(0)).count() == 0
