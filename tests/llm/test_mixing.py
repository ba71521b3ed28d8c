"""Targets, routing and document choice of the source mix, on rows made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from peakreel.llm.mixing import copies, draw, mix, n_words, route, share_targets


def test_targets_share_everything_under_the_cap():
    got = share_targets({"a": 100, "b": 10, "c": 1000}, {"a": 5, "b": 2, "c": 1})
    assert got == {"a": 300.0, "b": 30.0, "c": 780.0}
    assert share_targets({}, {}) == {} and share_targets({"a": 0}, {"a": 5}) == {"a": 0.0}


def test_flow_repeats_evenly_and_serves_the_source_that_has_no_other_words():
    # both sources want 100 words; "b" can only use what it shares with "a"
    got = route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100})
    assert got == {("a",): 100, ("a", "b"): 100}
    got = route({("a",): 100, ("a", "b"): 100}, {"a": 300, "b": 0})
    assert sum(got.values()) == 300 and all(100 <= x <= 200 for x in got.values())


def test_taken_words_meet_targets(spark):
    rows = [(i, "w " * (1 + i * 7919 % 300), "ab"[i % 10 > 2] if i % 50 else None) for i in range(3000)] + [(5000, None, "empty"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("pattern", F.lit("clash"))
    sized = docs.select("doc_id", F.to_json(F.array("source")).alias("pattern"), n_words().alias("size"), draw(F.col("doc_id")).alias("draw"))
    plan = {r.pattern: r for r in copies(sized).collect()}
    got, seen = defaultdict(int), Counter()
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        got[r.source] += len((r.text or "").split())
        seen[r.doc_id] += 1
    assert max(seen.values()) <= 3
    for key, source in (('["a"]', "a"), ('["b"]', "b"), ("[null]", None)):
        assert got[source] == pytest.approx(plan[key].target, abs=300)
    assert Counter(r.doc_id for r in mix(docs.repartition(7)).collect()) == seen
    assert mix(docs.limit(0)).count() == 0


def test_empty_documents_keep_the_limit_of_copies(spark):
    # "a" weighs so much that it is taken three times over, its empty documents too
    rows = [(i, "w w" if i % 2 else "", "a") for i in range(40)] + [(i, "w " * 100, "b") for i in range(100, 140)]
    seen = Counter(r.doc_id for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    assert {seen[i] for i in range(1, 40, 2)} == {3} and max(seen.values()) == 3
