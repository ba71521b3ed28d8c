"""Quality counts against plain Python, and host verdicts on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from peakreel.llm.quality import drop_low_quality, host_verdicts, judge, measure

SCHEMA = "doc_id long, text string, source string, n_words string"


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(grams)
    covered = {j for i, g in enumerate(grams) if seen[g] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "é ü x # $", "a b c d e a b c d e", "a a a a a a a", "x y\nx y\n\nx y \n"]
    texts += ["".join(rng.choice(["a", "b", "c", "dd"]) + rng.choice([" ", " ", "\n", "\t\x0b", "  "]) for _ in range(rng.randrange(60))) for _ in range(80)]
    texts.append("long words here " * 20000)
    docs = spark.createDataFrame([(i, t, "h", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.row.doc_id: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in measure(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_bad_hosts_lose_all_documents_and_small_ones_are_spared(spark):
    good = "every word of this sentence is a new one so nothing here repeats at all {}"
    rows = [(i, good.format(i), "good", None) for i in range(50)]
    rows += [(100 + i, "too short" if i < 45 else good.format(i), "junk", None) for i in range(50)]
    rows += [(200, "too short", "tiny", None), (201, good.format(1), "tiny", None), (202, good.format(2), None, None), (202, good.format(2), None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    measured = measure(docs)
    kept = Counter(r.row.doc_id for r in judge(measured, host_verdicts(measured)).where("kept").collect())
    assert kept == Counter([*range(50), 201, 202, 202])
    left = drop_low_quality(docs)
    assert left.columns == docs.columns and Counter(r.doc_id for r in left.collect()) == kept
    assert drop_low_quality(docs.limit(0)).count() == 0
