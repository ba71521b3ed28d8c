"""Token totals for context limits against the lengths themselves."""

from __future__ import annotations

import os
import random

from peakreel.llm.lengths import RANKS, count_tokens, encoder, length_counts, limits


def test_gaps_don_t_change_the_count():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        encoding = encoder(f.read())
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "  ", "\n", "\t", "\u3000", "\x1c", "a", "it's", "7", "-", "é"], [9, 5, 4, 2, 1, 1, 2, 1, 1, 1, 1], k=rng.randrange(30)))
        assert count_tokens(encoding, text, 2) == len(encoding.encode_ordinary(text)), repr(text)


def test_very_long_gaps(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = f.read()
    blank = " " * 10_000_000
    rows = length_counts(spark.createDataFrame([(blank,), (f"one{blank}two",)], "text string"), ranks).collect()
    assert sorted((r.length, r.n_docs) for r in rows) == [(10_000_000, 1), (10_000_001, 1)]


def test_limits_equal_sums_over_lengths(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = f.read()
    texts = [None, "", "one", "one two", "one two", "a longer text of some more words <|endoftext|>", "x" * 5000]
    lengths = [len(encoder(ranks).encode_ordinary(t or "")) for t in texts]
    rows = limits(length_counts(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        inside = [x for x in lengths if x <= r.context_limit]
        assert (r.docs_within, r.tokens_within, r.total_tokens) == (len(inside), sum(inside), sum(lengths))
        assert r.truncated_tokens == sum(min(x, r.context_limit) for x in lengths)
    assert limits(length_counts(spark.createDataFrame([], "text string"), ranks)).count() == 0
