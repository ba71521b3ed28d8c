"""Score texts with a language model of three words learnt from a part of the same corpus.

The probability of a word after two others is (triples + B * (pairs + K * base)) / (context + B * (last + K)):
the counts of the three words, of the last two, of the two before the word and of the one before it, and
the word's smoothed share of all tokens as base. Its logarithm is a sum of a term that needs counts of
the word only and one that needs counts of the word before only, so tokens are sent once, packed, to the
shard of their word. A shard counts its pairs and triples, builds a trie of them, looks up every triple
of every document, and returns sums per document. The model is never gathered in one place.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.tables import read
from peakreel.llm.trie import Trie
from peakreel.llm.words import chunks, mix, split_words

END, BEGIN = np.uint64(1), np.uint64(2)
CONCENTRATION = 20.0
BACKOFF = 0.1  # weight of pairs beside triples
SHARD_TOKENS = 2_000_000
FREQUENT = 1000  # a word above 1 / FREQUENT of all tokens is spread over shards; there are fewer than FREQUENT


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hashes of the token before and of the one before that, and row of every token: the lower-cased words of each row, then its end."""
    words = split_words(texts, lower=True)
    n = len(texts)
    ends = words.first[1:] + np.arange(n)
    token = np.full(len(words.hashes) + n, END)
    is_word = np.ones(len(token), bool)
    is_word[ends] = False
    token[is_word] = words.hashes
    before = np.full(len(token), BEGIN)
    before[1:] = token[:-1]
    starts = words.first[:-1] + np.arange(n)
    before[starts] = BEGIN
    far = np.full(len(token), BEGIN)
    far[1:] = before[:-1]
    far[starts] = BEGIN
    return token, before, far, np.repeat(np.arange(n), np.diff(words.first) + 1)


def _counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, limit=1 << 23):
                word, n = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.where("NOT held_out").select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


FIELDS = {"shard": pa.int64(), "part": pa.int64(), "words": pa.binary(), "sizes": pa.binary(), "low": pa.binary(), "high": pa.binary(), "far": pa.binary(), "doc": pa.binary(),
          "n": pa.binary(), "ids": pa.list_(pa.int64()), "held": pa.list_(pa.bool_()), "tokens": pa.list_(pa.int64())}
PACKED = "shard long, part long, words binary, sizes binary, low binary, high binary, far binary, doc binary, n binary, ids array<long>, held array<boolean>, tokens array<long>"
SUMS = "part long, doc binary, base binary, gain binary, known binary, ids array<long>, held array<boolean>, tokens array<long>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _packed(docs: DataFrame, shards: int, frequent: np.ndarray) -> DataFrame:
    """Each chunk's distinct (word, document, two predecessors) with counts: one row per chunk and shard.

    A chunk is named by its partition and place, which a repeated task reproduces. One more row per
    chunk holds its documents' ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch, limit=1 << 22):
                word, before, far, row = tokens(part.column("text"))
                held = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                rows = [(name % shards, name, *[b""] * 7, part.column("doc_id").to_pylist(), held.tolist(), np.bincount(row, minlength=len(held)).tolist())]
                home = (np.where(np.isin(word, frequent), mix(word ^ mix(before)), mix(word)) % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((row, far, before, word, home))  # equal neighbours compress best
                word, before, far, row, home = word[order], before[order] >> np.uint64(24), far[order] >> np.uint64(40), row[order], home[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1]) | (before[1:] != before[:-1]) | (far[1:] != far[:-1])
                heads = np.flatnonzero(new)
                n = np.diff(np.append(heads, len(word))).astype(np.uint32)
                word, before, far, row, home = word[heads], before[heads], far[heads], row[heads], home[heads]
                cuts = np.flatnonzero(np.diff(home, prepend=-1, append=shards))
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    first = np.flatnonzero(np.append(True, word[a + 1:b] != word[a:b - 1]))
                    fields = (word[a:b][first], np.diff(np.append(first, b - a)).astype(np.uint32), before[a:b].astype(np.uint32),
                              (before[a:b] >> np.uint64(32)).astype(np.uint8), far[a:b].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3],
                              (row[a:b] * 2 + held[row[a:b]]).astype(np.uint32), n[a:b])
                    rows.append((int(home[a]), name, *(f.tobytes() for f in fields), None, None, None))
                name += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), FIELDS.values(), strict=True)], list(FIELDS))

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, PACKED)


def _unpack(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where each occurs, and the number of every key; leaner than np.unique."""
    order = np.argsort(keys).astype(np.uint32)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    number = np.empty(len(keys), np.uint32)
    number[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return ordered[new], order[new], number


def _gains(table: pa.Table, word: np.ndarray, learnt: np.ndarray, count: np.ndarray, share: np.ndarray, is_end: np.ndarray) -> np.ndarray:
    """For every packed token, what its triple or pair adds to its share, and its term as context of the next token."""
    keys = word.astype(np.uint64) << np.uint64(40)
    keys |= _unpack(table, "high", "<u1").astype(np.uint64) << np.uint64(32)
    keys |= _unpack(table, "low", "<u4")
    pairs, _, pair = _numbered(keys)
    seen = np.bincount(pair, learnt, len(pairs))
    # What follows a token: here the pair that ends with it is the context. Nothing follows an end.
    context = np.log10(BACKOFF * CONCENTRATION / (seen[pair] + BACKOFF * (count[word] + CONCENTRATION)))
    context[is_end[word]] = 0.0
    far = np.zeros((len(pair), 4), np.uint8)
    far[:, :3] = _unpack(table, "far", "u1").reshape(-1, 3)
    np.left_shift(pair, np.uint64(40), out=keys, dtype=np.uint64)
    keys |= far.view("<u4")[:, 0]
    del far
    triples, one, triple = _numbered(keys)
    del keys
    thrice = np.bincount(triple, learnt, len(triples))
    base = BACKOFF * CONCENTRATION * share
    known, told = seen > 0, thrice > 0
    with tempfile.TemporaryDirectory() as folder:
        gain = np.log10(1 + BACKOFF * seen[known] / base[(pairs[known] >> np.uint64(40)).astype(np.int64)])
        shorter = Trie(folder, pairs[known], gain, len(share))(pairs)[pair[one]]
    with tempfile.TemporaryDirectory() as folder:
        gain = np.log10(1 + (thrice[told] + BACKOFF * seen[pair[one[told]]]) / base[word[one[told]]])
        longer = Trie(folder, triples[told], gain, len(pairs))(triples)
    context += np.where(longer > 0, longer, shorter)[triple]
    return context


def score_shard(table: pa.Table, frequent: dict[int, int], total: int, distinct: int) -> pa.Table:
    """Count a shard's pairs and triples in training documents and sum its terms for every document."""
    per_row = np.array([len(d) // 4 for d in table.column("doc").to_pylist()])
    names, which = np.unique(_unpack(table, "words", "<u8"), return_inverse=True)
    word = np.repeat(which.astype(np.uint32), _unpack(table, "sizes", "<u4"))
    doc, n = _unpack(table, "doc", "<u4"), _unpack(table, "n", "<u4")
    learnt = n * (doc & 1 == 0)
    count = np.bincount(word, learnt, len(names))
    for i in np.flatnonzero(np.isin(names, np.fromiter(frequent, np.uint64, len(frequent)))).tolist():
        count[i] = frequent[int(names[i])]
    share = (count + 0.5) / (total + 0.5 * (distinct + 1))
    gains = _gains(table, word, learnt, count, share, names == END)
    place = np.repeat(np.arange(len(per_row), dtype=np.int64) << 32, per_row) | (doc >> 1)
    places, _, at = _numbered(place)
    del place
    terms = (lambda: np.log10(share)[word], lambda: gains, lambda: count[word] > 0)  # one at a time in memory
    cuts = np.searchsorted(places, np.arange(len(per_row) + 1, dtype=np.int64) << 32).tolist()
    # Steps between a chunk's documents and single precision keep the sums small on their way.
    steps = np.diff(places.astype(np.uint32), prepend=np.uint32(0))
    heads = [a for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
    steps[heads] = places[heads].astype(np.uint32)
    sums = [steps] + [np.bincount(at, n * term(), len(places)).astype(kind) for term, kind in zip(terms, ("<f8", "<f4", "<u4"), strict=True)]
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for x in sums]
    return pa.table([table.column("part"), *packed, *(table.column(c) for c in ("ids", "held", "tokens"))], ["part", "doc", "base", "gain", "known", "ids", "held", "tokens"])


def _gather(table: pa.Table, documents: int) -> pa.Table:
    """Add up the shards' sums for the documents of one chunk."""
    ids, held, n = (next(x for x in table.column(c).to_pylist() if x is not None) for c in ("ids", "held", "tokens"))
    doc = np.concatenate([np.cumsum(np.frombuffer(d, "<u4"), dtype=np.int64) for d in table.column("doc").to_pylist()])
    base, gain, known = (np.bincount(doc, _unpack(table, c, kind), len(ids)) for c, kind in (("base", "<f8"), ("gain", "<f4"), ("known", "<u4")))
    start = np.log10(BACKOFF * CONCENTRATION / (documents + BACKOFF * (documents + CONCENTRATION)))
    return pa.table([pa.array(ids, pa.int64()), pa.array(held), pa.array(n, pa.int64()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(base + gain + start)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame) -> DataFrame:
    """Score every text with a model learnt from the rows whose ``held_out`` is false.

    ``docs`` has ``doc_id`` (long), ``text`` and ``held_out`` (not null). Returns one row per input row
    with log10 probabilities: ``base_score`` from word shares alone, ``score`` from the model of three words; also
    ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. A null text is empty and
    scores its end.
    """
    counts = _counts(docs).checkpoint()
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    frequent = {r.word % 2**64: r.n for r in counts.where(F.col("n") * FREQUENT > total).collect()}
    documents = (counts.where(F.col("word") == int(END)).first() or {"n": 0})["n"]
    size = docs.agg(F.count("*"), F.count_if("held_out")).first()
    shards = int(total * size[0] / max(1, size[0] - size[1])) // SHARD_TOKENS + 1
    packed = _packed(docs, shards, np.fromiter(frequent, np.uint64, len(frequent)))
    sums = packed.groupBy("shard").applyInArrow(lambda t: score_shard(t, frequent, total, distinct), SUMS)
    return sums.groupBy("part").applyInArrow(lambda t: _gather(t, documents), SCORES).withColumn("train_tokens", F.lit(total).cast("long"))


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``; every fifth one by its id's checksum is held out of training."""
    docs = read(spark, root, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score(docs.select("doc_id", "text", held.alias("held_out")))
