"""Find periodic runs in texts: stretches of words that repeat with one period.

The texts' words are sorted into a suffix array by prefix doubling. Every round names all word
sequences of one length 2^k, and equal sequences lie side by side in the array. A run of at least four
periods holds a dyadic block (2^k words from a multiple of 2^k) longer than the period, whose
neighbouring occurrences lie one period apart. So each block asks a wavelet tree over the suffix
array for its next and its last occurrence in the windows beside it; the distance, the step of the
progression that the occurrences form, is a candidate period. Candidates are extended to whole runs by
comparing names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakreel.llm.words import Words, chunks, split_words

MIN_PERIODS = 4  # fewer would leave runs without a block to find them by
MIN_WORDS = 6


class WaveletTree:
    """Range queries on an array of distinct numbers, for many ranges at a time."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate((values[~ones], values[ones]))

    def smaller(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range lie below its limit."""
        found = np.zeros(len(begin), np.int64)
        for bit, before, zeros in self.levels:
            a, b = before[begin], before[end]
            high = (limit >> bit & 1).astype(bool)
            found += np.where(high, end - begin - (b - a), 0)
            begin, end = np.where(high, zeros + a, begin - a), np.where(high, zeros + b, end - b)
        return found

    def ranked(self, begin: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with the given rank, from 0, in each range."""
        found = np.zeros(len(begin), np.int64)
        for bit, before, zeros in self.levels:
            a, b = before[begin], before[end]
            low = end - begin - (b - a)
            high = rank >= low
            found |= high.astype(np.int64) << bit
            rank = np.where(high, rank - low, rank)
            begin, end = np.where(high, zeros + a, begin - a), np.where(high, zeros + b, end - b)
        return found


def suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort all suffixes of a sequence of words.

    Returns the suffix array; for each k the names of the 2^k words from every position, equal for equal
    words (a name is where the group starts in the array); and the blocks of two words or more that
    occur again, as rows of (k, position, begin and end of its group in the array).
    """
    n = len(words)
    order, names, blocks = np.zeros(n, np.int64), [], []
    old, live = np.zeros(n, np.int64), np.arange(n)
    key = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while len(live):
        by_key = np.argsort(key, kind="stable")
        live, key = live[by_key], key[by_key]
        outer = np.append(True, old[live][1:] != old[live][:-1])
        place = old[live] + np.arange(len(live)) - np.maximum.accumulate(np.where(outer, np.arange(len(live)), 0))
        order[place] = live
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(heads, len(live)))
        name = old.copy()
        name[live] = np.repeat(place[heads], size)
        several = np.repeat(size > 1, size)
        live, size = live[several], np.repeat(size, size)[several]
        width = 1 << len(names)
        if width > 1:
            cut = live % width == 0
            blocks.append(np.stack((np.full(cut.sum(), len(names)), live[cut], name[live[cut]], name[live[cut]] + size[cut])))
        names.append(name.astype(np.int32))
        old = name
        after = live + width
        key = name[live] * (n + 1) + np.where(after < n, name[np.minimum(after, n - 1)] + 1, 0)
    return order, names, np.concatenate(blocks, 1) if blocks else np.zeros((4, 0), np.int64)


def _matching(names: list[np.ndarray], low: np.ndarray, high: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two positions on (``step`` 1) or before them (-1); ``low`` < ``high``."""
    n, total = len(names[0]), np.zeros(len(low), np.int64)
    for k in reversed(range(len(names))):
        size = 1 << k
        a, b = (low + total, high + total) if step > 0 else (low - total - size, high - total - size)
        fits = (b + size <= n) & (a >= 0)
        total += size * (fits & (names[k][np.where(fits, a, 0)] == names[k][np.where(fits, b, 0)]))
    return total


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in some texts, as rows of (start, end, period) in order.

    ``words`` are the words of all texts in a row, ``first`` where each text starts, and the end. A run has
    at least four periods and six words, its period is its smallest, and no word beside it continues it.
    """
    if len(words) < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    order, names, (level, at, begin, end) = suffixes(words)
    tree = WaveletTree(order)
    rank = tree.smaller(begin, end, at)
    pairs = []
    for beside, exists in ((rank + 1, rank + 1 < end - begin), (rank - 1, rank > 0)):
        other = tree.ranked(begin[exists], end[exists], beside[exists])
        low, high = np.minimum(other, at[exists]), np.maximum(other, at[exists])
        near = high - low < 1 << level[exists]
        pairs.append(np.stack((low[near], high[near])))
    low, high = np.concatenate(pairs, 1)
    text = np.searchsorted(first, low, "right")
    start = np.maximum(low - _matching(names, low, high, -1), first[text - 1])
    stop = np.minimum(high + _matching(names, low, high, 1), first[text])
    period = high - low
    keep = stop - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.unique(np.stack((start[keep], stop[keep], period[keep]), 1), axis=0)
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words where ``keep`` is set, joined by one space."""
    sizes = (words.ends - words.starts)[keep] + 1
    places = np.cumsum(sizes)
    data = np.full(places[-1] if len(places) else 0, 0x20, np.uint8)
    source = np.repeat(words.starts[keep] - (places - sizes), sizes) + np.arange(len(data))
    inside = np.ones(len(data), bool)
    inside[places - 1] = False
    data[inside] = words.data[source[inside]]
    kept = np.append(0, np.cumsum(keep))[words.first]
    cuts = np.append(0, places)[kept].tolist()
    body = data.tobytes()
    return pa.array([body[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs of every text and keep one period of each.

    Returns ``row`` (the other input columns as a struct), ``runs`` (``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``: the words, joined by one space, without those that lie in
    a run after its first period. A null or blank text has no runs and collapses to an empty text. Rows are
    handled one by one, repeated ones too; memory grows with the longest text.
    """
    rows = docs.select(F.struct(F.lit(None).alias("_"), *(c for c in docs.columns if c != text)).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"))
                start, stop, period = find_runs(words.hashes, words.first).T
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, stop, -1)
                home = np.searchsorted(words.first, start, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[home], stop - start, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), runs).cast(kind)
                yield pa.RecordBatch.from_arrays([part.column("row"), lists, joined_words(words, np.cumsum(change[:-1]) == 0)], ["row", "runs", "collapsed"])

    schema = rows.select("row", F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>").alias("runs"), F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Longest run of every document, and hashes of all its runs and of its collapsed text.

    Ties go to the smallest start, then period. ``exponent_milli`` is the length in thousandths of a period.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", longest)
    return found.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.order")).alias("length"), "top.period",
        F.expr("-1000 * top.order div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
