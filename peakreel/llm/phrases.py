"""Remove passages that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive words. Every window is filed under one short word sequence
inside it, its anchor, picked by hash alone, so equal windows are filed alike. Only windows whose
anchor occurs twice can recur. Passages that a task reads more than once are settled there, and one
of each kind goes on. These are brought together by anchor; each task confirms which windows recur,
compiles them into an Aho-Corasick automaton over words, and runs all its passages through it to
find every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.tables import broadcast_if_small, read
from peakreel.llm.words import Words, chunks, mix, rolling, spans, split_words

WINDOW = 35
ANCHOR = 8
SHARD_PASSAGES = 30_000
CROWDED = 10_000
BROADCAST_ANCHORS = 4_000_000


def text_key(text: str = "text") -> Column:
    return F.unhex(F.md5(text))


def anchored(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window start, and anchor start of every run of windows that share an anchor."""
    grams = rolling(hashes, ANCHOR)
    reach = window - ANCHOR + 1
    if len(grams) < reach:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    at = np.lib.stride_tricks.sliding_window_view(grams, reach).argmin(1) + np.arange(len(grams) - reach + 1)
    fits = np.zeros(len(at), bool)
    lengths = np.diff(first)
    for a, n in zip(first[:-1][lengths >= window].tolist(), lengths[lengths >= window].tolist(), strict=True):
        fits[a:a + n - window + 1] = True
    starts = np.flatnonzero(fits)
    row = np.searchsorted(first, starts, "right")
    new = np.ones(len(starts), bool)
    new[1:] = (at[starts][1:] != at[starts][:-1]) | (row[1:] != row[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(starts)) - 1 if len(starts) else opens
    return grams[at[starts[opens]]], starts[opens], starts[closes], at[starts[opens]]


@dataclass
class Passages:
    """The passages of some texts, one of each kind, and the word ranges of all that occur several times.

    All positions count words from the start of the first text. ``anchors`` and ``rows`` give how many
    passages stand for each anchor, but at least two if the texts hold it more than once.
    """

    anchor: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    place: np.ndarray
    known_anchor: np.ndarray
    known_begin: np.ndarray
    known_end: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray


def condensed(words: Words, window: int) -> Passages:
    anchor, begin, last, place = anchored(words.hashes, words.first, window)
    end = last + window
    _, one, kind, count = np.unique(spans(words.hashes, begin, end), return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[kind] > 1)
    text = np.searchsorted(words.first, begin[again], "right")
    new = np.ones(len(again) + 1, bool)
    new[1:-1] = (begin[again][1:] > end[again][:-1]) | (text[1:] != text[:-1])
    opens, closes = again[new[:-1]], again[new[1:]]
    anchors, which, seen = np.unique(anchor, return_inverse=True, return_counts=True)
    rows = np.maximum(np.bincount(which[one], minlength=len(anchors)), np.minimum(seen, 2))
    return Passages(anchor[one], begin[one], end[one], place[one], anchor[opens], begin[opens], end[closes], anchors, rows)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = condensed(split_words(part.column("text")), window)
                yield pa.RecordBatch.from_arrays([pa.array(found.anchors.view(np.int64)), pa.array(found.rows.astype(np.int64))], ["anchor", "n"])

    return docs.select("text").mapInArrow(run, "anchor long, n long")


def _passages(docs: DataFrame, window: int) -> DataFrame:
    """The words around every anchor: each run of windows, with its text's key, word range and words before the anchor.

    Ranges already known to recur have no ``words``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"))
                found = condensed(words, window)
                begin, end = np.append(found.begin, found.known_begin), np.append(found.end, found.known_end)
                row = np.searchsorted(words.first, begin, "right") - 1
                body = words.data.tobytes()
                parts = [body[a:b] for a, b in zip(words.starts[found.begin].tolist(), words.ends[found.end - 1].tolist(), strict=True)]
                known = len(found.known_begin)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(found.anchor, found.known_anchor).view(np.int64)), part.column("key").take(pa.array(row)),
                    pa.array((begin - words.first[row]).astype(np.int32)), pa.array((end - words.first[row]).astype(np.int32)),
                    pa.array(np.append(found.place - found.begin, np.zeros(known, np.int64)).astype(np.int32)),
                    pa.array(parts + [None] * known, pa.binary())], ["anchor", "key", "begin", "end", "lead", "words"])

    return docs.select(text_key().alias("key"), "text").mapInArrow(run, "anchor long, key binary, begin int, end int, lead int, words binary")


def _numbered(passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct words of all passages; return the words' numbers and each passage's first word."""
    numbers: dict[bytes, int] = {}
    split = [p.split() for p in passages.to_pylist()]
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for p in split for w in p), np.int64)
    return flat, np.cumsum([0, *map(len, split)])


def locate(shard: pa.Table, window: int = WINDOW) -> pa.Table:
    """Find all recurring windows among passages that include every window of their anchors.

    Confirms the windows seen twice, compiles each unbroken run of them into an automaton, and
    streams all passages through it. Returns word ranges (``key``, ``begin``, ``end``), with those known before.
    """
    known = shard.filter(pc.is_null(shard.column("words"))).select(["key", "begin", "end"])
    shard = shard.filter(pc.is_valid(shard.column("words")))
    flat, first = _numbered(shard.column("words").combine_chunks())
    hashes = rolling(mix(flat.astype(np.uint64)), window)
    n = np.diff(first) - window + 1
    starts = np.repeat(first[:-1], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    _, which, count = np.unique(hashes[starts], return_inverse=True, return_counts=True)
    again = starts[count[which] > 1]
    owner = np.searchsorted(first, again, "right")
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) > 1) | (np.diff(owner) > 0)
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(again)) - 1 if len(again) else opens
    words = flat.tolist()
    phrases = {tuple(words[a:b + window]) for a, b in zip(again[opens].tolist(), again[closes].tolist(), strict=True)}
    found = []
    if phrases:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for phrase in phrases:
            automaton.add_word(phrase, len(phrase))
        automaton.make_automaton()
        offsets = first.tolist()
        for i, start in enumerate(shard.column("begin").to_pylist()):
            begin = end = -1
            for last, size in automaton.iter(tuple(words[offsets[i]:offsets[i + 1]])):
                if last + 1 - size > end:
                    if end >= 0:
                        found.append((i, start + begin, start + end))
                    begin = last + 1 - size
                begin, end = min(begin, last + 1 - size), last + 1
            if end >= 0:
                found.append((i, start + begin, start + end))
    rows, begins, ends = zip(*found, strict=True) if found else ((), (), ())
    ranges = pa.table({"key": shard.column("key").take(pa.array(rows, pa.int64())), "begin": pa.array(begins, pa.int32()), "end": pa.array(ends, pa.int32())})
    return pa.concat_tables([known, ranges])


def _crowded_ranges(passages: DataFrame, window: int) -> DataFrame:
    """Recurring windows of anchors with so many passages that one task can't hold them.

    Passages that are equal as a whole recur with all their windows. One of each kind is then cut in two by
    the anchor's place in the window, and compared only with parts that have the words common to all such
    windows. This repeats down to single windows; a part that nothing is left to compare with drops out.
    """
    def digest(*words: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(" ", *words)))

    lead, words = F.col("lead"), F.col("words")
    passages = passages.checkpoint()
    parts = passages.where("words is not null").select("key", "begin", "lead", F.split(words.cast("string"), r"[ \t\n\x0B\f\r]+").alias("words"))
    found = [passages.where("words is null").select("key", "begin", "end")]
    width = 1 << (window - ANCHOR).bit_length()
    while width:
        low = lead - lead % width
        high = F.least(low + width - 1, F.lit(window - ANCHOR))
        common = F.slice(words, lead % width + 1, low - high + window)
        parts = parts.withColumns({"file": digest(low.cast("string"), common), "whole": digest(lead.cast("string"), words)}).checkpoint()
        kinds = parts.groupBy("file", "whole").agg(F.count("*").alias("n"), F.any_value(F.struct("key", "begin", "lead", "words")).alias("part"))
        found.append(parts.join(kinds.where("n > 1").select("whole"), "whole", "left_semi").select("key", "begin", (F.col("begin") + F.size("words")).alias("end")))
        several = kinds.groupBy("file").agg(F.count("*").alias("n")).where("n > 1").select("file")
        # The first ``cut`` windows of a part have their anchor in the upper half of its places.
        cut = F.least(F.greatest(lead - low - width // 2 + 1, F.lit(0)), F.size(words) - window + 1)
        upper = F.struct("begin", "lead", F.slice(words, F.lit(1), F.col("cut") + window - 1).alias("words"))
        lower = F.struct((F.col("begin") + F.col("cut")).alias("begin"), (lead - F.col("cut")).alias("lead"), F.slice(words, F.col("cut") + 1, F.size(words)).alias("words"))
        halves = F.array_compact(F.array(F.when(F.col("cut") > 0, upper), F.when(F.size(words) - F.col("cut") >= window, lower)))
        parts = kinds.join(several, "file", "left_semi").select("part.*").withColumn("cut", cut).select("key", F.explode(halves).alias("half")).select("key", "half.*")
        width //= 2
    return reduce(DataFrame.unionByName, found)


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges covered by recurring windows: ``key`` (MD5 of the text) and ``ranges`` of (begin, end), sorted.

    Every row counts, so a text that occurs twice recurs as a whole. Texts without such ranges are absent.
    """
    counts = _anchors(docs, window).groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").checkpoint()
    total = counts.agg(F.sum("n"), F.max("n")).first()
    shards = (total[0] or 0) // SHARD_PASSAGES + 1

    def around(anchors: DataFrame) -> DataFrame:
        return _passages(docs, window).join(broadcast_if_small(anchors.select("anchor"), BROADCAST_ANCHORS), "anchor", "left_semi")

    # Known ranges need no company, so they are dealt out by text.
    deal = F.when(F.col("words").isNull(), F.xxhash64("key")).otherwise(F.xxhash64("anchor"))
    spread = around(counts.where(f"n <= {CROWDED}")).drop("lead").withColumn("shard", F.pmod(deal, F.lit(shards)))
    ranges = spread.groupBy("shard").applyInArrow(lambda t: locate(t, window), "key binary, begin int, end int")
    if (total[1] or 0) > CROWDED:
        ranges = ranges.unionByName(_crowded_ranges(around(counts.where(f"n > {CROWDED}")), window))
    return ranges.distinct().groupBy("key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("ranges"))


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray, ranges: list[dict]) -> tuple[bytes, int]:
    """The text without the words in ``ranges``, and their number; stretches that stay keep their white space."""
    gone = np.zeros(len(starts) + 1, bool)
    for r in ranges:
        gone[r["begin"]:r["end"]] = True
    gone[-1] = True
    stays = np.flatnonzero(~gone)
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1))
    kept = [text[starts[a]:ends[b - 1]] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]
    return b" ".join(kept), len(starts) - len(stays)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut all recurring passages out of every text.

    Returns ``row`` (the input columns but the text, as a struct), ``text`` without the words covered
    by recurring windows (unchanged if there are none, null if null), ``n_words`` and ``n_removed``. The
    first occurrence goes as well; a text that recurs as a whole is left empty.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", text_key().alias("key"))
    joined = rows.join(repeated_ranges(docs, window), "key", "left").select("row", "text", "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"))
                texts = part.column("text").cast(pa.binary()).to_pylist()
                base = np.cumsum([0, *(len(t or b"") for t in texts)])
                removed = np.zeros(len(texts), np.int64)
                for i, ranges in enumerate(part.column("ranges").to_pylist()):
                    if ranges:
                        own = slice(words.first[i], words.first[i + 1])
                        texts[i], removed[i] = cut(texts[i], words.starts[own] - base[i], words.ends[own] - base[i], ranges)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed)],
                                                 ["row", "text", "n_words", "n_removed"])

    return joined.mapInArrow(run, rows.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with recurring passages cut out of ``text``; all columns and rows stay."""
    return remove_repeats(docs, window).select("row.*", "text").select(docs.columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing recurring passages leaves of each document of ``documents``, as a digest of its words."""
    cleaned = remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    spaces = " \t\n\x0b\f\r"
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(spaces)), r"[ \t\n\x0B\f\r]+", " ")
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
