"""Highlights that aren't bound to clock minutes: moments at any second, reels of clips of any length, and
minutes that stand out from the way audiences shrink.

Rows are first reduced to one per title and second (or minute), so what a title brings to one task is bounded
by its length, however often it was played.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from peakreel.functions.mediatime import hms
from peakreel.operators.spread import spread

MOMENT_SEC = 60
REEL_SEC = 180
CLIPS = 3
TOGETHER = 64  # titles whose reels are sought in one go
SECONDS_TOGETHER = 500_000  # and the most seconds they may have; each takes about 140 bytes

Title = tuple[np.ndarray, np.ndarray]


def _best_moments(second: np.ndarray, change: np.ndarray, k: int, length: int) -> list[tuple]:
    """Up to ``k`` moments (index, start, viewers) that don't overlap; at each ``second`` the viewers ``change``."""
    viewers, low, high = np.cumsum(change)[:-1], second[:-1], second[1:] - 1  # viewers of the moments that start from low to high
    chosen = []
    for i in range(k):
        free = (viewers > 0) & (low <= high)
        viewers, low, high = viewers[free], low[free], high[free]
        if not len(viewers):
            break
        start = low[viewers == viewers.max()].min()
        chosen.append((i, int(start), int(viewers.max())))
        viewers, low, high = np.tile(viewers, 2), np.append(low, np.maximum(low, start + length)), np.append(np.minimum(high, start - length), high)
    return chosen


def peak_moments(positions: DataFrame, k: int = CLIPS, length: int = MOMENT_SEC) -> DataFrame:
    """The ``length`` seconds of each title that most viewers watched, then the best that don't overlap them, up to ``k``.

    ``positions`` has content_id, user_id and pos_sec. A viewer watched from one position to the next if they lie
    at most ``length`` seconds apart. Returns content_id, clip_index, start_sec and viewers.
    """
    steps = Window.partitionBy("content_id", "user_id").orderBy("pos_sec")
    pos, before, after = F.col("pos_sec"), F.lag("pos_sec").over(steps), F.lead("pos_sec").over(steps)
    spans = spread(positions.select("content_id", "user_id", "pos_sec"), "content_id", "user_id").distinct().select(
        "content_id", pos, (before.isNull() | (pos - before > length)).alias("opens"), (after.isNull() | (after - pos > length)).alias("closes"))
    # Moments that start from ``length`` - 1 seconds before a span to its end show it. A viewer's spans lie so far
    # apart that no moment shows two, so the sum of all openings and closings up to a second counts viewers.
    changes = spans.select("content_id", F.explode(F.array(
        F.when(F.col("opens"), F.struct(F.greatest(pos - length + 1, F.lit(0)).alias("sec"), F.lit(1).alias("change"))),
        F.when(F.col("closes"), F.struct((pos + 1).alias("sec"), F.lit(-1).alias("change"))))).alias("at")).where("at IS NOT NULL")
    levels = changes.groupBy("content_id", F.col("at.sec").cast("long").alias("place")).agg(F.sum("at.change").alias("n"))
    return _of_each_title(levels, lambda titles: (_best_moments(*title, k, length) for title in titles), "clip_index int, start_sec long, viewers long")


def _of_each_title(counts: DataFrame, found: Callable[[list[Title]], Iterable[list[tuple]]], schema: str) -> DataFrame:
    """The rows that ``found`` returns for each of some titles, given as their places, ascending, and the counts at them.

    ``counts`` has content_id, place and n. ``schema`` names the columns besides content_id.
    """
    titles = spread(counts, "content_id").groupBy("content_id").agg(F.array_sort(F.collect_list(F.struct("place", "n"))).alias("points"))
    kinds = counts.sparkSession.createDataFrame([], f"content_id string, {schema}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["points"].flatten()
            places, n = points.field("place").to_numpy(), points.field("n").to_numpy()
            cuts = np.append(0, np.cumsum(batch["points"].value_lengths().to_numpy())).tolist()
            each = found([(places[a:b], n[a:b]) for a, b in itertools.pairwise(cuts)])
            rows = [(title, *row) for title, own in zip(batch["content_id"].to_pylist(), each, strict=True) for row in own]
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row, strict=True)) for row in rows], to_arrow_schema(kinds))

    return titles.mapInArrow(run, kinds)


def _best_reels(titles: list[Title], clips: int, budget: int) -> list[list[tuple]]:
    """For each title, the clips (start, end, plays) that hold most plays in ``budget`` seconds."""
    reels = [[]] * len(titles)
    longest_first = sorted(range(len(titles)), key=lambda i: -len(titles[i][0]))
    while longest_first:
        size = max(1, min(TOGETHER, SECONDS_TOGETHER // len(titles[longest_first[0]][0])))
        now, longest_first = longest_first[:size], longest_first[size:]
        for i, reel in zip(now, _reels_together([titles[i] for i in now], clips, budget), strict=True):
            reels[i] = reel
    return reels


def _reels_together(titles: list[Title], clips: int, budget: int) -> Iterator[list[tuple]]:
    """The best reels of titles of which none has more seconds than the one before; each step takes the next second of all.

    ``closed`` and ``grown`` hold the most plays for every number of clips and of seconds spent, with the current
    second outside or at the end of the last clip. ``grew`` and ``rose`` keep, as bits, where a clip went on rather
    than opened and where it improved on ``closed``: the way back to the clips.
    """
    sizes = np.array([len(second) for second, _ in titles])
    first = np.cumsum(sizes) - sizes
    seconds, plays = (np.concatenate(x) for x in zip(*titles, strict=True))
    closed = np.zeros((len(titles), clips + 1, budget + 1), np.int64)
    grown = np.full((len(titles), clips, 2 * budget), -1)  # the first half stays: what a clip too long for the budget reads
    grew, rose = np.empty((2, len(seconds), (clips * budget + 7) // 8), np.uint8)
    last, place = seconds[first] - budget, np.arange(grown.size).reshape(grown.shape)[:, :, budget:]
    for step in range(sizes[0]):
        n = np.count_nonzero(sizes > step)
        at, before, best = first[:n] + step, closed[:n, :-1, :-1], closed[:n, 1:, 1:]
        gap = np.minimum(seconds[at] - last[:n], budget)
        longer = np.take(grown, place[:n] - gap[:, None, None])
        grew[at] = np.packbits((longer > before).reshape(n, -1), 1)
        held = np.maximum(longer, before) + plays[at, None, None]
        rose[at] = np.packbits((held > best).reshape(n, -1), 1)
        grown[:n, :, budget:] = held
        np.maximum(best, held, out=best)
        last[:n] = seconds[at]

    for (second, own), start, most in zip(titles, first.tolist(), closed, strict=True):
        reel, end = [], start + len(second)
        clip, left = (int(x) for x in np.unravel_index(np.argmax(most), most.shape))
        while clip:
            byte, bit = divmod((clip - 1) * budget + left - 1, 8)
            at = to = start + int(np.flatnonzero(rose[start:end, byte] & (128 >> bit))[-1])
            while grew[at, byte] & (128 >> bit):
                left -= int(seconds[at] - seconds[at - 1])
                at -= 1
                byte, bit = divmod((clip - 1) * budget + left - 1, 8)
            reel.append((int(seconds[at]), int(seconds[to]) + 1, int(own[at - start:to - start + 1].sum())))
            clip, left, end = clip - 1, left - 1, at
        yield reel[::-1]


def best_reels(positions: DataFrame, clips: int = CLIPS, budget: int = REEL_SEC) -> DataFrame:
    """For each title, up to ``clips`` clips of any length that last ``budget`` seconds together and hold the most plays.

    ``positions`` has content_id and pos_sec, one row per play. Returns content_id, clips (start_time, end_time and
    plays; most plays first) and reel_plays.
    """
    counts = positions.groupBy("content_id", F.col("pos_sec").alias("place")).agg(F.count("*").alias("n"))
    found = _of_each_title(counts, lambda titles: _best_reels(titles, clips, budget), "start_sec long, end_sec long, plays long")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("plays")).alias("order"), "start_sec", hms("start_sec").alias("start_time"), hms("end_sec").alias("end_time"), "plays")))
    return found.groupBy("content_id").agg(
        F.transform(ordered, lambda c: F.struct(c["start_time"].alias("start_time"), c["end_time"].alias("end_time"), c["plays"].alias("plays"))).alias("clips"),
        F.sum("plays").alias("reel_plays"))


def shrinking_audience(viewers: np.ndarray) -> np.ndarray:
    """The curve nearest to ``viewers`` by least squares among those that never rise."""
    sums, sizes = [], []
    for n in viewers.tolist():
        total, size = n, 1
        while sums and sums[-1] * size < total * sizes[-1]:  # the block before lies lower: merge them
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat(np.array(sums) / np.array(sizes), sizes)


def standout_minutes(positions: DataFrame, k: int = CLIPS) -> DataFrame:
    """Each title's ``k`` minutes that most exceed the audience expected there if viewers only ever left.

    ``positions`` has content_id, user_id and pos_sec. Returns content_id, standout_rank, start_sec, viewers,
    expected and excess.
    """
    def rank(minute: np.ndarray, n: np.ndarray) -> list[tuple]:
        viewers = np.zeros(minute[-1] + 1, np.int64)
        viewers[minute] = n
        expected = shrinking_audience(viewers)
        excess = np.round(viewers - expected, 6)
        best = np.argsort(-excess, kind="stable")[:k]
        best = best[excess[best] > 0]
        return [(i, int(at) * 60, int(viewers[at]), float(expected[at]), float(excess[at])) for i, at in enumerate(best, 1)]

    minutes = positions.select("content_id", "user_id", F.expr("pos_sec div 60").alias("place")).distinct().groupBy("content_id", "place").agg(F.count("*").alias("n"))
    return _of_each_title(minutes, lambda titles: itertools.starmap(rank, titles), "standout_rank int, start_sec long, viewers long, expected double, excess double")
