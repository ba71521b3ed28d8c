"""Moments, reels and standout minutes against a trial of every choice on small titles."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from peakreel.operators import moments as M
from peakreel.plans import moments
from tests.conftest import data_dir


def rows(spark, titles):
    return spark.createDataFrame([(t, u, p) for t, plays in titles.items() for u, p in plays], "content_id string, user_id string, pos_sec long").repartition(3)


def made_up(seed, n=40):
    rng = random.Random(seed)
    return {f"t{i}": [(f"u{rng.randrange(5)}", rng.randrange(rng.choice((30, 400)))) for _ in range(rng.randrange(1, 25))] for i in range(n)}


def plain_moments(plays):
    seen = {}
    for user in {u for u, _ in plays}:
        at = sorted({p for u, p in plays if u == user})
        covered = set(at)
        for a, b in itertools.pairwise(at):
            if b - a <= 60:
                covered |= set(range(a, b))
        seen[user] = covered
    counts = [sum(not c.isdisjoint(range(s, s + 60)) for c in seen.values()) for s in range(500)]
    chosen = []
    for _ in range(3):
        free = [s for s in range(500) if counts[s] and all(abs(s - c) >= 60 for c in chosen)]
        if free:
            chosen.append(max(free, key=lambda s: (counts[s], -s)))
    return [(i, s, counts[s]) for i, s in enumerate(chosen)]


def test_peak_moments_equal_a_count_at_every_second(spark):
    titles = made_up(1) | {"one": [("u", 0)]}
    got = {}
    for r in M.peak_moments(rows(spark, titles)).collect():
        got.setdefault(r.content_id, []).append((r.clip_index, r.start_sec, r.viewers))
    assert {t: sorted(g) for t, g in got.items()} == {t: plain_moments(p) for t, p in titles.items()}


def test_viewers_of_peak_moments_are_held_in_many_small_tasks(spark, capsys):
    found = M.peak_moments(rows(spark, made_up(2)))
    found.collect()
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert re.search(r"hashpartitioning\(content_id#\d+, user_id#\d+, \d+\), REPARTITION_BY_NUM", plan)
    # One window finds where viewers come and leave; the moments are chosen from one list per title.
    assert len(re.findall(r"\bWindow\b", plan)) == 1


def plain_reel(at, clips, budget):
    seconds = sorted(set(at))
    spans = [(a, b + 1, sum(a <= p <= b for p in at)) for a in seconds for b in seconds if a <= b < a + budget]
    best = 0
    for k in range(1, clips + 1):
        for chosen in itertools.combinations(spans, k):
            if sum(b - a for a, b, _ in chosen) <= budget and all(x[1] <= y[0] for x, y in itertools.pairwise(chosen)):
                best = max(best, sum(n for *_, n in chosen))
    return best


@pytest.mark.parametrize("clips,budget", [(3, 12), (2, 5), (1, 180), (3, 2)])
def test_best_reels_equal_all_choices(spark, clips, budget):
    rng = random.Random(budget)
    titles = {f"t{i}": [("u", rng.randrange(30)) for _ in range(rng.randrange(1, 11))] for i in range(40)}
    got = M.best_reels(rows(spark, titles), clips, budget).collect()
    assert len(got) == len(titles)
    for r in got:
        at = [p for _, p in titles[r.content_id]]
        seconds = [tuple(sum(int(x) * f for x, f in zip(t.split(":"), (3600, 60, 1), strict=True)) for t in (c.start_time, c.end_time)) for c in r.clips]
        assert r.reel_plays == plain_reel(at, clips, budget) == sum(c.plays for c in r.clips)
        assert [c.plays for c in r.clips] == [sum(a <= p < b for p in at) for a, b in seconds] == sorted((c.plays for c in r.clips), reverse=True)
        assert 1 <= len(seconds) <= clips and sum(b - a for a, b in seconds) <= budget
        assert all(x[1] <= y[0] for x, y in itertools.pairwise(sorted(seconds))) and all({a, b - 1} <= set(at) for a, b in seconds)


def test_reels_of_many_titles_are_found_together(monkeypatch):
    rng = np.random.default_rng(5)
    titles = [np.unique(rng.integers(0, 900, n), return_counts=True) for n in rng.integers(1, 300, 60)]
    alone = [M._best_reels([title], 3, 180)[0] for title in titles]
    steps, pack = [], np.packbits
    monkeypatch.setattr(np, "packbits", lambda *args: steps.append(1) or pack(*args))
    assert M._best_reels(titles, 3, 180) == alone
    assert len(steps) == 2 * max(len(second) for second, _ in titles)


def test_expected_audience_is_the_nearest_falling_curve():
    rng = np.random.default_rng(3)
    for _ in range(200):
        y = rng.integers(0, 9, rng.integers(1, 12))
        n = len(y)
        # Minimum over starts of the maximum over ends of the means: the known closed form.
        want = [min(max(y[a:b + 1].mean() for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        assert np.allclose(M.shrinking_audience(y), want)


def test_a_late_peak_stands_out_from_a_busy_opening(spark):
    plays = [(f"u{i}", m * 60 + 5) for m in range(40) for i in range(100 - 2 * m)] + [(f"v{i}", 1805) for i in range(30)] + [("u1", 1806)]
    got = M.standout_minutes(rows(spark, {"t": plays, "falls": [("a", 0), ("b", 0), ("a", 70)]})).collect()
    assert [(r.content_id, r.standout_rank, r.start_sec, r.viewers) for r in got][0] == ("t", 1, 1800, 70)
    assert {r.content_id for r in got} == {"t"}


@pytest.mark.parametrize("job", [moments.peak_moments, moments.best_reel_clips, moments.standout_minutes])
def test_jobs_run_on_odd_tables(spark, job):
    found = job(spark, data_dir("odd"))
    assert found.count() > 100 and found.where("content_id IS NULL").count() == 0
