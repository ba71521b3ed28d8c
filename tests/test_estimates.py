"""Sketch-based estimates stay within their stated error of brute-force exact answers."""

from __future__ import annotations

import pytest

from peakreel.operators.histogram import playback_histogram
from peakreel.plans import approx, daily
from peakreel.plans.sqlparts import DAY_ROWS_CTE
from peakreel.plans.common import on_demand_day
from tests.conftest import data_dir, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_program_viewer_estimates(spark, folder):
    root = data_dir(folder)
    exact = dict(((r[0], r[1]), r[2]) for r in duck_views(root).execute("""
        SELECT substr(b.log_file, 1, 8), v.program_id, count(DISTINCT NULLIF(b.user_id, ''))
        FROM bookmark b JOIN (SELECT DISTINCT content_id, program_id FROM vod) v ON b.content_id = v.content_id
        WHERE b.channel_type = 'V' GROUP BY ALL""").fetchall())
    est = {(r.log_date, r.program_id): r.viewers_est for r in approx.approx_program_viewers(spark, root).collect()}
    assert set(est) == set(exact)
    for key, true in exact.items():
        assert abs(est[key] - true) <= 0.05 * true, (key, est[key], true)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_title_viewer_estimates(spark, folder):
    root = data_dir(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck_views(root).execute("""
        SELECT content_id, count(*), count(DISTINCT NULLIF(user_id, '')) FROM bookmark
        WHERE channel_type = 'V' AND content_id IS NOT NULL GROUP BY ALL""").fetchall()}
    est = {r.content_id: (r.plays, r.viewers_est) for r in approx.approx_title_viewers(spark, root).collect()}
    assert set(est) == set(exact)
    for key, (plays, true) in exact.items():
        assert est[key][0] == plays
        assert abs(est[key][1] - true) <= 0.05 * true, (key, est[key], true)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_median_position_rank(spark, folder):
    root = data_dir(folder)
    positions = {}
    for cid, pos in duck_views(root).execute(f"""WITH {DAY_ROWS_CTE}
            SELECT content_id, pos_sec FROM day_rows WHERE content_id IS NOT NULL AND pos_sec IS NOT NULL""").fetchall():
        positions.setdefault(cid, []).append(pos)
    got = {r.content_id: (r.n_positions, r.median_pos_sec) for r in approx.approx_median_position(spark, root).collect()}
    assert set(got) == set(positions)
    for cid, values in positions.items():
        values.sort()
        n, median = got[cid]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks), (cid, n, median)


def test_sketch_peaks_have_the_exact_counts(spark):
    """Titles here have fewer minutes than the summary tracks, so counts are exact; only ties may fall differently."""
    root = data_dir("sf0.01")
    exact = {(r.content_id, r.clip_index): r.log_count for r in daily.peak_minutes(spark, root).collect()}
    rows, _ = on_demand_day(spark, root, None)
    plays = {(r.content_id, r.start_sec): r.log_count for r in playback_histogram(rows).collect()}
    found = approx.approx_peak_minutes(spark, root).collect()
    assert {(r.content_id, r.clip_index): r.est_count for r in found} == exact
    assert all(plays[r.content_id, r.start_sec] == r.est_count for r in found)


def test_hourly_sketches_and_their_merge(spark):
    from peakreel.operators.sketches import merge_sketches
    root = data_dir("sf0.01")
    con = duck_views(root)
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in con.execute("""
        SELECT substr(log_file, 1, 8), CAST(substr(split_part(log_file, '/', 2), 10, 2) AS INTEGER), content_id,
            count(*), count(DISTINCT NULLIF(user_id, ''))
        FROM bookmark WHERE channel_type = 'V' AND content_id IS NOT NULL GROUP BY ALL""").fetchall()}
    est = {(r.log_date, r.log_hour, r.content_id): (r.plays, r.viewers_est)
           for r in approx.title_hour_viewers(spark, root).collect()}
    assert set(est) == set(exact)
    for key, (plays, true) in exact.items():
        assert est[key][0] == plays and abs(est[key][1] - true) <= 0.05 * true
    # Merging the hourly sketches over whole days matches distinct viewers per day.
    daily = {(r.log_date, r.content_id): r.viewers_est for r in merge_sketches(
        approx.hourly_title_sketches(spark, root), ["log_date", "content_id"]).collect()}
    day_exact = {(r[0], r[1]): r[2] for r in con.execute("""
        SELECT substr(log_file, 1, 8), content_id, count(DISTINCT NULLIF(user_id, '')) FROM bookmark
        WHERE channel_type = 'V' AND content_id IS NOT NULL GROUP BY ALL""").fetchall()}
    assert set(daily) == set(day_exact)
    assert all(abs(daily[k] - v) <= 0.05 * v for k, v in day_exact.items())
