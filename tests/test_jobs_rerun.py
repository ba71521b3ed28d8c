"""Writing jobs: output layout, replacement of earlier results, and reruns that change nothing."""

from __future__ import annotations

from peakreel.plans import daily
from peakreel.sources.sinks import read_manifest_store
from tests.conftest import data_dir


def store(spark, path):
    return sorted((r.content_id, r.clip_number, tuple((c.start_time, c.end_time) for c in r.clips))
                  for r in read_manifest_store(spark, path).collect())


def test_daily_manifests_replace_per_title_and_rerun_is_stable(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "daily")
    first = daily.daily_highlight_manifests(spark, root, day="20230905", n=5, out_dir=out)
    assert first.count() == 5
    before = store(spark, f"{out}/manifests")
    daily.daily_highlight_manifests(spark, root, day="20230905", n=5, out_dir=out)
    assert store(spark, f"{out}/manifests") == before
    second = daily.daily_highlight_manifests(spark, root, day="20230906", n=5, out_dir=out)
    after = dict((c, (n, clips)) for c, n, clips in store(spark, f"{out}/manifests"))
    for r in second.collect():
        assert after[r.content_id][1] == tuple((c.start_time, c.end_time) for c in r.clips)
    assert set(after) == {c for c, _, _ in before} | {r.content_id for r in second.collect()}
