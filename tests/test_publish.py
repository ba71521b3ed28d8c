"""The feed of highlight reels: one pass over its titles, and odd rows."""

from __future__ import annotations

import datetime as dt
import json

from peakreel.plans import publish
from peakreel.sources.schemas import TABLES

AT = dt.datetime(2023, 9, 4)


def test_feed_joins_its_titles_once_and_takes_odd_rows(spark, tmp_path, monkeypatch):
    # Made up for this test: a repeated catalogue row, unknown and repeated viewers, titles without catalogue row, video or valid clip.
    clip = {"start_time": "00:01:00", "end_time": "00:02:00"}
    backwards = {"start_time": "00:02:00", "end_time": "00:01:00"}
    rows = {
        "manifest_file": [{"path": f"json/{i}.json", "written_at": AT, "body": json.dumps({"clips": clips})}
                          for i, clips in (("A", [backwards, clip]), ("B", [clip]), ("C", [backwards]), ("D", [clip]))] + [
                         {"path": "json/E.json", "written_at": AT, "body": "{"}],
        "media_file": [{"content_id": i, "path": path, "uploaded_at": AT} for i, path in (("A", " v/a.mp4"), ("B", "v/b"), ("C", "v/c.mp4"), ("D", None), ("E", "v/e.mp4"))],
        "vod": [{"content_id": "A", "title": " first ", "program_id": None}] * 2,
        "bookmark": [{"log_id": n, "log_file": "20230904/20230904_00_bookmark.csv", "channel_type": "V", "content_id": title, "user_id": user}
                     for n, (title, user) in enumerate([("B", "u1"), ("B", "u1"), ("B", "u2"), ("B", None), ("B", ""), ("A", None), (None, "u3")])],
    }
    for name, given in rows.items():
        full = [tuple(row.get(column) for column in TABLES[name].names) for row in given]
        spark.createDataFrame(full, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    ranked, rank = [], publish.ordered_rank
    monkeypatch.setattr(publish, "ordered_rank", lambda titles, *args, **more: ranked.append((titles, titles.is_cached)) or rank(titles, *args, **more))
    feed = publish.highlight_feed(spark, str(tmp_path), str(tmp_path / "out"))
    assert [tuple(r) for r in feed.orderBy("feed_rank").collect()] == [
        (1, "B", None, None, 2, 60, "./clips/b_highlight", ["./clips/b_thumbnail_0.jpg"]),
        (2, "A", "first", None, 0, 60, "./clips/a_highlight.mp4", ["./clips/a_thumbnail_1.jpg"])]
    assert [cached for _, cached in ranked] == [True] and not ranked[0][0].is_cached
    assert sorted(p.name for p in (tmp_path / "out/feed").glob("*.json")) == ["A.json", "B.json"]
