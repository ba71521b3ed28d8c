"""Titles named by several manifest paths, and video paths with white space around them."""

from __future__ import annotations

import datetime as dt
import json

from peakreel.operators import audience as A
from peakreel.plans import viewing
from peakreel.sources import schemas


def test_keywords_come_from_a_titles_newest_manifest(spark, scratch):
    def body(start):  # made-up manifests of one title under two paths
        return json.dumps({"clips": [{"start_time": f"00:0{start}:00", "end_time": f"00:0{start + 1}:00"}]})
    files = [("json/a.json", dt.datetime(2023, 9, 4), body(1)), ("old/a.json", dt.datetime(2023, 9, 3), body(2))]
    spark.createDataFrame(files, schemas.MANIFEST_FILE).write.parquet(f"{scratch}/manifest_file.parquet")
    cues = [(1, "a", 61_000, "cue", "goal goal", 0.0), (2, "a", 121_000, "cue", "miss", 0.0)]
    spark.createDataFrame(cues, schemas.TIMELINE).write.parquet(f"{scratch}/timeline.parquet")
    assert [(r.word, r.occurrences) for r in viewing.clip_caption_keywords(spark, scratch).collect()] == [("goal", 2)]


def test_long_rankings_are_not_made_in_one_task(spark, capsys):
    audience = spark.range(5000).selectExpr("string(id) AS program_id", "string(id) AS content_id", "id % 7 AS viewers")
    top = A.top_programs(audience, 2000)
    top.explain()
    assert "Exchange SinglePartition" not in capsys.readouterr().out.split("Window")[0]
    got = [(r.rank, r.program_id) for r in top.orderBy("rank").collect()]
    want = sorted(range(5000), key=lambda i: (-(i % 7), str(i)))[:2000]
    assert got == [(i, str(p)) for i, p in enumerate(want, 1)]
