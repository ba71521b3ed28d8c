"""The raw folder job: fixed file names, one day read, and manifests that replace each other."""

from __future__ import annotations

import json
import os

from peakreel.plans.daily import raw_folder_run
from peakreel.sources import schemas
from peakreel.sources.sinks import folder_names, write_named_files


def write_log(root, day, plays):
    os.makedirs(f"{root}/{day}", exist_ok=True)
    with open(f"{root}/{day}/{day}_00_bookmark.csv", "w") as f:
        f.writelines(f'{i},x,,"a ""phone"", old",{user},V,,{title},,{time}\n' for i, (user, title, time) in enumerate(plays))


def test_run_in_a_raw_folder(spark, scratch):
    os.makedirs(f"{scratch}/content")
    with open(f"{scratch}/content/vod.csv", "w") as f:
        f.write("x,007,,P1\nx,008,,P2\nx,009,,P1\n")
    write_log(scratch, "20230904", [("u1", "007", "00:01:05"), ("u2", "007", "00:03:00"), ("u3", "007", "0:3:59"), (" ", "008", "00:09:00"), ("", "008", "00:09:00")])
    write_log(scratch, "20230905", [("u1", "008", "23:59:30")])
    first = {(r.content_id, r.clip_index): r for r in raw_folder_run(spark, scratch, "20230904").collect()}
    assert [(k, r.start_time, r.end_time) for k, r in sorted(first.items())] == [(("007", 0), "00:03:00", "00:04:00"), (("007", 1), "00:01:00", "00:02:00")]
    assert first["007", 1].clip_path == "./clips/007_clip_1.mp4" and first["007", 1].reel_path == "./clips/007_highlight.mp4"
    assert [r.content_id for r in raw_folder_run(spark, scratch).collect()] == ["008"]  # the latest day
    raw_folder_run(spark, scratch, "20230904", n=2)
    assert sorted(f for f in os.listdir(f"{scratch}/json") if not f.startswith(".")) == ["007.json", "008.json"]
    with open(f"{scratch}/json/008.json") as f:
        assert json.load(f) == {"clip_number": 3, "clips": [{"start_time": "00:09:00", "end_time": "00:10:00"}]}
    assert raw_folder_run(spark, scratch, "20230904", n=0).collect() == []


def test_only_the_days_files_are_read(spark, scratch):
    os.makedirs(f"{scratch}/content")
    open(f"{scratch}/content/vod.csv", "w").write("x,1,,P\n")
    write_log(scratch, "20230904", [("u", "1", "00:00:00")])
    os.makedirs(f"{scratch}/20230903")
    os.symlink("missing", f"{scratch}/20230903/20230903_00_bookmark.csv")  # reading it would fail
    assert len(raw_folder_run(spark, scratch).collect()) == 1


def test_named_files_keep_text_and_replace_whole_files(spark, scratch):
    rows = [("a/1.csv", " blank ", 'say "hi", \\'), ("a/1.csv", "é", None), ("50%=x.csv", "b", "c"), (None, "no", "name")]
    df = spark.createDataFrame(rows, "file string, x string, y string")
    assert sorted(write_named_files(df, f"{scratch}/out", fmt="csv", **schemas.CSV_TEXT)) == ["50%=x.csv", "a/1.csv"]
    read = spark.read.schema("x string, y string").options(**schemas.CSV_TEXT)
    assert {tuple(r) for r in read.csv(f"{scratch}/out/a/1.csv").collect()} == {r[1:] for r in rows[:2]}
    write_named_files(df.limit(1), f"{scratch}/out", fmt="csv", **schemas.CSV_TEXT)
    assert read.csv(f"{scratch}/out/a/1.csv").count() == 1
    assert os.path.isfile(f"{scratch}/out/50%=x.csv") and folder_names(spark, f"{scratch}/out") == ["a"]


def test_many_tasks_share_the_named_files(spark, scratch):
    spark.sparkContext.setJobGroup("named-files", "files of one row")
    try:
        names = write_named_files(spark.range(60).selectExpr("concat(id, '.txt') AS file", "string(id) AS value"), f"{scratch}/out")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(names) == sorted(f"{i}.txt" for i in range(60))
    status = spark.sparkContext.statusTracker()
    last = status.getJobInfo(max(status.getJobIdsForGroup("named-files")))
    assert status.getStageInfo(max(last.stageIds)).numTasks > 4
